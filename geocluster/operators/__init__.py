"""Table-level operators: nearest-center joins, cluster aggregates, k-means, tracks."""
