"""Location analytics on Spark.

Cleans device telemetry and coordinate files into typed points, measures chord
and great-circle distances on a spherical Earth, clusters points with k-means,
and summarises saved clustering runs into the counts, extents and density grids
that maps are drawn from. Every operator is a DataFrame transformation, so the
work is planned by Catalyst and runs distributed.
"""

from geocluster.functions.geometry import EARTH_RADIUS_KM

__all__ = ["EARTH_RADIUS_KM"]
