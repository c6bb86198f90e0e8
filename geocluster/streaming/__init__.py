"""Continuous and incremental versions of the telemetry cleaning jobs."""
