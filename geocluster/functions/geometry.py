"""Spherical-Earth geometry as Spark column expressions.

Points are (lat, lon) in degrees. The 3-D vector of a point is measured in
kilometres from the centre of a sphere of radius ``EARTH_RADIUS_KM``.
Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and Catalyst folds the parts that only involve literals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _c(col: Column | str | float) -> Column:
    if isinstance(col, Column):
        return col
    if isinstance(col, str):
        return F.col(col)
    return F.lit(float(col))


def clamp(col: Column, low: float, high: float) -> Column:
    """Clamp into [low, high]; null stays null (unlike ``least``/``greatest``)."""
    return F.when(col < low, F.lit(low)).when(col > high, F.lit(high)).otherwise(col)


def cartesian(lat, lon) -> tuple[Column, Column, Column]:
    """x = R cos(lat) cos(lon), y = R cos(lat) sin(lon), z = R sin(lat)."""
    phi = F.radians(_c(lat))
    lam = F.radians(_c(lon))
    r = F.lit(EARTH_RADIUS_KM)
    return (
        r * F.cos(phi) * F.cos(lam),
        r * F.cos(phi) * F.sin(lam),
        r * F.sin(phi),
    )


def chord_from_vectors(x1, y1, z1, x2, y2, z2) -> Column:
    """Straight-line distance between two 3-D vectors."""
    dx = _c(x1) - _c(x2)
    dy = _c(y1) - _c(y2)
    dz = _c(z1) - _c(z2)
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def chord_km(lat1, lon1, lat2, lon2) -> Column:
    """Chord length in km between two surface points given in degrees."""
    return chord_from_vectors(*cartesian(lat1, lon1), *cartesian(lat2, lon2))


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km by the haversine formula.

    a = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2) is clamped into
    [0, 1] so rounding at the poles and antipodes cannot produce NaN.
    """
    phi1 = F.radians(_c(lat1))
    phi2 = F.radians(_c(lat2))
    s_lat = F.sin((phi2 - phi1) / 2)
    s_lon = F.sin((F.radians(_c(lon2)) - F.radians(_c(lon1))) / 2)
    a = clamp(s_lat * s_lat + F.cos(phi1) * F.cos(phi2) * s_lon * s_lon, 0.0, 1.0)
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def distance_km(method: str, lat1, lon1, lat2, lon2) -> Column:
    """Distance by ``method``: ``"chord"`` or ``"great_circle"``."""
    check_method(method)
    if method == "chord":
        return chord_km(lat1, lon1, lat2, lon2)
    return haversine_km(lat1, lon1, lat2, lon2)


METHODS = ("chord", "great_circle")


def check_method(method: str) -> str:
    if method not in METHODS:
        raise ValueError(f"unknown distance method {method!r}; expected one of {METHODS}")
    return method


CENTROIDS = ("mean_z", "spherical")


def vector_to_latlon(x, y, z, centroid: str = "mean_z") -> tuple[Column, Column]:
    """Read a (possibly shortened) mean vector back as (lat, lon) in degrees.

    ``mean_z`` takes lat = asin(z / R), which pulls interior vectors toward the
    equator; ``spherical`` projects onto the sphere, lat = atan2(z, hypot(x, y)).
    """
    x, y, z = _c(x), _c(y), _c(z)
    if centroid == "mean_z":
        lat = F.degrees(F.asin(clamp(z / F.lit(EARTH_RADIUS_KM), -1.0, 1.0)))
    elif centroid == "spherical":
        lat = F.degrees(F.atan2(z, F.sqrt(x * x + y * y)))
    else:
        raise ValueError(f"unknown centroid rule {centroid!r}; expected one of {CENTROIDS}")
    return lat, F.degrees(F.atan2(y, x))


def with_cartesian(df, lat: str = "lat", lon: str = "lon", names=("x", "y", "z")):
    """Append the 3-D vector columns of (lat, lon)."""
    x, y, z = cartesian(lat, lon)
    return df.withColumns({names[0]: x, names[1]: y, names[2]: z})


def to_cartesian(df, lat: str = "lat", lon: str = "lon"):
    """Table form: append x, y, z (km) for each row's (lat, lon)."""
    return with_cartesian(df, lat, lon)


def to_latlon(df, x: str = "x", y: str = "y", z: str = "z", centroid: str = "mean_z", names=("lat", "lon")):
    """Table form: append (lat, lon) in degrees read back from the vector columns."""
    lat, lon = vector_to_latlon(x, y, z, centroid)
    return df.withColumns({names[0]: lat, names[1]: lon})


def chord_distance(df, origin=("lat", "lon"), destination=("lat2", "lon2"), output: str = "distance_km"):
    """Table form: append the chord distance in km between two coordinate pairs."""
    return df.withColumn(output, chord_km(*origin, *destination))


def great_circle_distance(df, origin=("lat", "lon"), destination=("lat2", "lon2"), output: str = "distance_km"):
    """Table form: append the haversine great-circle distance in km between two coordinate pairs."""
    return df.withColumn(output, haversine_km(*origin, *destination))
