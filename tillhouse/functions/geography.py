"""Geospatial distance expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, expr, radians, sqrt, struct, when

_EARTH_RADIUS_KM = 6371.0


def position(latitude: str, longitude: str) -> Column:
    """Build a struct of ``lat`` and ``lon`` in radians, or null if either coordinate is null or out of range."""
    is_valid = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return when(
        is_valid,
        struct(radians(latitude).alias("lat"), radians(longitude).alias("lon")),
    )


def haversine_km(a: str, b: str) -> Column:
    """Return the great-circle distance in km between two ``position`` columns, using the haversine formula."""
    haversine = expr(
        f"pow(sin(({b}.lat - {a}.lat) / 2), 2) + cos({a}.lat) * cos({b}.lat) * pow(sin(({b}.lon - {a}.lon) / 2), 2)"
    )
    return 2 * _EARTH_RADIUS_KM * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))
