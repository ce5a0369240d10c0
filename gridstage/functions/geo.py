"""Distances on the globe."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def distance_km(lat_a: Column, long_a: Column, lat_b: Column, long_b: Column) -> Column:
    """Great-circle distance of two points given in radians."""
    half = lambda a, b: F.pow(F.sin((a - b) / 2), 2)
    chord = half(lat_a, lat_b) + F.cos(lat_a) * F.cos(lat_b) * half(long_a, long_b)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), chord)))
