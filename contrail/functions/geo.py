"""Great-circle distance by the spherical law of cosines at 60 nautical miles per degree."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.settings import KM_PER_NAUTICAL_MILE, NAUTICAL_MILES_PER_DEGREE


def central_angle_cos(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Cosine of the central angle between two points given in degrees, clamped to [-1, 1].

    Rounding can push the raw value just outside [-1, 1] (identical points,
    antipodes); clamping keeps acos defined.  NULL inputs stay NULL.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    c = F.sin(p1) * F.sin(p2) + F.cos(p1) * F.cos(p2) * F.cos(F.radians(lon1) - F.radians(lon2))
    return F.when(c > 1.0, F.lit(1.0)).when(c < -1.0, F.lit(-1.0)).otherwise(c)


def arc_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Untruncated great-circle distance in km."""
    degrees = F.degrees(F.acos(central_angle_cos(lat1, lon1, lat2, lon2)))
    return F.lit(NAUTICAL_MILES_PER_DEGREE) * F.lit(KM_PER_NAUTICAL_MILE) * degrees


def whole_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance truncated to whole km, as an int."""
    return arc_km(lat1, lon1, lat2, lon2).cast("int")
