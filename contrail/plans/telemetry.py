"""Telemetry plans over the raw observations: speed and altitude means, aircraft near a point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import arc_km
from contrail.plans.common import observations
from contrail.settings import KM_PER_NAUTICAL_MILE, NAUTICAL_MILES_PER_DEGREE

# Default search: 0 to 100 km around central Madrid.
DEFAULT_POINT = (40.416775, -3.703790)
DEFAULT_MIN_KM = 0.0
DEFAULT_MAX_KM = 100.0


def average_telemetry(df: DataFrame, by: str, metrics: dict[str, str]) -> DataFrame:
    """Mean of each metric column (non-null values) per exact value of ``by``; NULL is a group.

    ``metrics`` maps output names to input columns.
    """
    return df.groupBy(by).agg(*[F.avg(src).alias(out) for out, src in metrics.items()])


def within_radius(
    df: DataFrame,
    lat: float,
    lon: float,
    min_km: float = DEFAULT_MIN_KM,
    max_km: float = DEFAULT_MAX_KM,
) -> DataFrame:
    """Rows whose position lies within [min_km, max_km] of (lat, lon), with their distance_km.

    A latitude band goes first: a great-circle distance is never shorter than
    the meridian arc between the two latitudes, so rows outside the band are
    out of range.  The band is a plain range predicate that reaches the
    parquet scan and skips row groups before any trigonometry runs.
    """
    km_per_degree = NAUTICAL_MILES_PER_DEGREE * KM_PER_NAUTICAL_MILE
    band = max_km / km_per_degree + 1e-6
    near = df.filter(
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & (F.col("latitude") >= F.lit(lat - band))
        & (F.col("latitude") <= F.lit(lat + band))
    )
    measured = near.withColumn("distance_km", arc_km(F.col("latitude"), F.col("longitude"), F.lit(lat), F.lit(lon)))
    in_range = (F.col("distance_km") >= F.lit(float(min_km))) & (F.col("distance_km") <= F.lit(float(max_km)))
    # A 0-or-1-row generator keeps the distance computed once; a filter on it
    # would be pushed below the projection and compute it again.
    return measured.select(F.inline(F.when(in_range, F.array(F.struct(*measured.columns)))))


def speed_altitude_by_manufacturer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean ground speed and altitude by aircraft manufacturer, over all observations."""
    return average_telemetry(
        observations(spark, tables_dir), "aircraft_manufacturer",
        {"avg_speed": "speed", "avg_altitude": "altitude"},
    )


def speed_altitude_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean ground speed and altitude by raw, untrimmed and uncut origin text."""
    return average_telemetry(
        observations(spark, tables_dir), "from_raw",
        {"avg_speed": "speed", "avg_altitude": "altitude"},
    )


def speed_by_manufacturer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean ground speed by aircraft manufacturer, over all observations."""
    return average_telemetry(observations(spark, tables_dir), "aircraft_manufacturer", {"avg_speed": "speed"})


def flights_near_point(
    spark: SparkSession,
    tables_dir: str,
    lat: float = DEFAULT_POINT[0],
    lon: float = DEFAULT_POINT[1],
    min_km: float = DEFAULT_MIN_KM,
    max_km: float = DEFAULT_MAX_KM,
) -> DataFrame:
    """Observed aircraft positioned within a distance range of a point."""
    obs = observations(spark, tables_dir).select(
        "snapshot_id", "seq", "aircraft_id", "call_sign", "latitude", "longitude"
    )
    return within_radius(obs, lat, lon, min_km, max_km)
