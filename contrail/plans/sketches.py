"""Approximate plans: CO2 quantiles by aircraft type and distinct aircraft by operator.

Both use mergeable sketches (percentile summaries, HyperLogLog++), so partial
aggregates combine across tasks and a hot group never gathers its raw rows in
one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans.common import emission_records, observations

# Percentile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def co2_per_pax_quantiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of CO2 per passenger by aircraft type, estimated routes only."""
    ok = emission_records(spark, tables_dir).filter(F.col("emission_status") == F.lit("ok"))
    q = F.percentile_approx("co2_per_pax", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        ok.groupBy("aircraft_type")
        .agg(F.count(F.lit(1)).alias("estimated"), q.alias("q"))
        .select(
            "aircraft_type", "estimated",
            F.col("q")[0].alias("p50_co2_per_pax"), F.col("q")[1].alias("p90_co2_per_pax"),
        )
    )


def distinct_aircraft_by_operator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact observation count and approximate distinct aircraft per operator code."""
    return observations(spark, tables_dir).groupBy("operated_by_icao").agg(
        F.count(F.lit(1)).alias("observations"),
        F.approx_count_distinct("aircraft_id", DISTINCT_RSD).alias("approx_aircraft"),
    )
