"""Approximate plans against exact answers computed from the same records."""

import math

from pyspark.sql import functions as F

from contrail.plans import sketches
from contrail.plans.common import emission_records, observations


def test_quantiles_fall_within_rank_bounds(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = {r.aircraft_type: r for r in sketches.co2_per_pax_quantiles_by_type(spark, tables).collect()}
    values = {}
    for r in emission_records(spark, tables).filter(F.col("emission_status") == "ok").select("aircraft_type", "co2_per_pax").collect():
        values.setdefault(r.aircraft_type, []).append(r.co2_per_pax)
    assert set(got) == set(values)
    for ac_type, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[ac_type].estimated == n
        for q, v in ((0.5, got[ac_type].p50_co2_per_pax), (0.9, got[ac_type].p90_co2_per_pax)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, f"{ac_type}: {v} is not one of the group's values"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_distinct_aircraft_error_bounds(spark, data_root):
    tables = f"{data_root}/sf0.1"
    got = {r.operated_by_icao: r for r in sketches.distinct_aircraft_by_operator(spark, tables).collect()}
    exact = {
        r.operated_by_icao: (r.n, r.d)
        for r in observations(spark, tables).groupBy("operated_by_icao")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("aircraft_id").alias("d")).collect()
    }
    assert set(got) == set(exact)
    errors = []
    for key, (n, d) in exact.items():
        assert got[key].observations == n
        errors.append(abs(got[key].approx_aircraft - d) / d)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= math.ceil(0.95 * len(errors))
