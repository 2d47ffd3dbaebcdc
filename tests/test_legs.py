"""Flight legs against a plain Python sessionization of the same records."""

import datetime as dt

from pyspark.sql import functions as F

from contrail.plans.common import emission_records
from contrail.plans.legs import LEG_GAP_MINUTES, co2_by_operator_day, fleet_emissions_by_type, flight_legs, legs_of


def _python_legs(rows, gap_minutes):
    gap = dt.timedelta(minutes=gap_minutes)
    by_key = {}
    for r in rows:
        by_key.setdefault((r.aircraft_id, r.from_airport, r.to_airport), []).append(r.position_time)
    legs = []
    for key, times in by_key.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > gap:
                legs.append(key + (start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        legs.append(key + (start, prev, n))
    return sorted(legs, key=str)


def test_legs_match_python_sessionization(spark, data_root):
    tables = f"{data_root}/sf0.01"
    records = emission_records(spark, tables, keep=("aircraft_id", "position_time"))
    legs = legs_of(records).select("aircraft_id", "from_airport", "to_airport", "leg_start", "leg_end", "observations")
    got = sorted((tuple(r) for r in legs.collect()), key=str)
    expected = _python_legs(records.select("aircraft_id", "from_airport", "to_airport", "position_time").collect(), LEG_GAP_MINUTES)
    assert got == expected
    assert legs.agg(F.sum("observations")).first()[0] == records.count()


def test_no_leg_lacks_an_estimate_that_one_of_its_records_has(spark, data_root):
    tables = f"{data_root}/sf0.01"
    records = emission_records(spark, tables, keep=("aircraft_id", "position_time")).where("emission_status = 'ok'")
    missing = legs_of(emission_records(spark, tables, keep=("aircraft_id", "position_time"))).where("emission_status <> 'ok'")
    inside = F.col("position_time").between(F.col("leg_start"), F.col("leg_end"))
    same = missing.select("aircraft_id", "from_airport", "to_airport", "leg_start", "leg_end")
    assert records.join(same, ["aircraft_id", "from_airport", "to_airport"]).where(inside).isEmpty()


def test_leg_across_midnight_stays_whole(spark):
    # Invented records of one aircraft flying across midnight, then again hours later.
    base = dt.datetime(2026, 5, 4, 23, 40)
    times = [base, base + dt.timedelta(minutes=15), base + dt.timedelta(minutes=35), base + dt.timedelta(hours=5)]
    rows = [(1, t, "LEMD", "LEBL") for t in times]
    df = spark.createDataFrame(rows, "aircraft_id long, position_time timestamp, from_airport string, to_airport string")
    for c in ("call_sign", "operated_by", "operated_by_icao", "aircraft_type", "from_country", "to_country", "emission_status"):
        df = df.withColumn(c, F.lit("x"))
    df = df.withColumn("distance_km", F.lit(482)).withColumn("co2_per_pax", F.lit(0.03)) \
        .withColumn("co2_flight_total", F.lit(4.3)).withColumn("flight_seats", F.lit(144.0))
    legs = sorted((r.leg_start, r.observations) for r in legs_of(df).collect())
    assert legs == [(times[0], 3), (times[3], 1)]


def test_operator_day_totals_sum_the_legs(spark, data_root):
    tables = f"{data_root}/sf0.01"
    legs = flight_legs(spark, tables).collect()
    expected = {}
    for leg in legs:
        key = (leg.operated_by_icao, leg.leg_start.date())
        n, ok, total = expected.get(key, (0, 0, 0.0))
        expected[key] = (n + 1, ok + (leg.emission_status == "ok"), total + leg.co2_flight_total)
    got = {(r.operated_by_icao, r.day): (r.legs, r.estimated_legs, r.co2_flight_total) for r in co2_by_operator_day(spark, tables).collect()}
    assert got.keys() == expected.keys()
    for key, (n, ok, total) in expected.items():
        assert got[key][:2] == (n, ok)
        assert abs(got[key][2] - total) <= 1e-9 * max(1.0, abs(total))


def test_fleet_totals_sum_the_legs(spark, data_root):
    tables = f"{data_root}/sf0.01"
    expected = {}
    for leg in flight_legs(spark, tables).collect():
        aircraft, n, ok, total = expected.get(leg.aircraft_type, (set(), 0, 0, 0.0))
        aircraft.add(leg.aircraft_id)
        expected[leg.aircraft_type] = (aircraft, n + 1, ok + (leg.emission_status == "ok"), total + leg.co2_flight_total)
    got = {r.aircraft_type: r for r in fleet_emissions_by_type(spark, tables).collect()}
    assert got.keys() == expected.keys()
    for key, (aircraft, n, ok, total) in expected.items():
        assert (got[key].aircraft, got[key].legs, got[key].estimated_legs) == (len(aircraft), n, ok)
        assert abs(got[key].co2_flight_total - total) <= 1e-9 * max(1.0, abs(total))


def test_operator_days_do_not_depend_on_the_session_time_zone(spark, small_tables):
    def days():
        return sorted((r.operated_by_icao or "", r.day, r.legs) for r in co2_by_operator_day(spark, small_tables).collect())

    in_utc = days()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert days() == in_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
