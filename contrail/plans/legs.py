"""Flight legs: observations of one aircraft on one route, grouped into continuous flights.

Every observation of a route is an emission record, so an aircraft seen in
many snapshots is counted many times.  A leg gathers the records of one
aircraft on one (from_airport, to_airport) route whose position times are
never more than a gap apart, so emissions can be counted once per flight.

Sessions are found in two passes that each sort only bounded groups:

1. per aircraft, route and UTC hour of the position time, consecutive
   records more than the gap apart start a new session; an hour of one
   aircraft's positions is a small group even when one aircraft id
   carries a large share of all rows;
2. per aircraft and route, the hour sessions (at most a few per hour) are
   stitched where one ends within the gap of the next one's start, so a
   flight across hour and day boundaries stays one leg.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.plans.common import emission_records

# Largest time between two positions of one flight, in minutes.
LEG_GAP_MINUTES = 30

LEG_FIELDS = (
    "call_sign", "operated_by", "operated_by_icao", "aircraft_type", "distance_km",
    "from_country", "to_country", "co2_per_pax", "co2_flight_total", "flight_seats", "emission_status",
)
ROUTE_KEY = ("aircraft_id", "from_airport", "to_airport")


def _micros(c: str) -> Column:
    return F.unix_micros(F.col(c))


def utc_day(c: str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_number(c: str) -> Column:
    """Whole hours since the epoch, in UTC."""
    return F.floor(_micros(c) / F.lit(3_600_000_000))


def _run_numbers(start: str, previous_end: Column, keys: tuple[str, ...], gap_us: int) -> Column:
    """1, 2, ... within ``keys`` in ``start`` order: a run opens where ``start`` is more than the gap after ``previous_end``."""
    w = Window.partitionBy(*keys).orderBy(start)
    opens = F.when(previous_end.isNull() | ((_micros(start) - F.unix_micros(previous_end)) > gap_us), 1).otherwise(0)
    return F.sum(opens).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def legs_of(records: DataFrame, gap_minutes: int = LEG_GAP_MINUTES) -> DataFrame:
    """One row per leg of emission records carrying aircraft_id and position_time.

    Emission fields come from the leg's last record that has an estimate, or else from its last
    record (ties broken by the fields themselves).
    """
    gap_us = gap_minutes * 60 * 1_000_000
    hour_key = ROUTE_KEY + ("_hour",)
    staged = records.withColumn("_hour", utc_hour_number("position_time"))
    in_hour = Window.partitionBy(*hour_key).orderBy("position_time")
    staged = staged.withColumn(
        "_session",
        _run_numbers("position_time", F.lag("position_time").over(in_hour), hour_key, gap_us),
    )
    # The latest record with an estimate wins, or the latest if none has one; equal times fall
    # back to the record's own fields, so the choice is the same on every run.
    estimated = F.col("emission_status") == F.lit("ok")
    last = F.max(F.struct(estimated.alias("_estimated"), F.col("position_time").alias("_at"), *LEG_FIELDS))
    sessions = staged.groupBy(*hour_key, "_session").agg(
        F.min("position_time").alias("leg_start"),
        F.max("position_time").alias("leg_end"),
        F.count(F.lit(1)).alias("observations"),
        last.alias("_last"),
    )
    by_route = Window.partitionBy(*ROUTE_KEY).orderBy("leg_start")
    sessions = sessions.withColumn(
        "_leg", _run_numbers("leg_start", F.lag("leg_end").over(by_route), ROUTE_KEY, gap_us)
    )
    legs = sessions.groupBy(*ROUTE_KEY, "_leg").agg(
        F.min("leg_start").alias("leg_start"),
        F.max("leg_end").alias("leg_end"),
        F.sum("observations").alias("observations"),
        F.max("_last").alias("_last"),
    )
    return legs.select(*ROUTE_KEY, "leg_start", "leg_end", "observations", *[F.col(f"_last.{c}").alias(c) for c in LEG_FIELDS])


def flight_legs(spark: SparkSession, tables_dir: str, gap_minutes: int = LEG_GAP_MINUTES) -> DataFrame:
    """Continuous flights of each aircraft on each route, with one emission estimate per flight."""
    records = emission_records(spark, tables_dir, keep=("aircraft_id", "position_time"))
    return legs_of(records, gap_minutes)


def co2_by_operator_day(spark: SparkSession, tables_dir: str, gap_minutes: int = LEG_GAP_MINUTES) -> DataFrame:
    """Per operator code and UTC day a leg started: legs, legs with an estimate and their summed CO2.

    Each flight counts once, unlike sums over observations.
    """
    legs = flight_legs(spark, tables_dir, gap_minutes)
    return legs.groupBy("operated_by_icao", utc_day("leg_start").alias("day")).agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if(F.col("emission_status") == F.lit("ok")).alias("estimated_legs"),
        F.sum("co2_flight_total").alias("co2_flight_total"),
    )


def fleet_emissions_by_type(spark: SparkSession, tables_dir: str, gap_minutes: int = LEG_GAP_MINUTES) -> DataFrame:
    """Per aircraft type: distinct aircraft, flight legs, legs with an estimate and their summed CO2."""
    legs = flight_legs(spark, tables_dir, gap_minutes)
    return legs.groupBy("aircraft_type").agg(
        F.count_distinct("aircraft_id").alias("aircraft"),
        F.count(F.lit(1)).alias("legs"),
        F.count_if(F.col("emission_status") == F.lit("ok")).alias("estimated_legs"),
        F.sum("co2_flight_total").alias("co2_flight_total"),
    )
