"""Reports over emission records: the seven CO2 means, route and band summaries, listings.

The means are plain, unweighted averages over log records, counting the 0.0
of records without an estimate, unless ``only_estimated`` keeps only records
with occupied seats.  All of them are hash aggregates with map-side partial
aggregation, so a group holding a large share of the records (one operator,
one airport) is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans.common import emission_records, log_records
from contrail.settings import LOCAL_BAND_MAX_KM, MEDIUM_BAND_MAX_KM
from contrail.sinks.reports import spread_order

# The seven mean reports: report file name and grouping column.
MEAN_REPORTS = (
    ("PerCountry", "airline_country"),
    ("PerAircraft", "aircraft_type"),
    ("Destination", "to_airport"),
    ("Origin", "from_airport"),
    ("Airline", "operated_by"),
    ("FromCountry", "from_country"),
    ("ToCountry", "to_country"),
)

# The three distance listings: report file name and band.
BAND_REPORTS = (("DistanceLocal", "local"), ("DistanceMedium", "medium"), ("DistanceLarge", "large"))

LISTING_COLUMNS = ("distance_km", "co2_per_pax", "from_airport", "to_airport", "operated_by", "aircraft_type")


def estimated_only(records: DataFrame) -> DataFrame:
    """Records that received an estimate (occupied seats above zero); works on a log read back."""
    return records.filter(F.col("flight_seats") > 0)


def average_co2(records: DataFrame, by: str, only_estimated: bool = False) -> DataFrame:
    """``(by, avg_co2_per_pax)``: one row per exact value of ``by``; NULL is a group.

    Rows come unordered; report files sort them by :func:`report_order`.
    """
    if only_estimated:
        records = estimated_only(records)
    return records.groupBy(by).agg(F.avg("co2_per_pax").alias("avg_co2_per_pax"))


def report_order(by: str) -> list[Column]:
    """Mean reports are written by key ascending, the NULL group first."""
    return [F.col(by).asc_nulls_first()]


def all_mean_reports(
    records: DataFrame,
    reports: tuple[tuple[str, str], ...] = MEAN_REPORTS,
    only_estimated: bool = False,
) -> DataFrame:
    """All mean reports in one aggregation: ``(report, group_value, records, avg_co2_per_pax)``.

    Each record is fanned out once per report (a generator, not a join) and
    aggregated on (report, group_value); one scan and one shuffle serve all
    reports.
    """
    if only_estimated:
        records = estimated_only(records)
    fanned = F.explode(F.array(*[
        F.struct(F.lit(label).alias("report"), F.col(column).cast("string").alias("group_value"))
        for label, column in reports
    ]))
    return (
        records.select(fanned.alias("g"), "co2_per_pax")
        .groupBy("g.report", "g.group_value")
        .agg(F.count(F.lit(1)).alias("records"), F.avg("co2_per_pax").alias("avg_co2_per_pax"))
    )


def distance_band(distance_km: Column) -> Column:
    """``local`` (<= 700 km, 0 included), ``medium`` (<= 3000 km), ``large``; NULL for a NULL distance."""
    return (
        F.when(distance_km <= LOCAL_BAND_MAX_KM, F.lit("local"))
        .when(distance_km <= MEDIUM_BAND_MAX_KM, F.lit("medium"))
        .when(distance_km > MEDIUM_BAND_MAX_KM, F.lit("large"))
    )


def listing_order() -> list[Column]:
    """Cheapest CO2 per passenger first, ties broken by the other listing columns, nulls first."""
    return [F.col(c).asc_nulls_first() for c in ("co2_per_pax",) + tuple(c for c in LISTING_COLUMNS if c != "co2_per_pax")]


def band_records(records: DataFrame, band: str) -> DataFrame:
    """The listing columns of every record of one distance band, unordered."""
    return records.filter(distance_band(F.col("distance_km")) == F.lit(band)).select(*LISTING_COLUMNS)


def band_listing(records: DataFrame, band: str) -> DataFrame:
    """Every record of one distance band, no limit and no de-duplication, in listing order."""
    return spread_order(band_records(records, band), listing_order())


def route_summary(records: DataFrame) -> DataFrame:
    """Record count and mean CO2 per passenger for every exact (from_airport, to_airport) pair."""
    return records.groupBy("from_airport", "to_airport").agg(
        F.count(F.lit(1)).alias("records"), F.avg("co2_per_pax").alias("avg_co2_per_pax")
    )


def band_summary(records: DataFrame) -> DataFrame:
    """Record count and mean CO2 per passenger per distance band."""
    return (
        records.filter(F.col("distance_km").isNotNull())
        .groupBy(distance_band(F.col("distance_km")).alias("band"))
        .agg(F.count(F.lit(1)).alias("records"), F.avg("co2_per_pax").alias("avg_co2_per_pax"))
    )


# Plans over the landed emission log.

def co2_by_airline_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean CO2 per passenger by the operator's country of registration."""
    return average_co2(log_records(spark, tables_dir, "airline_country", "co2_per_pax"), "airline_country")


def co2_by_aircraft_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean CO2 per passenger by aircraft type."""
    return average_co2(log_records(spark, tables_dir, "aircraft_type", "co2_per_pax"), "aircraft_type")


def co2_by_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean CO2 per passenger by destination airport code."""
    return average_co2(log_records(spark, tables_dir, "to_airport", "co2_per_pax"), "to_airport")


def co2_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean CO2 per passenger by origin airport code."""
    return average_co2(log_records(spark, tables_dir, "from_airport", "co2_per_pax"), "from_airport")


def co2_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean CO2 per passenger by operator name; the operator code is not part of the key."""
    return average_co2(log_records(spark, tables_dir, "operated_by", "co2_per_pax"), "operated_by")


def co2_by_from_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean CO2 per passenger by the origin airport's country."""
    return average_co2(log_records(spark, tables_dir, "from_country", "co2_per_pax"), "from_country")


def co2_by_to_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean CO2 per passenger by the destination airport's country."""
    return average_co2(log_records(spark, tables_dir, "to_country", "co2_per_pax"), "to_country")


def co2_means_estimated_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven means over estimated records only, named by their grouping column."""
    by_column = tuple((column, column) for _, column in MEAN_REPORTS)
    columns = (column for _, column in MEAN_REPORTS)
    records = log_records(spark, tables_dir, *columns, "co2_per_pax", "flight_seats")
    return all_mean_reports(records, by_column, only_estimated=True)


def co2_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record count and mean CO2 per passenger for every origin and destination pair in the log."""
    return route_summary(log_records(spark, tables_dir, "from_airport", "to_airport", "co2_per_pax"))


def co2_by_distance_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record count and mean CO2 per passenger for the local, medium and large bands of the log."""
    return band_summary(log_records(spark, tables_dir, "distance_km", "co2_per_pax"))


def flights_local(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged flight up to 700 km, cheapest CO2 per passenger first."""
    return band_listing(log_records(spark, tables_dir, *LISTING_COLUMNS), "local")


def flights_medium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged flight over 700 and up to 3000 km, cheapest CO2 per passenger first."""
    return band_listing(log_records(spark, tables_dir, *LISTING_COLUMNS), "medium")


def flights_large(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged flight over 3000 km, cheapest CO2 per passenger first."""
    return band_listing(log_records(spark, tables_dir, *LISTING_COLUMNS), "large")


def co2_by_aircraft_type_from_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean CO2 per passenger by aircraft type straight from the observations, without a log round trip."""
    return emission_records(spark, tables_dir).groupBy("aircraft_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("emission_status") == F.lit("ok")).alias("estimated"),
        F.avg("co2_per_pax").alias("avg_co2_per_pax"),
    )
