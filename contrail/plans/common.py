"""Loading the lookups and the standard inputs of the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators.enrich import estimate_emissions
from contrail.schemas import LOG_COLUMN_NAMES
from contrail.sources.emission_log import log_line_records
from contrail.sources.lookups import airports_scan, fuel_scan
from contrail.sources.tables import read_table


def airport_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airports_scan(read_table(spark, tables_dir, "airports"))


def fuel_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fuel_scan(read_table(spark, tables_dir, "fuel_profiles"))


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observations")


def emission_records(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Emission records of every landed observation that names both route ends."""
    return estimate_emissions(
        observations(spark, tables_dir),
        airport_lookup(spark, tables_dir),
        fuel_lookup(spark, tables_dir),
        keep=keep,
    )


def log_records(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The given columns of the parsed records of the landed emission log lines; all sixteen if none is named."""
    return log_line_records(read_table(spark, tables_dir, "emission_log_lines"), columns or LOG_COLUMN_NAMES)
