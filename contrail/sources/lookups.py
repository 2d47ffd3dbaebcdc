"""Airport and aircraft fuel lookups: one row per key, the earliest row winning.

The lookup files repeat some keys; a plain join would multiply
flights, so each lookup is reduced to one row per key at scan time with a
partial aggregate (``min_by`` over the row order), never with a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import digits_only_int

AIRPORT_COLUMNS = ("ident", "latitude_deg", "longitude_deg", "iso_country")
FUEL_COLUMNS = ("aircraft_type", "fuel_kg_per_km", "seats")


def airports_scan(airports: DataFrame, order_col: str = "airport_ref") -> DataFrame:
    """One row per exact ident; all values from its row with the smallest ``order_col``.

    Columns: ident, latitude_deg, longitude_deg, iso_country.
    """
    first = F.min_by(F.struct("latitude_deg", "longitude_deg", "iso_country"), order_col)
    return (
        airports.select("ident", order_col, "latitude_deg", "longitude_deg", "iso_country")
        .groupBy("ident")
        .agg(first.alias("row"))
        .select("ident", "row.latitude_deg", "row.longitude_deg", "row.iso_country")
    )


def fuel_scan(fuel_profiles: DataFrame, order_col: str = "profile_id") -> DataFrame:
    """One row per exact aircraft type; values from its row with the smallest ``order_col``.

    ``seats`` becomes an int only when its text is made of decimal digits
    (``N/A``, `` 150 ``, ``180.0`` and empty text give NULL).

    Columns: aircraft_type, fuel_kg_per_km, seats.
    """
    first = F.min_by(F.struct("fuel_simple", "seats"), order_col)
    return (
        fuel_profiles.select("aircraft_type", order_col, "fuel_simple", "seats")
        .groupBy("aircraft_type")
        .agg(first.alias("row"))
        .select(
            "aircraft_type",
            F.col("row.fuel_simple").alias("fuel_kg_per_km"),
            digits_only_int(F.col("row.seats")).alias("seats"),
        )
    )


def _with_file_order(df: DataFrame, name: str) -> DataFrame:
    # Rows of one file split keep their order; splits are ordered by file and offset.
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    ).withColumn(name, F.struct("_file", "_block", "_row")).drop("_file", "_block", "_row")


def read_airports_csv(spark: SparkSession, path: str) -> DataFrame:
    """Airport rows from a comma CSV with a header, columns picked by name, in file order.

    Returns ident, latitude_deg, longitude_deg, iso_country and ``file_order``,
    ready for :func:`airports_scan` with ``order_col="file_order"``.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    raw = _with_file_order(raw, "file_order")
    return raw.select(
        "ident",
        F.col("latitude_deg").try_cast("double").alias("latitude_deg"),
        F.col("longitude_deg").try_cast("double").alias("longitude_deg"),
        "iso_country",
        "file_order",
    )


def read_fuel_csv(spark: SparkSession, path: str) -> DataFrame:
    """Fuel rows from a ``;`` CSV with header names Type, FuelSimple and Seats, in file order.

    Returns aircraft_type, fuel_simple, seats (text) and ``file_order``, ready
    for :func:`fuel_scan` with ``order_col="file_order"``.
    """
    raw = spark.read.option("header", True).option("sep", ";").option("inferSchema", False).csv(path)
    raw = _with_file_order(raw, "file_order")
    return raw.select(
        F.col("Type").alias("aircraft_type"),
        F.col("FuelSimple").try_cast("double").alias("fuel_simple"),
        F.col("Seats").alias("seats"),
        "file_order",
    )
