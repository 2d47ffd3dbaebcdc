"""Lookup joins, distance, the emission status and the CO2 formulas.

An emission record is built from one route row by three left joins against
deduplicated lookups (origin airport, destination airport, fuel profile) and
column arithmetic.  Rows are never dropped or multiplied: the lookups hold
one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions import whole_km
from contrail.operators.lookup_join import bounded_broadcast, bounded_broadcasts
from contrail.operators.routes import filter_routes, project_routes, with_airport_codes
from contrail.schemas import RECORD_COLUMN_NAMES
from contrail.settings import DEFAULT_FACTORS, MAX_BROADCAST_ROWS, EmissionFactors

# Reasons a route does or does not get an estimate, in the order they are tested.
STATUSES = ("unknown_airport", "zero_distance", "missing_type", "unknown_type", "bad_profile", "ok")


def _known(airports_lookup: DataFrame) -> DataFrame:
    return airports_lookup.filter(
        F.col("latitude_deg").isNotNull() & F.col("longitude_deg").isNotNull()
    ).select("ident", "latitude_deg", "longitude_deg", "iso_country")


def _marked(fuel_lookup: DataFrame) -> DataFrame:
    return fuel_lookup.select("aircraft_type", "fuel_kg_per_km", "seats", F.lit(True).alias("_fuel_row"))


def known_airports(airports_lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """The deduplicated airport lookup restricted to rows with both coordinates, ready to join."""
    return bounded_broadcast(_known(airports_lookup), max_rows)


def fuel_profiles_for_join(fuel_lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """The deduplicated fuel lookup with a match marker, ready to join."""
    return bounded_broadcast(_marked(fuel_lookup), max_rows)


def lookups_for_join(
    airports_lookup: DataFrame, fuel_lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> tuple[DataFrame, DataFrame]:
    """:func:`known_airports` and :func:`fuel_profiles_for_join`, both measured at once."""
    known, fuel = bounded_broadcasts([_known(airports_lookup), _marked(fuel_lookup)], max_rows)
    return known, fuel


def both_ends_known() -> Column:
    return F.col("from_latitude").isNotNull() & F.col("to_latitude").isNotNull()


def with_airports(routes: DataFrame, known: DataFrame) -> DataFrame:
    """Add coordinates of both ends and their countries.

    ``known`` comes from :func:`known_airports`.  An end is known when its code
    matches an ident exactly and that airport has coordinates; unknown ends get
    NULL coordinates.  Countries are set only when both ends are known.  Both
    ends join the same lookup under two aliases, so one broadcast serves both.
    """
    origin, destination = known.alias("_o"), known.alias("_d")
    joined = (
        routes.alias("_r")
        .join(origin, F.col("_r.from_airport") == F.col("_o.ident"), "left")
        .join(destination, F.col("_r.to_airport") == F.col("_d.ident"), "left")
    )
    both = F.col("_o.latitude_deg").isNotNull() & F.col("_d.latitude_deg").isNotNull()
    return joined.select(
        "_r.*",
        F.col("_o.latitude_deg").alias("from_latitude"),
        F.col("_o.longitude_deg").alias("from_longitude"),
        F.col("_d.latitude_deg").alias("to_latitude"),
        F.col("_d.longitude_deg").alias("to_longitude"),
        F.when(both, F.col("_o.iso_country")).alias("from_country"),
        F.when(both, F.col("_d.iso_country")).alias("to_country"),
    )


def with_distance(df: DataFrame) -> DataFrame:
    """Add distance_km: whole great-circle km when both ends are known, else 0."""
    km = whole_km(F.col("from_latitude"), F.col("from_longitude"), F.col("to_latitude"), F.col("to_longitude"))
    return df.withColumn("distance_km", F.when(both_ends_known(), km).otherwise(F.lit(0)))


def with_fuel_profile(df: DataFrame, fuel: DataFrame) -> DataFrame:
    """Add fuel_kg_per_km and seats by exact, untrimmed aircraft type; ``fuel`` from :func:`fuel_profiles_for_join`."""
    return df.join(fuel, "aircraft_type", "left")


def corrected_km(distance_km: Column, factors: EmissionFactors = DEFAULT_FACTORS) -> Column:
    return (
        F.when(distance_km < factors.short_limit_km, distance_km + factors.short_add_km)
        .when(distance_km < factors.medium_limit_km, distance_km + factors.medium_add_km)
        .otherwise(distance_km + factors.long_add_km)
    )


def with_corrected_distance(df: DataFrame, factors: EmissionFactors = DEFAULT_FACTORS) -> DataFrame:
    """Add corrected_km: distance_km plus the route-length correction."""
    return df.withColumn("corrected_km", corrected_km(F.col("distance_km"), factors))


def emission_status() -> Column:
    """The first reason that applies, from :data:`STATUSES`."""
    seats = F.col("seats")
    return (
        F.when(~both_ends_known(), F.lit("unknown_airport"))
        .when(F.col("distance_km") == 0, F.lit("zero_distance"))
        .when(F.col("aircraft_type").isNull(), F.lit("missing_type"))
        .when(F.col("_fuel_row").isNull(), F.lit("unknown_type"))
        .when(F.col("fuel_kg_per_km").isNull() | seats.isNull() | (seats <= 0), F.lit("bad_profile"))
        .otherwise(F.lit("ok"))
    )


def with_emission_status(df: DataFrame) -> DataFrame:
    """Add emission_status (needs the airport, distance and fuel columns)."""
    return df.withColumn("emission_status", emission_status())


def with_emissions(df: DataFrame, factors: EmissionFactors = DEFAULT_FACTORS) -> DataFrame:
    """Add flight_seats, co2_per_pax and co2_flight_total; all 0.0 unless the status is ``ok``.

    Evaluated left to right in doubles:
    co2_per_pax = 3.16 * corrected_km * fuel / 1000 * 0.85 / (seats * 0.80).
    """
    ok = F.col("emission_status") == F.lit("ok")
    seats_occupied = F.col("seats") * F.lit(factors.load_factor)
    per_pax = (
        F.lit(factors.co2_per_kg_fuel) * corrected_km(F.col("distance_km"), factors)
        * F.col("fuel_kg_per_km") / F.lit(1000.0) * F.lit(factors.passenger_share) / seats_occupied
    )
    zero = F.lit(0.0)
    return df.withColumns({
        "flight_seats": F.when(ok, seats_occupied).otherwise(zero),
        "co2_per_pax": F.when(ok, per_pax).otherwise(zero),
        "co2_flight_total": F.when(ok, per_pax * seats_occupied).otherwise(zero),
    })


def enrich_routes(
    routes: DataFrame,
    known: DataFrame,
    fuel: DataFrame,
    factors: EmissionFactors = DEFAULT_FACTORS,
) -> DataFrame:
    """Codes, airports, distance, fuel, status and CO2 for rows that already passed the route filter.

    ``routes`` holds the projected route fields; every other column passes through.
    """
    df = with_airport_codes(routes)
    df = with_airports(df, known)
    df = with_distance(df)
    df = with_fuel_profile(df, fuel)
    df = with_emission_status(df)
    return with_emissions(df, factors)


def estimate_emissions(
    flights: DataFrame,
    airports_lookup: DataFrame,
    fuel_lookup: DataFrame,
    factors: EmissionFactors = DEFAULT_FACTORS,
    keep: tuple[str, ...] = (),
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Emission records for every flight observation that names both route ends.

    ``flights`` carries the raw route fields (from_raw, to_raw, aircraft_type,
    ...); ``airports_lookup`` and ``fuel_lookup`` are the deduplicated lookups
    from :mod:`contrail.sources.lookups`.  Rows without an estimate are kept
    with zeros and a status that says why.  ``keep`` names extra input columns
    to carry in front of the record columns (record columns appear once).
    """
    routes = project_routes(filter_routes(flights), keep=keep)
    known, fuel = lookups_for_join(airports_lookup, fuel_lookup, max_broadcast_rows)
    extra = [c for c in keep if c not in RECORD_COLUMN_NAMES]
    return enrich_routes(routes, known, fuel, factors).select(*extra, *RECORD_COLUMN_NAMES)


def reestimate(
    records: DataFrame, airports_lookup: DataFrame, fuel_lookup: DataFrame, factors: EmissionFactors = DEFAULT_FACTORS
) -> DataFrame:
    """Estimate logged records again from their airport codes and aircraft type, used as they are.

    Distance, countries, measures and emission_status are worked out anew; all other columns stay.
    """
    known, fuel = lookups_for_join(airports_lookup, fuel_lookup)
    df = with_airports(records.drop("from_country", "to_country", "distance_km"), known)
    df = with_emission_status(with_fuel_profile(with_distance(df), fuel))
    return with_emissions(df, factors).drop(
        "from_latitude", "from_longitude", "to_latitude", "to_longitude", "fuel_kg_per_km", "seats", "_fuel_row"
    )
