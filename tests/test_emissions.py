"""Distance tiers, statuses and the CO2 formula on small invented lookups and flights."""

import math

import pytest
from pyspark.sql import functions as F

from contrail.operators import estimate_emissions
from contrail.operators.enrich import corrected_km, with_emissions
from contrail.sources.lookups import airports_scan, fuel_scan

# Invented airports and fuel profiles; LEMD repeats with a later row that must lose.
AIRPORTS = [
    (1, "LEMD", 40.4719, -3.5626, "ES"),
    (2, "LEBL", 41.2971, 2.0785, "ES"),
    (3, "EGLL", 51.4706, -0.4619, "GB"),
    (4, "KJFK", 40.6398, -73.7789, "US"),
    (5, "LEMD", 0.0, 0.0, "XX"),
    (6, "NOCO", None, None, "NC"),
]
FUEL = [
    (1, "A320", 3.0, "180"),
    (2, "B744", 12.0, "400"),
    (3, "ZERO", 3.0, "0"),
    (4, "CRGO", 9.0, "N/A"),
    (5, "A320", 99.0, "1"),
    (6, "NOFL", None, "150"),
    (7, "PAD", 3.0, " 150 "),
]

FLIGHT_COLUMNS = ("call_sign", "from_raw", "to_raw", "aircraft_type", "operated_by", "operated_by_icao")


def _flights(spark, rows):
    schema = ", ".join(f"{c} string" for c in FLIGHT_COLUMNS)
    df = spark.createDataFrame(rows, schema)
    for c in ("aircraft_manufacturer", "number_of_engines", "registration", "airline_country", "aircraft_year"):
        df = df.withColumn(c, F.lit("x"))
    return df


def _estimate(spark, rows):
    airports = spark.createDataFrame(
        AIRPORTS, "airport_ref long, ident string, latitude_deg double, longitude_deg double, iso_country string"
    )
    fuel = spark.createDataFrame(FUEL, "profile_id long, aircraft_type string, fuel_simple double, seats string")
    out = estimate_emissions(_flights(spark, rows), airports_scan(airports), fuel_scan(fuel))
    return {r.call_sign: r for r in out.collect()}


def test_lookup_keeps_earliest_row(spark):
    airports = spark.createDataFrame(
        AIRPORTS, "airport_ref long, ident string, latitude_deg double, longitude_deg double, iso_country string"
    )
    lemd = airports_scan(airports).filter("ident = 'LEMD'").collect()
    assert len(lemd) == 1 and lemd[0].iso_country == "ES"


def test_seats_read_only_digits(spark):
    fuel = spark.createDataFrame(FUEL, "profile_id long, aircraft_type string, fuel_simple double, seats string")
    seats = {r.aircraft_type: r.seats for r in fuel_scan(fuel).collect()}
    assert seats == {"A320": 180, "B744": 400, "ZERO": 0, "CRGO": None, "NOFL": 150, "PAD": None}


def test_statuses_and_edges(spark):
    rows = [
        ("ok", "LEMD Madrid", "LEBL Barcelona", "A320", "Example Air", "EXA"),
        ("tab", "\tLEMD Madrid", "LEBL Barcelona ", "A320", "Example Air", "EXA"),
        ("lower", "lemd", "LEBL", "A320", None, None),
        ("empty", "", "LEBL", "A320", None, None),
        ("quote", "O'HA", "LEBL", "A320", None, None),
        ("unknown_dest", "LEMD", "ZZZZ", "A320", None, None),
        ("no_coords", "NOCO", "LEBL", "A320", None, None),
        ("same", "LEMD", "LEMD", "A320", None, None),
        ("no_type", "LEMD", "LEBL", None, None, None),
        ("null_type", "LEMD", "LEBL", "null", None, None),
        ("xxxx", "LEMD", "LEBL", "XXXX", None, None),
        ("lower_type", "LEMD", "LEBL", "a320", None, None),
        ("zero", "LEMD", "LEBL", "ZERO", None, None),
        ("crgo", "LEMD", "LEBL", "CRGO", None, None),
        ("nofuel", "LEMD", "LEBL", "NOFL", None, None),
        ("dropped_null", "null", "LEBL", "A320", None, None),
        ("dropped_missing", None, "LEBL", "A320", None, None),
        ("kept_spaced_null", " null ", "LEBL", "A320", None, None),
    ]
    out = _estimate(spark, rows)
    status = {k: v.emission_status for k, v in out.items()}
    assert status == {
        "ok": "ok", "tab": "ok", "lower": "unknown_airport", "empty": "unknown_airport",
        "quote": "unknown_airport", "unknown_dest": "unknown_airport", "no_coords": "unknown_airport",
        "same": "zero_distance", "no_type": "missing_type", "null_type": "missing_type",
        "xxxx": "unknown_type", "lower_type": "unknown_type", "zero": "bad_profile", "crgo": "bad_profile",
        "nofuel": "bad_profile", "kept_spaced_null": "unknown_airport",
    }
    assert out["tab"].from_airport == "LEMD" and out["tab"].to_airport == "LEBL"
    assert out["ok"].distance_km == 482 and out["ok"].from_country == "ES"
    unknown = out["unknown_dest"]
    assert (unknown.from_country, unknown.to_country, unknown.distance_km) == (None, None, 0)
    assert (unknown.co2_per_pax, unknown.co2_flight_total, unknown.flight_seats) == (0.0, 0.0, 0.0)
    assert out["same"].from_country == "ES" and out["same"].to_country == "ES"
    assert out["xxxx"].distance_km == 482
    assert out["ok"].flight_seats == pytest.approx(144.0)


def test_repeated_flights_stay_repeated(spark):
    rows = [("a", "LEMD", "LEBL", "A320", None, None)] * 3
    airports = spark.createDataFrame(
        AIRPORTS, "airport_ref long, ident string, latitude_deg double, longitude_deg double, iso_country string"
    )
    fuel = spark.createDataFrame(FUEL, "profile_id long, aircraft_type string, fuel_simple double, seats string")
    out = estimate_emissions(_flights(spark, rows), airports_scan(airports), fuel_scan(fuel))
    assert out.count() == 3


@pytest.mark.parametrize("km, corrected", [(0, 50), (1, 51), (549, 599), (550, 650), (5499, 5599), (5500, 5625)])
def test_correction_tiers(spark, km, corrected):
    df = spark.createDataFrame([(km,)], "distance_km int")
    assert df.select(corrected_km(F.col("distance_km"))).first()[0] == corrected


@pytest.mark.parametrize(
    "km, per_pax, total",
    [
        (1, 0.002853875, 0.410958),
        (549, 0.033519042, 4.826742),
        (550, 0.036372917, 5.2377),
        (1000, 0.061554167, 8.8638),
        (5499, 0.313310708, 45.116742),
        (5500, 0.314765625, 45.32625),
    ],
)
def test_co2_formula(spark, km, per_pax, total):
    df = spark.createDataFrame([(km, 3.0, 180, "ok")], "distance_km int, fuel_kg_per_km double, seats int, emission_status string")
    r = with_emissions(df).first()
    assert r.flight_seats == pytest.approx(144.0)
    assert math.isclose(r.co2_per_pax, per_pax, abs_tol=1e-9)
    assert math.isclose(r.co2_flight_total, total, abs_tol=1e-6)


def test_kept_route_fields_are_projected_once(spark):
    airports = spark.createDataFrame(
        AIRPORTS, "airport_ref long, ident string, latitude_deg double, longitude_deg double, iso_country string"
    )
    fuel = spark.createDataFrame(FUEL, "profile_id long, aircraft_type string, fuel_simple double, seats string")
    flights = _flights(spark, [("a", "LEMD", "LEBL", "null", None, None)])
    out = estimate_emissions(flights, airports_scan(airports), fuel_scan(fuel), keep=("from_raw", "aircraft_type"))
    assert len(out.columns) == len(set(out.columns))
    row = out.select("from_raw", "emission_status").first()
    assert (row.from_raw, row.emission_status) == ("LEMD", "missing_type")
