"""Lookup files read from CSV keep the first row of each key in file order."""

from contrail.sources.lookups import airports_scan, fuel_scan, read_airports_csv, read_fuel_csv

# Invented airport and fuel files; LEMD and A320 repeat with later rows that must lose.
AIRPORTS_CSV = """ident,name,latitude_deg,longitude_deg,iso_country
LEMD,Madrid,40.4719,-3.5626,ES
LEBL,"Barcelona, El Prat",41.2971,2.0785,ES
EGLL,London,51.4706,-0.4619,GB
KJFK,New York,40.6398,-73.7789,US
LEMD,Duplicate that must lose,0.0,0.0,XX
NOCO,No coordinates,,,NC
"""

FUEL_CSV = """Type;FuelSimple;Seats
A320;3.0;180
B744;12.0;400
ZERO;3.0;0
CRGO;9.0;N/A
A320;99.0;1
"""


def test_airports_csv_first_row_wins(spark, tmp_path):
    path = tmp_path / "airports.csv"
    path.write_text(AIRPORTS_CSV)
    rows = {r.ident: r for r in airports_scan(read_airports_csv(spark, str(path)), "file_order").collect()}
    assert set(rows) == {"LEMD", "LEBL", "EGLL", "KJFK", "NOCO"}
    assert (rows["LEMD"].latitude_deg, rows["LEMD"].iso_country) == (40.4719, "ES")
    assert rows["NOCO"].latitude_deg is None and rows["NOCO"].iso_country == "NC"


def test_fuel_csv_first_row_wins(spark, tmp_path):
    path = tmp_path / "fuel.csv"
    path.write_text(FUEL_CSV)
    rows = {r.aircraft_type: r for r in fuel_scan(read_fuel_csv(spark, str(path)), "file_order").collect()}
    assert (rows["A320"].fuel_kg_per_km, rows["A320"].seats) == (3.0, 180)
    assert rows["ZERO"].seats == 0 and rows["CRGO"].seats is None
