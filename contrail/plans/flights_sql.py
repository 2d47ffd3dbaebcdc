"""DuckDB SQL stating what the per-observation plans of :mod:`contrail.plans.flights` return.

Each constant is one query over the landed tables registered as views under
their own names.  The tests run them in DuckDB and compare with the Spark
plans; they are an independent statement of the semantics, not the way the
plans run.
"""

# Airport and fuel lookups reduced to their earliest row per key, routes
# filtered, projected and cut to codes.  ``__FLIGHTS__`` names the relation the
# flights come from and ``__SOURCE__`` holds any CTE that defines it.
_EMISSION_CTES = r"""
WITH __SOURCE__ airport_first AS (
  SELECT ident, latitude_deg, longitude_deg, iso_country
  FROM (SELECT *, row_number() OVER (PARTITION BY ident ORDER BY airport_ref) AS rn FROM airports)
  WHERE rn = 1
), known AS (
  SELECT * FROM airport_first WHERE latitude_deg IS NOT NULL AND longitude_deg IS NOT NULL
), fuel_first AS (
  SELECT aircraft_type, fuel_simple AS fuel_kg_per_km,
         CASE WHEN regexp_full_match(seats, '[0-9]+') THEN TRY_CAST(seats AS INTEGER) END AS seats
  FROM (SELECT *, row_number() OVER (PARTITION BY aircraft_type ORDER BY profile_id) AS rn FROM fuel_profiles)
  WHERE rn = 1
), routes AS (
  SELECT * FROM __FLIGHTS__
  WHERE from_raw IS NOT NULL AND to_raw IS NOT NULL AND from_raw <> 'null' AND to_raw <> 'null'
), coded AS (
  SELECT from_raw, to_raw,
         nullif(call_sign, 'null') AS call_sign, nullif(operated_by, 'null') AS operated_by,
         nullif(operated_by_icao, 'null') AS operated_by_icao, nullif(airline_country, 'null') AS airline_country,
         nullif(aircraft_type, 'null') AS aircraft_type, nullif(aircraft_manufacturer, 'null') AS aircraft_manufacturer,
         nullif(number_of_engines, 'null') AS number_of_engines, nullif(aircraft_year, 'null') AS aircraft_year,
         substring(regexp_replace(from_raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 1, 4) AS from_airport,
         substring(regexp_replace(to_raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 1, 4) AS to_airport
  FROM routes
), located AS (
  SELECT c.*,
         o.latitude_deg AS from_latitude, o.longitude_deg AS from_longitude,
         d.latitude_deg AS to_latitude, d.longitude_deg AS to_longitude,
         (o.ident IS NOT NULL AND d.ident IS NOT NULL) AS both_known,
         CASE WHEN o.ident IS NOT NULL AND d.ident IS NOT NULL THEN o.iso_country END AS from_country,
         CASE WHEN o.ident IS NOT NULL AND d.ident IS NOT NULL THEN d.iso_country END AS to_country
  FROM coded c
  LEFT JOIN known o ON c.from_airport = o.ident
  LEFT JOIN known d ON c.to_airport = d.ident
), angled AS (
  SELECT *,
         sin(radians(from_latitude)) * sin(radians(to_latitude))
           + cos(radians(from_latitude)) * cos(radians(to_latitude))
             * cos(radians(from_longitude) - radians(to_longitude)) AS raw_cos
  FROM located
), measured AS (
  SELECT *,
         CASE WHEN both_known THEN CAST(trunc(
           60.0::DOUBLE * 1.852::DOUBLE * degrees(acos(CASE WHEN raw_cos > 1 THEN 1.0::DOUBLE
                                            WHEN raw_cos < -1 THEN -1.0::DOUBLE ELSE raw_cos END))) AS INTEGER)
         ELSE 0 END AS distance_km
  FROM angled
), fueled AS (
  SELECT m.*, f.fuel_kg_per_km, f.seats, f.aircraft_type IS NOT NULL AS fuel_row
  FROM measured m LEFT JOIN fuel_first f ON m.aircraft_type = f.aircraft_type
), statused AS (
  SELECT *,
         CASE WHEN NOT both_known THEN 'unknown_airport'
              WHEN distance_km = 0 THEN 'zero_distance'
              WHEN aircraft_type IS NULL THEN 'missing_type'
              WHEN NOT fuel_row THEN 'unknown_type'
              WHEN fuel_kg_per_km IS NULL OR seats IS NULL OR seats <= 0 THEN 'bad_profile'
              ELSE 'ok' END AS emission_status,
         CASE WHEN distance_km < 550 THEN distance_km + 50
              WHEN distance_km < 5500 THEN distance_km + 100
              ELSE distance_km + 125 END AS corrected_km
  FROM fueled
), records AS (
  SELECT call_sign, operated_by, operated_by_icao, airline_country, from_airport, to_airport,
         distance_km, aircraft_type, aircraft_manufacturer, number_of_engines, aircraft_year,
         from_country, to_country,
         CASE WHEN emission_status = 'ok'
              THEN 3.16::DOUBLE * corrected_km * fuel_kg_per_km / 1000.0::DOUBLE * 0.85::DOUBLE / (seats * 0.8::DOUBLE)
              ELSE 0.0::DOUBLE END AS co2_per_pax,
         CASE WHEN emission_status = 'ok'
              THEN 3.16::DOUBLE * corrected_km * fuel_kg_per_km / 1000.0::DOUBLE * 0.85::DOUBLE / (seats * 0.8::DOUBLE) * (seats * 0.8::DOUBLE)
              ELSE 0.0::DOUBLE END AS co2_flight_total,
         CASE WHEN emission_status = 'ok' THEN seats * 0.8::DOUBLE ELSE 0.0::DOUBLE END AS flight_seats,
         emission_status
  FROM statused
)
"""


def emission_ctes(flights: str = "observations", source: str = "") -> str:
    """The CTEs down to ``records`` for flights read from ``flights`` (defined by ``source``, if given)."""
    return _EMISSION_CTES.replace("__FLIGHTS__", flights).replace("__SOURCE__", f"{source}," if source else "")


LOOKUPS_AND_ROUTES = emission_ctes()

# Position messages that are one JSON object, with their wire fields under the
# observation column names.
DECODED_MESSAGES = r"""message_kinds AS (
  SELECT value, CASE WHEN coalesce(json_valid(value), false) THEN json_type(value) = 'OBJECT' ELSE false END AS parsed
  FROM feed_messages
), decoded_messages AS (
  SELECT
         CASE WHEN parsed THEN json_extract_string(value, '$.From') END AS from_raw,
         CASE WHEN parsed THEN json_extract_string(value, '$.To') END AS to_raw,
         CASE WHEN parsed THEN json_extract_string(value, '$.Type') END AS aircraft_type,
         CASE WHEN parsed THEN json_extract_string(value, '$.Call') END AS call_sign,
         CASE WHEN parsed THEN json_extract_string(value, '$.Man') END AS aircraft_manufacturer,
         CASE WHEN parsed THEN json_extract_string(value, '$.Op') END AS operated_by,
         CASE WHEN parsed THEN json_extract_string(value, '$.OpIcao') END AS operated_by_icao,
         CASE WHEN parsed THEN json_extract_string(value, '$.Engines') END AS number_of_engines,
         CASE WHEN parsed THEN json_extract_string(value, '$.Reg') END AS registration,
         CASE WHEN parsed THEN json_extract_string(value, '$.Cou') END AS airline_country,
         CASE WHEN parsed THEN json_extract_string(value, '$.Year') END AS aircraft_year
  FROM message_kinds WHERE parsed
)"""

MESSAGE_EMISSIONS = emission_ctes("decoded_messages", DECODED_MESSAGES) + "SELECT * FROM records"

ROUTE_PROJECTION = r"""
SELECT nullif(from_raw, 'null') AS from_raw, nullif(to_raw, 'null') AS to_raw,
       nullif(aircraft_type, 'null') AS aircraft_type, nullif(call_sign, 'null') AS call_sign,
       nullif(aircraft_manufacturer, 'null') AS aircraft_manufacturer, nullif(operated_by, 'null') AS operated_by,
       nullif(operated_by_icao, 'null') AS operated_by_icao, nullif(number_of_engines, 'null') AS number_of_engines,
       nullif(registration, 'null') AS registration, nullif(airline_country, 'null') AS airline_country,
       nullif(aircraft_year, 'null') AS aircraft_year
FROM observations
"""

ROUTE_FILTER = r"""
SELECT * FROM observations
WHERE from_raw IS NOT NULL AND to_raw IS NOT NULL AND from_raw <> 'null' AND to_raw <> 'null'
"""

ROUTE_AIRPORT_CODES = LOOKUPS_AND_ROUTES + "SELECT from_raw, to_raw, from_airport, to_airport FROM coded"

ROUTE_AIRPORT_JOIN = LOOKUPS_AND_ROUTES + """
SELECT from_airport, to_airport, from_latitude, from_longitude, to_latitude, to_longitude,
       from_country, to_country
FROM located
"""

ROUTE_DISTANCE = LOOKUPS_AND_ROUTES + "SELECT from_airport, to_airport, distance_km FROM measured"

DISTANCE_CORRECTION = LOOKUPS_AND_ROUTES + "SELECT distance_km, corrected_km FROM statused"

FUEL_PROFILE_JOIN = LOOKUPS_AND_ROUTES + "SELECT aircraft_type, fuel_kg_per_km, seats FROM fueled"

EMISSION_ELIGIBILITY = LOOKUPS_AND_ROUTES + """
SELECT from_airport, to_airport, aircraft_type, distance_km, emission_status FROM statused
"""

FLIGHT_EMISSIONS = LOOKUPS_AND_ROUTES + "SELECT * FROM records"

ROUTE_COUNTS = r"""
SELECT count(*) AS messages,
       count(*) FILTER (WHERE from_raw IS NOT NULL AND to_raw IS NOT NULL
                          AND from_raw <> 'null' AND to_raw <> 'null') AS routes
FROM observations
"""

ROUTE_COUNTS_BY_SNAPSHOT = r"""
SELECT snapshot_id, count(*) AS messages,
       count(*) FILTER (WHERE from_raw IS NOT NULL AND to_raw IS NOT NULL
                          AND from_raw <> 'null' AND to_raw <> 'null') AS routes
FROM observations GROUP BY snapshot_id
"""

AIRPORTS_SCAN = r"""
SELECT ident, latitude_deg, longitude_deg, iso_country
FROM (SELECT *, row_number() OVER (PARTITION BY ident ORDER BY airport_ref) AS rn FROM airports)
WHERE rn = 1
"""

FUEL_SCAN = r"""
SELECT aircraft_type, fuel_simple AS fuel_kg_per_km,
       CASE WHEN regexp_full_match(seats, '[0-9]+') THEN TRY_CAST(seats AS INTEGER) END AS seats
FROM (SELECT *, row_number() OVER (PARTITION BY aircraft_type ORDER BY profile_id) AS rn FROM fuel_profiles)
WHERE rn = 1
"""

# Wire fields decoded with DuckDB's JSON functions: text fields as text (numbers
# as their digits), numeric fields only from JSON numbers.
FLIGHT_JSON_DECODE = r"""
WITH m AS (
  SELECT msg_id, value, CASE WHEN coalesce(json_valid(value), false) THEN json_type(value) = 'OBJECT' ELSE false END AS parsed
  FROM feed_messages
)
SELECT msg_id, parsed,
  CASE WHEN parsed AND json_type(value, '$.Id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.Id') AS BIGINT) END AS flight_id,
  CASE WHEN parsed THEN json_extract_string(value, '$.From') END AS from_raw,
  CASE WHEN parsed THEN json_extract_string(value, '$.To') END AS to_raw,
  CASE WHEN parsed THEN json_extract_string(value, '$.Type') END AS aircraft_type,
  CASE WHEN parsed THEN json_extract_string(value, '$.Call') END AS call_sign,
  CASE WHEN parsed THEN json_extract_string(value, '$.Man') END AS aircraft_manufacturer,
  CASE WHEN parsed THEN json_extract_string(value, '$.Op') END AS operated_by,
  CASE WHEN parsed THEN json_extract_string(value, '$.OpIcao') END AS operated_by_icao,
  CASE WHEN parsed THEN json_extract_string(value, '$.Engines') END AS number_of_engines,
  CASE WHEN parsed THEN json_extract_string(value, '$.Reg') END AS registration,
  CASE WHEN parsed THEN json_extract_string(value, '$.Cou') END AS airline_country,
  CASE WHEN parsed THEN json_extract_string(value, '$.Year') END AS aircraft_year,
  CASE WHEN parsed AND json_type(value, '$.Spd') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.Spd') AS DOUBLE) END AS speed,
  CASE WHEN parsed AND json_type(value, '$.Alt') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.Alt') AS BIGINT) END AS altitude,
  CASE WHEN parsed AND json_type(value, '$.Lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.Lat') AS DOUBLE) END AS latitude,
  CASE WHEN parsed AND json_type(value, '$.Long') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.Long') AS DOUBLE) END AS longitude
FROM m
"""
