"""DuckDB SQL stating what the data-quality plans of :mod:`contrail.plans.quality` return."""

from contrail.plans.flights_sql import LOOKUPS_AND_ROUTES

EMISSION_STATUS_SUMMARY = LOOKUPS_AND_ROUTES + """
SELECT emission_status, count(*) AS records FROM records GROUP BY emission_status
"""

UNRESOLVED_AIRPORT_CODES = LOOKUPS_AND_ROUTES + """
, ends AS (
  SELECT from_airport AS code, 1 AS o, 0 AS d FROM located WHERE from_latitude IS NULL
  UNION ALL
  SELECT to_airport, 0, 1 FROM located WHERE to_latitude IS NULL
)
SELECT code, CAST(sum(o) AS BIGINT) AS as_origin, CAST(sum(d) AS BIGINT) AS as_destination
FROM ends GROUP BY code
"""

UNKNOWN_AIRCRAFT_TYPES = """
SELECT nullif(aircraft_type, 'null') AS aircraft_type, count(*) AS records
FROM observations
WHERE from_raw IS NOT NULL AND to_raw IS NOT NULL AND from_raw <> 'null' AND to_raw <> 'null'
  AND nullif(aircraft_type, 'null') IS NOT NULL
  AND aircraft_type NOT IN (SELECT aircraft_type FROM fuel_profiles WHERE aircraft_type IS NOT NULL)
GROUP BY 1
"""

AIRPORT_IDENT_CONFLICTS = """
SELECT ident, count(*) AS rows, min(airport_ref) AS kept_airport_ref, count(DISTINCT iso_country) AS countries
FROM airports GROUP BY ident HAVING count(*) > 1
"""

FUEL_PROFILE_REJECTS = """
WITH f AS (
  SELECT *, min(profile_id) OVER (PARTITION BY aircraft_type) AS first_id,
         CASE WHEN regexp_full_match(seats, '[0-9]+') THEN TRY_CAST(seats AS INTEGER) END AS seat_count
  FROM fuel_profiles
), r AS (
  SELECT profile_id, aircraft_type, seats,
         CASE WHEN profile_id > first_id THEN 'shadowed'
              WHEN fuel_simple IS NULL THEN 'missing_fuel'
              WHEN seat_count IS NULL THEN 'bad_seats'
              WHEN seat_count = 0 THEN 'zero_seats' END AS reason
  FROM f
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

FLIGHT_MESSAGE_REJECTS = """
SELECT msg_id, kafka_partition, kafka_offset, value FROM feed_messages
WHERE value IS DISTINCT FROM 'EOF' AND NOT CASE WHEN coalesce(json_valid(value), false) THEN json_type(value) = 'OBJECT' ELSE false END
"""

LATE_POSITIONS_BY_SNAPSHOT = """
SELECT snapshot_id, count(*) AS observations,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(position_time) > 60000000) AS late,
       max(epoch_us(received_at) - epoch_us(position_time)) / 1e6 AS max_delay_seconds
FROM observations GROUP BY snapshot_id
"""

DUPLICATE_OBSERVATIONS_BY_SNAPSHOT = """
WITH copies AS (
  SELECT snapshot_id, count(*) AS copies FROM observations
  GROUP BY snapshot_id, seq, aircraft_id, icao_hex, registration, call_sign, from_raw, to_raw, aircraft_type, aircraft_model, aircraft_manufacturer, operated_by, operated_by_icao, airline_country, number_of_engines, aircraft_year, latitude, longitude, altitude, speed, on_ground, position_time, received_at
)
SELECT snapshot_id, CAST(sum(copies) AS BIGINT) AS observations, count(*) AS distinct_observations,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated
FROM copies GROUP BY snapshot_id
"""
