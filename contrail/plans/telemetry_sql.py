"""DuckDB SQL stating what the telemetry plans of :mod:`contrail.plans.telemetry` return."""

SPEED_ALTITUDE_BY_MANUFACTURER = """
SELECT aircraft_manufacturer, avg(speed) AS avg_speed, avg(altitude) AS avg_altitude
FROM observations GROUP BY aircraft_manufacturer
"""

SPEED_ALTITUDE_BY_ORIGIN = """
SELECT from_raw, avg(speed) AS avg_speed, avg(altitude) AS avg_altitude
FROM observations GROUP BY from_raw
"""

SPEED_BY_MANUFACTURER = """
SELECT aircraft_manufacturer, avg(speed) AS avg_speed FROM observations GROUP BY aircraft_manufacturer
"""

FLIGHTS_NEAR_POINT = """
WITH p AS (
  SELECT snapshot_id, seq, aircraft_id, call_sign, latitude, longitude,
         sin(radians(latitude)) * sin(radians(40.416775)) + cos(radians(latitude)) * cos(radians(40.416775))
           * cos(radians(longitude) - radians(-3.703790)) AS raw_cos
  FROM observations WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), d AS (
  SELECT *, 60.0::DOUBLE * 1.852::DOUBLE * degrees(acos(CASE WHEN raw_cos > 1 THEN 1.0::DOUBLE WHEN raw_cos < -1 THEN -1.0::DOUBLE
                                             ELSE raw_cos END)) AS distance_km
  FROM p
)
SELECT snapshot_id, seq, aircraft_id, call_sign, latitude, longitude, distance_km
FROM d WHERE distance_km >= 0 AND distance_km <= 100
"""
