"""DuckDB SQL stating what the log parser and the reports of :mod:`contrail.plans.reports` return.

The parser here uses RE2 through DuckDB (no look-behind, no possessive
quantifiers), an independent statement of the line grammar.
"""

from contrail.plans.flights_sql import LOOKUPS_AND_ROUTES

_QUOTED = '"(?:[^"]|"")*"'
_PLAIN = '[^;"]*'
_FIELD = f"(?:{_QUOTED}|{_PLAIN})"

# Emission log lines parsed into the sixteen typed columns, with a kind per line.
PARSED_LOG = r"""
WITH texts AS (
  SELECT log_file, line_no, line, regexp_replace(line, '\r$', '') AS t FROM emission_log_lines
), split AS (
  SELECT *,
    CASE WHEN regexp_full_match(t, '__FIELD__(?:;__FIELD__)*')
         THEN regexp_extract_all(';' || t, ';(__QUOTED__|__PLAIN__)', 1) END AS raw
  FROM texts
), unquoted AS (
  SELECT *,
    list_transform(raw, lambda f: nullif(CASE WHEN starts_with(f, '"')
                                          THEN replace(substring(f, 2, length(f) - 2), '""', '"')
                                          ELSE f END, 'null')) AS v
  FROM split
), classified AS (
  SELECT *,
    CASE WHEN t = '' OR t = 'CallSign;OperatedBy;OperatedByICAO;AirlineCountry;From;To;Distance;AircraftType;AircraftManufacturer;NumberOfEngines;AircraftYear;FromCountry;ToCountry;CO2PerPax;CO2FlightTotal;FlightSeats'
         THEN 'skip'
         WHEN raw IS NOT NULL
          AND (len(raw) = 16 OR (len(raw) = 17 AND raw[17] = ''))
          AND (v[7] IS NULL OR (regexp_full_match(v[7], '[+-]?[0-9]+') AND TRY_CAST(v[7] AS INTEGER) IS NOT NULL))
          AND (v[14] IS NULL OR regexp_full_match(v[14], '__DOUBLE__'))
          AND (v[15] IS NULL OR regexp_full_match(v[15], '__DOUBLE__'))
          AND (v[16] IS NULL OR regexp_full_match(v[16], '__DOUBLE__'))
         THEN 'record' ELSE 'reject' END AS kind
  FROM unquoted
), log AS (
  SELECT log_file, line_no,
         v[1] AS call_sign, v[2] AS operated_by, v[3] AS operated_by_icao, v[4] AS airline_country,
         v[5] AS from_airport, v[6] AS to_airport, CAST(v[7] AS INTEGER) AS distance_km,
         v[8] AS aircraft_type, v[9] AS aircraft_manufacturer, v[10] AS number_of_engines,
         v[11] AS aircraft_year, v[12] AS from_country, v[13] AS to_country,
         CAST(v[14] AS DOUBLE) AS co2_per_pax, CAST(v[15] AS DOUBLE) AS co2_flight_total,
         CAST(v[16] AS DOUBLE) AS flight_seats
  FROM classified WHERE kind = 'record'
)
""".replace("__FIELD__", _FIELD).replace("__QUOTED__", _QUOTED).replace("__PLAIN__", _PLAIN).replace(
    "__DOUBLE__", "[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?(?:NaN|Infinity)"
)

EMISSION_LOG_SCAN = PARSED_LOG + "SELECT * FROM log"

EMISSION_LOG_REJECTS = PARSED_LOG + "SELECT log_file, line_no, line FROM classified WHERE kind = 'reject'"

EMISSION_LOG_REJECT_REASONS = PARSED_LOG + """
SELECT CASE WHEN raw IS NULL THEN 'unbalanced_quotes'
            WHEN NOT (len(raw) = 16 OR (len(raw) = 17 AND raw[17] = '')) THEN 'field_count'
            ELSE 'bad_number' END AS reason,
       count(*) AS lines
FROM classified WHERE kind = 'reject' GROUP BY 1
"""


def _mean_by(column: str) -> str:
    return PARSED_LOG + f"""
SELECT {column}, avg(co2_per_pax) AS avg_co2_per_pax FROM log GROUP BY {column}
ORDER BY {column} ASC NULLS FIRST
"""


CO2_BY_AIRLINE_COUNTRY = _mean_by("airline_country")
CO2_BY_AIRCRAFT_TYPE = _mean_by("aircraft_type")
CO2_BY_DESTINATION = _mean_by("to_airport")
CO2_BY_ORIGIN = _mean_by("from_airport")
CO2_BY_AIRLINE = _mean_by("operated_by")
CO2_BY_FROM_COUNTRY = _mean_by("from_country")
CO2_BY_TO_COUNTRY = _mean_by("to_country")

CO2_MEANS_ESTIMATED_ONLY = PARSED_LOG + """
, est AS (SELECT * FROM log WHERE flight_seats > 0)
SELECT 'airline_country' AS report, airline_country AS group_value, count(*) AS records, avg(co2_per_pax) AS avg_co2_per_pax FROM est GROUP BY 2
UNION ALL SELECT 'aircraft_type', aircraft_type, count(*), avg(co2_per_pax) FROM est GROUP BY 2
UNION ALL SELECT 'to_airport', to_airport, count(*), avg(co2_per_pax) FROM est GROUP BY 2
UNION ALL SELECT 'from_airport', from_airport, count(*), avg(co2_per_pax) FROM est GROUP BY 2
UNION ALL SELECT 'operated_by', operated_by, count(*), avg(co2_per_pax) FROM est GROUP BY 2
UNION ALL SELECT 'from_country', from_country, count(*), avg(co2_per_pax) FROM est GROUP BY 2
UNION ALL SELECT 'to_country', to_country, count(*), avg(co2_per_pax) FROM est GROUP BY 2
"""

CO2_BY_ROUTE = PARSED_LOG + """
SELECT from_airport, to_airport, count(*) AS records, avg(co2_per_pax) AS avg_co2_per_pax
FROM log GROUP BY from_airport, to_airport
"""

CO2_BY_DISTANCE_BAND = PARSED_LOG + """
SELECT CASE WHEN distance_km <= 700 THEN 'local' WHEN distance_km <= 3000 THEN 'medium' ELSE 'large' END AS band,
       count(*) AS records, avg(co2_per_pax) AS avg_co2_per_pax
FROM log WHERE distance_km IS NOT NULL GROUP BY 1
"""


def _listing(condition: str) -> str:
    return PARSED_LOG + f"""
SELECT distance_km, co2_per_pax, from_airport, to_airport, operated_by, aircraft_type
FROM log WHERE {condition}
ORDER BY co2_per_pax ASC NULLS FIRST, distance_km ASC NULLS FIRST, from_airport ASC NULLS FIRST,
         to_airport ASC NULLS FIRST, operated_by ASC NULLS FIRST, aircraft_type ASC NULLS FIRST
"""


FLIGHTS_LOCAL = _listing("distance_km <= 700")
FLIGHTS_MEDIUM = _listing("distance_km > 700 AND distance_km <= 3000")
FLIGHTS_LARGE = _listing("distance_km > 3000")

CO2_BY_AIRCRAFT_TYPE_FROM_OBSERVATIONS = LOOKUPS_AND_ROUTES + """
SELECT aircraft_type, count(*) AS records, count(*) FILTER (WHERE emission_status = 'ok') AS estimated,
       avg(co2_per_pax) AS avg_co2_per_pax
FROM records GROUP BY aircraft_type
"""
