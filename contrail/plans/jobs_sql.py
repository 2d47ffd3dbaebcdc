"""DuckDB SQL stating what the whole batch jobs of :mod:`contrail.plans.jobs` return."""

from contrail.plans.flights_sql import LOOKUPS_AND_ROUTES
from contrail.plans.reports_sql import PARSED_LOG

_LOG_COLUMNS = """call_sign, operated_by, operated_by_icao, airline_country, from_airport, to_airport,
       distance_km, aircraft_type, aircraft_manufacturer, number_of_engines, aircraft_year,
       from_country, to_country, co2_per_pax, co2_flight_total, flight_seats"""

# The emission log written from the observations and read back: the records without their status.
BACKFILL_EMISSION_LOG = LOOKUPS_AND_ROUTES + f"SELECT {_LOG_COLUMNS} FROM records"

EMISSION_REPORTS = PARSED_LOG + """
SELECT 'PerCountry' AS report, airline_country AS group_value, avg(co2_per_pax) AS avg_co2_per_pax FROM log GROUP BY 2
UNION ALL SELECT 'PerAircraft', aircraft_type, avg(co2_per_pax) FROM log GROUP BY 2
UNION ALL SELECT 'Destination', to_airport, avg(co2_per_pax) FROM log GROUP BY 2
UNION ALL SELECT 'Origin', from_airport, avg(co2_per_pax) FROM log GROUP BY 2
UNION ALL SELECT 'Airline', operated_by, avg(co2_per_pax) FROM log GROUP BY 2
UNION ALL SELECT 'FromCountry', from_country, avg(co2_per_pax) FROM log GROUP BY 2
UNION ALL SELECT 'ToCountry', to_country, avg(co2_per_pax) FROM log GROUP BY 2
"""

# The mean-by-aircraft-type report file read back in line order.
REPORT_SINK = PARSED_LOG + """
, means AS (SELECT aircraft_type, avg(co2_per_pax) AS avg_co2_per_pax FROM log GROUP BY aircraft_type)
SELECT CAST(row_number() OVER (ORDER BY aircraft_type ASC NULLS FIRST) AS INTEGER) AS line_no,
       aircraft_type, avg_co2_per_pax
FROM means
"""
