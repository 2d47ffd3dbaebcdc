"""Index of the DuckDB statements of each plan, by plan name."""

from __future__ import annotations

from contrail.plans import flights_sql, jobs_sql, quality_sql, reports_sql, telemetry_sql
from contrail.streaming import jobs_sql as stream_sql

# Plan name -> DuckDB SQL over the landed tables registered as views.
ORACLE_SQL: dict[str, str] = {
    "co2_by_airline_country": reports_sql.CO2_BY_AIRLINE_COUNTRY,
    "co2_by_aircraft_type": reports_sql.CO2_BY_AIRCRAFT_TYPE,
    "co2_by_destination": reports_sql.CO2_BY_DESTINATION,
    "co2_by_origin": reports_sql.CO2_BY_ORIGIN,
    "co2_by_airline": reports_sql.CO2_BY_AIRLINE,
    "co2_by_from_country": reports_sql.CO2_BY_FROM_COUNTRY,
    "co2_by_to_country": reports_sql.CO2_BY_TO_COUNTRY,
    "co2_means_estimated_only": reports_sql.CO2_MEANS_ESTIMATED_ONLY,
    "co2_by_route": reports_sql.CO2_BY_ROUTE,
    "co2_by_distance_band": reports_sql.CO2_BY_DISTANCE_BAND,
    "flights_local": reports_sql.FLIGHTS_LOCAL,
    "flights_medium": reports_sql.FLIGHTS_MEDIUM,
    "flights_large": reports_sql.FLIGHTS_LARGE,
    "co2_by_aircraft_type_from_observations": reports_sql.CO2_BY_AIRCRAFT_TYPE_FROM_OBSERVATIONS,
    "speed_altitude_by_manufacturer": telemetry_sql.SPEED_ALTITUDE_BY_MANUFACTURER,
    "speed_altitude_by_origin": telemetry_sql.SPEED_ALTITUDE_BY_ORIGIN,
    "speed_by_manufacturer": telemetry_sql.SPEED_BY_MANUFACTURER,
    "flights_near_point": telemetry_sql.FLIGHTS_NEAR_POINT,
    "backfill_emission_log": jobs_sql.BACKFILL_EMISSION_LOG,
    "emission_reports": jobs_sql.EMISSION_REPORTS,
    "report_sink": jobs_sql.REPORT_SINK,
    "flight_stream_source": stream_sql.FLIGHT_STREAM_SOURCE,
    "stream_emissions": stream_sql.STREAM_EMISSIONS,
    "enrich_flight_stream": stream_sql.ENRICH_FLIGHT_STREAM,
    "stream_co2_by_airline": stream_sql.STREAM_CO2_BY_AIRLINE,
    "stream_route_counts": stream_sql.STREAM_ROUTE_COUNTS,
    "emission_log_sink": stream_sql.EMISSION_LOG_SINK,
}
