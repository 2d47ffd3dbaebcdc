"""DuckDB SQL stating what the streaming plans of :mod:`contrail.streaming.jobs` return once drained."""

from contrail.plans.flights_sql import DECODED_MESSAGES, MESSAGE_EMISSIONS, emission_ctes
from contrail.plans.jobs_sql import BACKFILL_EMISSION_LOG

FLIGHT_STREAM_SOURCE = "SELECT value FROM feed_messages"

# Both enrichment streams return the emission records of the decodable messages.
STREAM_EMISSIONS = MESSAGE_EMISSIONS
ENRICH_FLIGHT_STREAM = MESSAGE_EMISSIONS

STREAM_CO2_BY_AIRLINE = emission_ctes("decoded_messages", DECODED_MESSAGES) + """
SELECT operated_by, count(*) AS records, avg(co2_per_pax) AS avg_co2_per_pax FROM records GROUP BY operated_by
"""

STREAM_ROUTE_COUNTS = """
WITH m AS (
  SELECT value, CASE WHEN coalesce(json_valid(value), false) THEN json_type(value) = 'OBJECT' ELSE false END AS parsed
  FROM feed_messages
)
SELECT count(*) FILTER (WHERE value IS DISTINCT FROM 'EOF') AS messages,
       count(*) FILTER (WHERE parsed) AS decoded,
       count(*) FILTER (WHERE from_raw IS NOT NULL AND from_raw <> 'null' AND to_raw IS NOT NULL AND to_raw <> 'null') AS routes
FROM (
  SELECT value, parsed,
         CASE WHEN parsed THEN json_extract_string(value, '$.From') END AS from_raw,
         CASE WHEN parsed THEN json_extract_string(value, '$.To') END AS to_raw
  FROM m
)
"""

# The log appended by the stream over the observations, read back.
EMISSION_LOG_SINK = BACKFILL_EMISSION_LOG
