"""Batch plans over a folder of landed tables.

Each public function takes a session and the folder that holds the tables
(``observations``, ``airports``, ``fuel_profiles``, ``feed_messages``,
``snapshots``, ``legacy_archives``, ``emission_log_lines``) and returns a
DataFrame; nothing is collected to the driver.

* ``flights``    per-route plans: projection, filter, codes, lookups, distance, status, records, log lines
* ``reports``    the seven CO2 means, route and band summaries, distance listings
* ``telemetry``  speed and altitude means, aircraft near a point
* ``quality``    emission statuses, unresolved codes, unknown types, rejects, feed lateness and copies
* ``sketches``   approximate quantiles and distinct counts
* ``legs``       continuous flights and the reports built on them
* ``jobs``       whole batch jobs that write logs, reports, archives and topics
* ``*_sql``      DuckDB statements of what the plans return, used by the tests
"""
