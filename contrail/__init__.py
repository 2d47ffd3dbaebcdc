"""contrail: aviation CO2 emission estimates from flight-tracking feeds, on Spark.

The package turns aircraft-list snapshots and position messages into flight
records, joins them to airport and aircraft fuel lookups, computes great-circle
distance and CO2 per passenger and per flight, keeps a semicolon emission log
and reports by airline, aircraft type, airport, country and distance band.

Every step is a DataFrame-to-DataFrame function built from Spark's own column
expressions, so the same code serves batch tables and Structured Streaming.

Sub-packages:

* ``functions``  column expressions (text cleaning, great-circle distance, log fields)
* ``sources``    readers: tables, lookups, snapshots, position messages, emission logs
* ``operators``  row-wise transforms and lookup joins that make emission records
* ``plans``      batch reports, data-quality listings and whole batch jobs
* ``sinks``      writers: JSON Lines archive, message topics, emission log, report files
* ``streaming``  Structured Streaming jobs over position messages and snapshots
* ``catalog``    every plan by name; ``python -m contrail`` runs one from the command line
"""

from contrail.settings import EmissionFactors, DEFAULT_FACTORS

__all__ = ["EmissionFactors", "DEFAULT_FACTORS"]
