"""Declared schemas: nothing in the pipeline infers types from data."""

from __future__ import annotations

from pyspark.sql import types as T

# Wire field of a position message -> (column name, type).  Text fields keep
# JSON numbers as their digits; numeric fields read only JSON numbers.
WIRE_FIELDS = (
    ("Id", "flight_id", T.LongType()),
    ("From", "from_raw", T.StringType()),
    ("To", "to_raw", T.StringType()),
    ("Type", "aircraft_type", T.StringType()),
    ("Call", "call_sign", T.StringType()),
    ("Man", "aircraft_manufacturer", T.StringType()),
    ("Op", "operated_by", T.StringType()),
    ("OpIcao", "operated_by_icao", T.StringType()),
    ("Engines", "number_of_engines", T.StringType()),
    ("Reg", "registration", T.StringType()),
    ("Cou", "airline_country", T.StringType()),
    ("Year", "aircraft_year", T.StringType()),
    ("Spd", "speed", T.DoubleType()),
    ("Alt", "altitude", T.LongType()),
    ("Lat", "latitude", T.DoubleType()),
    ("Long", "longitude", T.DoubleType()),
)

# What a landed position keeps besides: the aircraft's address and model, and where and when it was.
POSITION_FIELDS = WIRE_FIELDS + (
    ("Icao", "icao_hex", T.StringType()),
    ("Mdl", "aircraft_model", T.StringType()),
    ("Gnd", "on_ground", T.BooleanType()),
    ("PosTime", "position_ms", T.LongType()),
)

# The route and aircraft fields that make an emission record.
ROUTE_FIELDS = (
    "from_raw", "to_raw", "aircraft_type", "call_sign", "aircraft_manufacturer",
    "operated_by", "operated_by_icao", "number_of_engines", "registration",
    "airline_country", "aircraft_year",
)

# The sixteen columns of an emission log record, in file order.
LOG_COLUMNS = (
    ("call_sign", T.StringType()),
    ("operated_by", T.StringType()),
    ("operated_by_icao", T.StringType()),
    ("airline_country", T.StringType()),
    ("from_airport", T.StringType()),
    ("to_airport", T.StringType()),
    ("distance_km", T.IntegerType()),
    ("aircraft_type", T.StringType()),
    ("aircraft_manufacturer", T.StringType()),
    ("number_of_engines", T.StringType()),
    ("aircraft_year", T.StringType()),
    ("from_country", T.StringType()),
    ("to_country", T.StringType()),
    ("co2_per_pax", T.DoubleType()),
    ("co2_flight_total", T.DoubleType()),
    ("flight_seats", T.DoubleType()),
)
LOG_COLUMN_NAMES = tuple(name for name, _ in LOG_COLUMNS)
LOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LOG_COLUMNS])

# An emission record as produced by the estimator: the log columns plus the
# reason a record has or lacks an estimate.
RECORD_COLUMN_NAMES = LOG_COLUMN_NAMES + ("emission_status",)

# Raw position messages as they sit on the topic.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("kafka_partition", T.IntegerType(), True),
    T.StructField("kafka_offset", T.LongType(), True),
    T.StructField("msg_key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
    T.StructField("published_at", T.TimestampType(), True),
])

# Landed snapshot documents.
SNAPSHOT_TABLE_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("receiver", T.StringType(), True),
    T.StructField("body", T.StringType(), True),
])

# Landed observations: one decoded aircraft position per snapshot.
OBSERVATION_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType(), True),
    T.StructField("seq", T.IntegerType(), True),
    T.StructField("aircraft_id", T.LongType(), True),
    T.StructField("icao_hex", T.StringType(), True),
    T.StructField("registration", T.StringType(), True),
    T.StructField("call_sign", T.StringType(), True),
    T.StructField("from_raw", T.StringType(), True),
    T.StructField("to_raw", T.StringType(), True),
    T.StructField("aircraft_type", T.StringType(), True),
    T.StructField("aircraft_model", T.StringType(), True),
    T.StructField("aircraft_manufacturer", T.StringType(), True),
    T.StructField("operated_by", T.StringType(), True),
    T.StructField("operated_by_icao", T.StringType(), True),
    T.StructField("airline_country", T.StringType(), True),
    T.StructField("number_of_engines", T.StringType(), True),
    T.StructField("aircraft_year", T.StringType(), True),
    T.StructField("latitude", T.DoubleType(), True),
    T.StructField("longitude", T.DoubleType(), True),
    T.StructField("altitude", T.LongType(), True),
    T.StructField("speed", T.DoubleType(), True),
    T.StructField("on_ground", T.BooleanType(), True),
    T.StructField("position_time", T.TimestampType(), True),
    T.StructField("received_at", T.TimestampType(), True),
])

# Positions landed from the topic: text fields first, then where and when.
LANDED_POSITION_SCHEMA = T.StructType(
    [T.StructField("aircraft_id", T.LongType(), True)]
    + [T.StructField(name, T.StringType(), True) for name in (
        "icao_hex", "registration", "call_sign", "from_raw", "to_raw", "aircraft_type", "aircraft_model",
        "aircraft_manufacturer", "operated_by", "operated_by_icao", "airline_country", "number_of_engines", "aircraft_year",
    )]
    + [
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("altitude", T.LongType(), True),
        T.StructField("speed", T.DoubleType(), True),
        T.StructField("on_ground", T.BooleanType(), True),
        T.StructField("position_time", T.TimestampType(), True),
        T.StructField("position_date", T.DateType(), True),
    ]
)
