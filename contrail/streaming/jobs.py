"""Streaming plans over a folder of landed tables, run to completion.

Each function streams a landed table as a file source, runs the streaming
job with the ``availableNow`` trigger (everything that has landed, in as
many micro-batches as the source limits allow, then stop) and returns the
job's output read back.  On a live feed the same jobs run with their
processing-time trigger and a Kafka or file source.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from contrail.operators.enrich import estimate_emissions
from contrail.plans.common import airport_lookup, fuel_lookup
from contrail.schemas import (
    LOG_COLUMN_NAMES,
    LOG_SCHEMA,
    MESSAGE_SCHEMA,
    OBSERVATION_SCHEMA,
    RECORD_COLUMN_NAMES,
    SNAPSHOT_TABLE_SCHEMA,
)
from contrail.sinks.emission_log import start_emission_log_stream
from contrail.sources.emission_log import read_log_records
from contrail.sources.tables import read_table, read_table_stream
from contrail.streaming.enrich import EnrichmentJob, Lookups, message_records, start_emission_stream
from contrail.streaming.hourly import HourlyEmissionJob, allowed_delay
from contrail.streaming.ingest import SnapshotIngestJob
from contrail.streaming.metrics import latest_rows, running_co2_by_airline, running_route_counts, start_update_stream
from contrail.streaming.positions import PositionLandingJob
from contrail.streaming.topic_log import TopicLogJob
from contrail.workspace import new_work_dir

RUN_TO_END = {"availableNow": True}

# Files per micro-batch when streaming a landed table: bounds the size of one
# batch without turning a large table into millions of tiny batches.
FILES_PER_BATCH = 1000


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_stream(spark, tables_dir, "feed_messages", MESSAGE_SCHEMA, FILES_PER_BATCH)


def _lookups(spark: SparkSession, tables_dir: str) -> Lookups:
    return Lookups.load(airport_lookup(spark, tables_dir), fuel_lookup(spark, tables_dir))


def _read_or_empty(spark: SparkSession, path: str, columns: tuple[str, ...], schema) -> DataFrame:
    """What a stream wrote; no rows if it had nothing to write, so that the folder does not exist."""
    try:
        return spark.read.parquet(path).select(*columns)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def flight_stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw position topic read as a stream from its first message: every value, unchanged."""
    out = new_work_dir(spark, "flight_stream_source")
    query = (
        _messages(spark, tables_dir).select("value")
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(**RUN_TO_END)
        .start(f"{out}/values")
    )
    query.awaitTermination()
    return _read_or_empty(spark, f"{out}/values", ("value",), "value string")


def stream_emissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stateless enrichment stream over everything landed; live runs keep the 95-second trigger."""
    out = new_work_dir(spark, "stream_emissions")
    lookups = _lookups(spark, tables_dir)
    query = start_emission_stream(_messages(spark, tables_dir), lookups, f"{out}/records", f"{out}/checkpoint", RUN_TO_END)
    query.awaitTermination()
    schema = message_records(spark.createDataFrame([], MESSAGE_SCHEMA), lookups).schema
    return _read_or_empty(spark, f"{out}/records", RECORD_COLUMN_NAMES, schema)


def enrich_flight_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole enrichment job: quarantine, enrich, append the log and count, per micro-batch."""
    out = new_work_dir(spark, "enrich_flight_stream")
    lookups = _lookups(spark, tables_dir)
    job = EnrichmentJob(spark, lookups, out)
    job.start(_messages(spark, tables_dir), f"{out}/checkpoint", RUN_TO_END).awaitTermination()
    schema = message_records(spark.createDataFrame([], MESSAGE_SCHEMA), lookups).schema
    return _read_or_empty(spark, f"{out}/records", RECORD_COLUMN_NAMES, schema)


def publish_live_emissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live job from topic to topic: messages as a broker delivers them in, emission log lines out."""
    out = new_work_dir(spark, "publish_live_emissions")
    job = EnrichmentJob(spark, _lookups(spark, tables_dir), out, land_topic=True)
    job.start(_messages(spark, tables_dir).drop("msg_id"), f"{out}/checkpoint", RUN_TO_END).awaitTermination()
    columns = ("topic", "key", "value")
    return _read_or_empty(spark, f"{out}/topic", columns, "topic string, key string, value string")


def emission_topic_to_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines arriving on the emission topic appended to the ``;`` log; returns the log read back."""
    out = new_work_dir(spark, "emission_topic_to_log")
    lines = read_table_stream(spark, tables_dir, "emission_log_lines", max_files_per_trigger=FILES_PER_BATCH)
    job = TopicLogJob(spark, out)
    job.start(lines.select(lines["line"].alias("value")), f"{out}/checkpoint", RUN_TO_END).awaitTermination()
    try:
        return job.records()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def stream_co2_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running records and mean CO2 per passenger by operator over the position stream."""
    out = new_work_dir(spark, "stream_co2_by_airline")
    records = message_records(_messages(spark, tables_dir), _lookups(spark, tables_dir))
    query = start_update_stream(running_co2_by_airline(records), f"{out}/updates", f"{out}/checkpoint", RUN_TO_END)
    query.awaitTermination()
    return latest_rows(spark, f"{out}/updates", ("operated_by",), ("records", "avg_co2_per_pax"))


def stream_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of messages, decodable messages and routes over the position stream."""
    out = new_work_dir(spark, "stream_route_counts")
    counts = running_route_counts(_messages(spark, tables_dir))
    query = start_update_stream(counts, f"{out}/updates", f"{out}/checkpoint", RUN_TO_END, output_mode="complete")
    query.awaitTermination()
    return latest_rows(spark, f"{out}/updates", (), ("messages", "decoded", "routes"))


def stream_snapshot_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot documents ingested as a stream: split, archived per snapshot and published."""
    out = new_work_dir(spark, "stream_snapshot_ingest")
    snapshots = read_table_stream(spark, tables_dir, "snapshots", SNAPSHOT_TABLE_SCHEMA, FILES_PER_BATCH)
    job = SnapshotIngestJob(spark, out)
    job.start(snapshots, f"{out}/checkpoint", RUN_TO_END).awaitTermination()
    return job.records()


def emission_log_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations streamed through the estimator into the ``;`` log; returns the log read back."""
    out = new_work_dir(spark, "emission_log_sink")
    observations = read_table_stream(spark, tables_dir, "observations", OBSERVATION_SCHEMA, FILES_PER_BATCH)
    records = estimate_emissions(observations, airport_lookup(spark, tables_dir), fuel_lookup(spark, tables_dir))
    query = start_emission_log_stream(records.select(*LOG_COLUMN_NAMES), f"{out}/log", f"{out}/checkpoint", RUN_TO_END)
    query.awaitTermination()
    return read_log_records(spark, f"{out}/log")


def land_position_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position messages landed as a typed table by day, every distinct position once."""
    out = new_work_dir(spark, "land_position_messages")
    job = PositionLandingJob(spark, out)
    job.start(_messages(spark, tables_dir), f"{out}/checkpoint", RUN_TO_END).awaitTermination()
    return job.positions()


def co2_by_operator_hour_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, flights and their CO2 by operator and hour of position time, late messages included."""
    out = new_work_dir(spark, "co2_by_operator_hour")
    delay = allowed_delay(read_table(spark, tables_dir, "observations"))
    job = HourlyEmissionJob(spark, _lookups(spark, tables_dir), out, delay)
    job.start(_messages(spark, tables_dir), f"{out}/checkpoint", RUN_TO_END).awaitTermination()
    return job.totals()
