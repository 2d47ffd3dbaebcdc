"""The enrichment stream: position messages in, emission records and the emission log out."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.operators.enrich import enrich_routes, lookups_for_join
from contrail.operators.routes import project_routes, route_present
from contrail.schemas import LOG_COLUMN_NAMES, POSITION_FIELDS, RECORD_COLUMN_NAMES, WIRE_FIELDS
from contrail.operators.log_lines import log_line
from contrail.settings import DEFAULT_FACTORS, DEFAULT_TRIGGER, EMISSION_TOPIC, EmissionFactors
from contrail.sinks.messages import publish, to_messages
from contrail.sinks.emission_log import write_emission_log
from contrail.sources.messages import decode_flights, decoded_where, is_end_marker, message_ids, message_rejects


@dataclass(frozen=True)
class Lookups:
    """Deduplicated airport and fuel lookups, cached and marked for broadcast, loaded once per run."""

    known_airports: DataFrame
    fuel: DataFrame

    @classmethod
    def load(cls, airports_lookup: DataFrame, fuel_lookup: DataFrame) -> "Lookups":
        known, fuel = lookups_for_join(airports_lookup.cache(), fuel_lookup.cache())
        return cls(known_airports=known, fuel=fuel)


def message_records(
    messages: DataFrame, lookups: Lookups, factors: EmissionFactors = DEFAULT_FACTORS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Emission records of the messages that decode to one JSON object and name both route ends.

    Works on a stream or a table; nothing is de-duplicated, so retried
    messages give repeated records.  ``keep`` names columns of POSITION_FIELDS to carry in front.
    """
    fields = tuple(f for f in POSITION_FIELDS if f in WIRE_FIELDS or f[1] in keep)
    decoded = decode_flights(messages.select("value"), fields=fields)
    routes = project_routes(decoded_where(decoded, F.col("parsed") & route_present()), keep)
    return enrich_routes(routes, lookups.known_airports, lookups.fuel, factors).select(*keep, *RECORD_COLUMN_NAMES)


def start_emission_stream(
    messages: DataFrame,
    lookups: Lookups,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    sink_format: str = "parquet",
    factors: EmissionFactors = DEFAULT_FACTORS,
) -> StreamingQuery:
    """Stateless stream: every micro-batch of messages becomes emission records appended to ``sink``.

    The default trigger fires every 95 seconds.  The file sink commits each
    batch through its own log, so the output is exactly once across restarts.
    """
    trigger = trigger or {"processingTime": DEFAULT_TRIGGER}
    return (
        message_records(messages, lookups, factors)
        .writeStream.outputMode("append")
        .format(sink_format)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start(sink)
    )


def batch_counts_columns():
    """Per-batch counts over decoded messages: messages (not the end marker), decoded (one JSON
    object) and rejected (neither)."""
    value, parsed = F.col("value"), F.col("parsed")
    return (
        F.count_if(~is_end_marker(value)).alias("messages"),
        F.count_if(is_end_marker(value)).alias("end_markers"),
        F.count_if(parsed).alias("decoded"),
        F.count_if(~is_end_marker(value) & ~parsed).alias("rejected"),
    )


class EnrichmentJob:
    """The whole enrichment job: decode, quarantine, enrich, append the log, count.

    Each micro-batch writes, under ``out``:

    * ``records/batch=<id>``  emission records with their status (parquet)
    * ``log/batch=<id>``      the ``;`` emission log with its header
    * ``rejects/batch=<id>``  messages that are neither EOF nor one JSON object
    * ``end_markers/batch=<id>``  the ``EOF`` messages
    * ``counts/batch=<id>``   messages, end markers, decoded, rejected and routes of the batch

    With ``bootstrap_servers`` each log line is also published to the
    emission topic (at-least-once, as Kafka sinks are), under the key ``raw`` or the record
    column ``key_col``, which spreads the traffic over partitions.  Without servers, ``land_topic``
    writes those messages to ``topic/batch=<id>``.

    Every write overwrites its own batch folder, so a batch replayed after a
    failure replaces its earlier attempt instead of adding to it; together
    with the offsets in the checkpoint this gives exactly-once output.
    Batches with nothing to write write nothing.
    """

    def __init__(
        self,
        spark: SparkSession,
        lookups: Lookups,
        out: str,
        factors: EmissionFactors = DEFAULT_FACTORS,
        bootstrap_servers: str | None = None,
        key_col: str | None = None,
        land_topic: bool = False,
    ):
        self.spark = spark
        self.lookups = lookups
        self.out = out
        self.factors = factors
        self.bootstrap_servers = bootstrap_servers
        self.key_col = key_col
        self.land_topic = land_topic

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*message_ids(batch), "value").persist()
        records = None
        try:
            counts = Observation(f"counts_{batch_id}")
            decoded = decode_flights(batch, keep=("value",)).observe(counts, *batch_counts_columns())
            routes_only = decoded_where(decoded, F.col("parsed") & route_present())
            records = (
                enrich_routes(project_routes(routes_only), self.lookups.known_airports, self.lookups.fuel, self.factors)
                .select(*RECORD_COLUMN_NAMES)
                .persist()
            )
            routes = records.count()
            if routes:
                records.write.mode("overwrite").parquet(f"{self.out}/records/batch={batch_id}")
                write_emission_log(records.select(*LOG_COLUMN_NAMES), f"{self.out}/log/batch={batch_id}", mode="overwrite")
                lines = to_messages(records, EMISSION_TOPIC, log_line(), self.key_col)
                if self.bootstrap_servers:
                    publish(lines, bootstrap_servers=self.bootstrap_servers)
                elif self.land_topic:
                    lines.write.mode("overwrite").parquet(f"{self.out}/topic/batch={batch_id}")
            observed_counts = counts.get
            if observed_counts.get("rejected", 0):
                message_rejects(batch).write.mode("overwrite").parquet(f"{self.out}/rejects/batch={batch_id}")
            if observed_counts.get("end_markers", 0):
                batch.where(is_end_marker(F.col("value"))).write.mode("overwrite").parquet(f"{self.out}/end_markers/batch={batch_id}")
            if observed_counts.get("messages", 0) or observed_counts.get("end_markers", 0):
                row = (batch_id, observed_counts["messages"], observed_counts["end_markers"],
                       observed_counts["decoded"], observed_counts["rejected"], routes)
                self.spark.createDataFrame(
                    [tuple(int(v) for v in row)],
                    "batch_id long, messages long, end_markers long, decoded long, rejected long, routes long",
                ).write.mode("overwrite").parquet(f"{self.out}/counts/batch={batch_id}")
        finally:
            if records is not None:
                records.unpersist()
            batch.unpersist()

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        trigger = trigger or {"processingTime": DEFAULT_TRIGGER}
        return (
            messages.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )

    def records(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.out}/records").select(*RECORD_COLUMN_NAMES)
