"""The snapshot ingest stream: documents in, per-aircraft records archived and published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.settings import DEFAULT_TRIGGER, FLIGHT_TOPIC
from contrail.sinks.archive import write_archive
from contrail.sinks.messages import publish, to_messages
from contrail.sources.snapshots import records_of, split_snapshots, unreadable_of


class SnapshotIngestJob:
    """Split each micro-batch of snapshots into records, archive them per snapshot and publish them.

    Each body is parsed once into ``_split/batch=<id>``.  Under ``out``:
    ``records/batch=<id>`` (parquet), ``archive/snapshot_id=<id>``
    (JSON Lines), ``topic/batch=<id>`` (messages, when no Kafka servers are
    given) and ``unreadable/batch=<id>``.  A replayed batch overwrites its own
    folders and its own snapshots' archive partitions, so each snapshot's
    records land once whatever the batch boundaries and restarts.
    """

    def __init__(self, spark: SparkSession, out: str, bootstrap_servers: str | None = None):
        self.spark = spark
        self.out = out
        self.bootstrap_servers = bootstrap_servers

    def process_batch(self, snapshots: DataFrame, batch_id: int) -> None:
        split_path = f"{self.out}/_split/batch={batch_id}"
        split_snapshots(snapshots.select("snapshot_id", "body")).write.mode("overwrite").parquet(split_path)
        split = self.spark.read.parquet(split_path)
        counts = Observation(f"snapshot_counts_{batch_id}")
        records = records_of(split).observe(counts, F.count(F.lit(1)).alias("records"))
        records_path = f"{self.out}/records/batch={batch_id}"
        records.write.mode("overwrite").parquet(records_path)
        if counts.get.get("records", 0):
            landed = self.spark.read.parquet(records_path)
            write_archive(landed, f"{self.out}/archive", mode="overwrite")
            messages = to_messages(landed, FLIGHT_TOPIC, "record")
            if self.bootstrap_servers:
                publish(messages, bootstrap_servers=self.bootstrap_servers)
            else:
                messages.write.mode("overwrite").parquet(f"{self.out}/topic/batch={batch_id}")
        unreadable_of(split).write.mode("overwrite").parquet(f"{self.out}/unreadable/batch={batch_id}")

    def start(self, snapshots: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        trigger = trigger or {"processingTime": DEFAULT_TRIGGER}
        return (
            snapshots.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )

    def records(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.out}/records").select("snapshot_id", "seq", "record")
