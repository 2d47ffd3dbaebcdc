"""The log job: lines arriving on the emission topic in, the ``;`` emission log out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.schemas import LOG_COLUMN_NAMES
from contrail.settings import DEFAULT_TRIGGER
from contrail.sinks.emission_log import write_emission_log
from contrail.sources.emission_log import classify_lines, read_log_records
from contrail.sources.messages import is_end_marker


class TopicLogJob:
    """Append the lines of the emission topic to the log that the reports read.

    Each micro-batch is parsed once and writes, under ``out``, ``log/batch=<id>`` (log files with their
    header) and ``rejects/batch=<id>`` (values that are no record, unchanged).  End markers,
    headers and empty values write nothing.  A replayed batch replaces its own folders, so a
    restart neither loses nor repeats a record.
    """

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out

    def process_batch(self, messages: DataFrame, batch_id: int) -> None:
        parsed = classify_lines(messages.select("value").where(~is_end_marker(F.col("value"))), "value").persist()
        try:
            kinds = {r["_kind"] for r in parsed.select("_kind").distinct().collect()}
            if "record" in kinds:
                records = parsed.where("_kind = 'record'").select(*LOG_COLUMN_NAMES)
                write_emission_log(records, f"{self.out}/log/batch={batch_id}", mode="overwrite")
            if "reject" in kinds:
                rejects = parsed.where("_kind = 'reject'").select("value")
                rejects.write.mode("overwrite").parquet(f"{self.out}/rejects/batch={batch_id}")
        finally:
            parsed.unpersist()

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Run over a stream with a ``value`` column, such as that of ``read_flight_stream``."""
        return (
            messages.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger or {"processingTime": DEFAULT_TRIGGER})
            .start()
        )

    def records(self) -> DataFrame:
        return read_log_records(self.spark, f"{self.out}/log")
