"""The landing job: raw position messages in, a typed table of positions by day out, each once."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions import time_from_millis
from contrail.operators.lookup_join import bounded_broadcast
from contrail.schemas import LANDED_POSITION_SCHEMA, POSITION_FIELDS
from contrail.settings import DEFAULT_TRIGGER
from contrail.sources.messages import decode_flights, is_end_marker, message_ids

DAY_MILLIS = 86_400_000
#: Hours of one batch that are looked up one by one; beyond, everything from the first to the last is read.
MAX_HOURS = 200


def typed_positions(decoded: DataFrame) -> DataFrame:
    """Landed columns of decoded messages; the day is that of the position in UTC."""
    time = time_from_millis(F.col("position_ms"))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("position_ms") / DAY_MILLIS).cast("int"))
    named = decoded.withColumnRenamed("flight_id", "aircraft_id").withColumn("position_time", time)
    named = named.withColumn("position_date", F.when(F.col("position_time").isNotNull(), day))
    return named.select(*LANDED_POSITION_SCHEMA.fieldNames())


def _same_hours(times: DataFrame) -> F.Column:
    """A filter on position_time that holds for every time in the same hour as one of ``times``.

    It consists of plain comparisons, which skip files and row groups of other hours.
    """
    hour = F.floor(F.unix_micros("position_time") / 3_600_000_000)
    hours = sorted(r[0] for r in times.select(hour).where("position_time is not null").distinct().limit(MAX_HOURS + 1).collect())
    if len(hours) > MAX_HOURS:
        first, last = times.select(F.min(hour), F.max(hour)).first()
        spans = [(first, last + 1)]
    else:
        spans = [(h, h + 1) for h in hours]
    wanted = F.lit(False)
    for start, end in spans:
        low, high = (F.timestamp_seconds(F.lit(h * 3600)) for h in (start, end))
        wanted = wanted | ((F.col("position_time") >= low) & (F.col("position_time") < high))
    return wanted


class PositionLandingJob:
    """Land each distinct position once, whichever batch its repeats arrive in.

    Under ``out``: ``positions/position_date=<day>`` (parquet, for all batch jobs to read) and
    ``rejects/batch=<id>`` (messages that are neither the end marker nor one JSON object).  A batch
    is compared with the landed rows of the same hours only, so no state grows with the stream.
    A batch replayed after a failure finds what its earlier attempt landed and adds the rest.
    """

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out

    def positions(self) -> DataFrame:
        """The landed table; empty before the first batch."""
        try:
            return self.spark.read.schema(LANDED_POSITION_SCHEMA).parquet(f"{self.out}/positions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LANDED_POSITION_SCHEMA)

    def process_batch(self, messages: DataFrame, batch_id: int) -> None:
        ids = message_ids(messages)
        decoded = decode_flights(messages, keep=(*ids, "value"), fields=POSITION_FIELDS).persist()
        try:
            rejects = decoded.where(~F.col("parsed") & ~is_end_marker(F.col("value"))).select(*ids, "value")
            rejects.write.mode("overwrite").parquet(f"{self.out}/rejects/batch={batch_id}")
            new = typed_positions(decoded.where("parsed")).distinct().persist()
            try:
                self._without_landed(new).write.mode("append").partitionBy("position_date").parquet(f"{self.out}/positions")
            finally:
                new.unpersist()
        finally:
            decoded.unpersist()

    def _without_landed(self, new: DataFrame) -> DataFrame:
        columns = LANDED_POSITION_SCHEMA.fieldNames()
        keyed = lambda rows: rows.select(F.xxhash64(*columns).alias("key"), F.struct(*columns).alias("row"))
        without_time = new.where("position_time is null").isEmpty()
        hours = _same_hours(new) if without_time else _same_hours(new) | F.col("position_time").isNull()
        days = [r[0] for r in new.select("position_date").distinct().limit(MAX_HOURS + 1).collect()]
        landed = self.positions().where(hours)
        if len(days) <= MAX_HOURS and None not in days:
            landed = landed.where(F.col("position_date").isin(days))
        fresh = keyed(new)
        # Few landed rows have a repeat in the batch; only these are compared whole.
        repeated = keyed(landed).join(bounded_broadcast(fresh.select("key").distinct()), "key", "left_semi")
        same = (F.col("n.key") == F.col("o.key")) & F.col("n.row").eqNullSafe(F.col("o.row"))
        return fresh.alias("n").join(repeated.alias("o"), same, "left_anti").select("row.*")

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        return (
            messages.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger or {"processingTime": DEFAULT_TRIGGER})
            .start()
        )
