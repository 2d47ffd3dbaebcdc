"""The hourly job: CO2 per operator and hour of position time, each flight counted once an hour."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions import time_from_millis
from contrail.settings import DEFAULT_FACTORS, DEFAULT_TRIGGER, EmissionFactors
from contrail.streaming.enrich import Lookups, message_records

HOUR_MILLIS = 3_600_000
#: Share of positions that arrive within the allowed delay.
ON_TIME_SHARE = 0.99

#: One row for each flight of an operator in an hour, and one for all its records without an estimate.
FLIGHT_KEYS = ("hour_start", "operated_by_icao", "flown", "flight_id", "from_airport", "to_airport")
_PARTS = "hour_start timestamp, operated_by_icao string, flown boolean, flight_id long, from_airport string, to_airport string, records long, co2 double"


def allowed_delay(observations: DataFrame) -> int:
    """Seconds between a position and its arrival that ON_TIME_SHARE of the observations keep to."""
    delay = F.unix_seconds("received_at") - F.unix_seconds("position_time")
    return max(int(observations.select(F.percentile_approx(delay, ON_TIME_SHARE)).first()[0] or 0), 0)


def flight_hours(records: DataFrame) -> DataFrame:
    """Records added up by FLIGHT_KEYS: how many there are, and the largest CO2 of the flight."""
    hour = F.floor(F.col("position_ms") / HOUR_MILLIS) * HOUR_MILLIS
    flown = F.col("emission_status") == "ok"
    keyed = records.select(
        time_from_millis(hour).alias("hour_start"), "operated_by_icao", flown.alias("flown"),
        *(F.when(flown, F.col(c)).alias(c) for c in ("flight_id", "from_airport", "to_airport")), "co2_flight_total",
    )
    return keyed.groupBy(*FLIGHT_KEYS).agg(F.count("*").alias("records"), F.max("co2_flight_total").alias("co2"))


def _merged(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*FLIGHT_KEYS).agg(F.sum("records").alias("records"), F.max("co2").alias("co2"))


class HourlyEmissionJob:
    """Keep the CO2 of every operator and hour up to date over the position stream.

    Flights of recent hours are the job's state, replaced in each batch: batch n reads
    ``state/slot=<n - 1 mod 2>`` and writes the other slot.  An hour that ended more than
    ``delay_seconds`` before the newest position leaves the state for ``closed/batch=<id>``; messages that
    come later still are added there at once.  Counts add up and the largest CO2 of a flight
    stays the largest, so neither order nor batches matter.  A replayed batch
    starts from the same slot and overwrites what it wrote before.
    """

    def __init__(self, spark: SparkSession, lookups: Lookups, out: str, delay_seconds: int, factors: EmissionFactors = DEFAULT_FACTORS):
        self.spark = spark
        self.lookups = lookups
        self.out = out
        self.delay_seconds = delay_seconds
        self.factors = factors

    def _read(self, path: str) -> DataFrame:
        try:
            return self.spark.read.schema(_PARTS).parquet(path).select(*FLIGHT_KEYS, "records", "co2")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _PARTS)

    def _state(self, batch_id: int) -> DataFrame:
        return self._read(f"{self.out}/state/slot={batch_id % 2}") if batch_id >= 0 else self.spark.createDataFrame([], _PARTS)

    def process_batch(self, messages: DataFrame, batch_id: int) -> None:
        records = message_records(messages, self.lookups, self.factors, keep=("flight_id", "position_ms"))
        merged = _merged(self._state(batch_id - 1).unionByName(flight_hours(records))).persist()
        try:
            newest = merged.agg(F.unix_seconds(F.max("hour_start"))).first()[0]
            ended = F.unix_seconds("hour_start") + HOUR_MILLIS // 1000 + self.delay_seconds
            recent = F.coalesce(ended > F.lit(newest), F.lit(False))
            merged.where(~recent).write.mode("overwrite").parquet(f"{self.out}/closed/batch={batch_id}")
            merged.where(recent).write.mode("overwrite").parquet(f"{self.out}/state/slot={batch_id % 2}")
            self.spark.createDataFrame([(batch_id,)], "batch long").write.mode("overwrite").parquet(f"{self.out}/latest/slot={batch_id % 2}")
        finally:
            merged.unpersist()

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        return (
            messages.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger or {"processingTime": DEFAULT_TRIGGER})
            .start()
        )

    def totals(self) -> DataFrame:
        """hour_start, operated_by_icao, records, flights and co2_flight_total after the last batch."""
        try:
            latest = self.spark.read.schema("batch long").parquet(f"{self.out}/latest").agg(F.max("batch")).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            latest = -1
        parts = _merged(self._state(latest).unionByName(self._read(f"{self.out}/closed")))
        return parts.groupBy("hour_start", "operated_by_icao").agg(
            F.sum("records").alias("records"),
            F.count_if("flown").alias("flights"),
            F.coalesce(F.sum(F.when(F.col("flown"), F.col("co2"))), F.lit(0.0)).alias("co2_flight_total"),
        )
