"""Running stream metrics: route counts and CO2 per passenger by operator.

Both keep aggregate state in the checkpoint and emit updated rows each
micro-batch.  Each batch's updates land in their own folder (overwritten on
replay), and the current value of a key is its row from the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.operators.routes import route_present
from contrail.settings import DEFAULT_TRIGGER
from contrail.sources.messages import decode_flights, is_end_marker


def route_count_columns():
    """messages (not the end marker), decoded (one JSON object) and routes (decoded with both ends)."""
    return (
        F.count_if(~is_end_marker(F.col("value"))).alias("messages"),
        F.count_if(F.col("parsed")).alias("decoded"),
        F.count_if(F.col("parsed") & route_present()).alias("routes"),
    )


def running_route_counts(messages: DataFrame) -> DataFrame:
    """One running row of message, decoded and route counts; per-batch counts are observed as ``route_counts``."""
    decoded = decode_flights(messages.select("value"), keep=("value",))
    observed = decoded.observe("route_counts", *route_count_columns())
    return observed.agg(*route_count_columns())


def running_co2_by_airline(records: DataFrame) -> DataFrame:
    """Records and mean CO2 per passenger per exact operator name, zeros of unestimated records included."""
    return records.groupBy("operated_by").agg(
        F.count(F.lit(1)).alias("records"), F.avg("co2_per_pax").alias("avg_co2_per_pax")
    )


def start_update_stream(
    aggregate: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, output_mode: str = "update"
) -> StreamingQuery:
    """Run a streaming aggregate, writing each batch's updated rows to ``out/batch=<id>``."""

    def write_updates(updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    trigger = trigger or {"processingTime": DEFAULT_TRIGGER}
    return (
        aggregate.writeStream.outputMode(output_mode)
        .foreachBatch(write_updates)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def latest_rows(spark: SparkSession, out: str, keys: tuple[str, ...], values: tuple[str, ...]) -> DataFrame:
    """The current row of each key: its values from the latest batch that updated it."""
    updates = spark.read.parquet(out)
    latest = F.max_by(F.struct(*values), "batch")
    if keys:
        return updates.groupBy(*keys).agg(latest.alias("v")).select(*keys, *[f"v.{c}" for c in values])
    return updates.agg(latest.alias("v")).select(*[f"v.{c}" for c in values])
