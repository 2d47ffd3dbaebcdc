"""Message framing and publishing to a topic.

A message is a (topic, key, value) row.  With Kafka bootstrap servers the
frames go to the broker through Spark's Kafka sink (which pools producers);
without them they land as parquet under a folder per topic, which tests and
offline runs read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.settings import DEFAULT_MESSAGE_KEY


def to_messages(df: DataFrame, topic: str, value: Column | str, key_col: str | None = None) -> DataFrame:
    """Frame each row as a message: ``key`` is the constant ``raw`` unless ``key_col`` names a column.

    A constant key sends all traffic to one Kafka partition; a key column such
    as the aircraft address spreads it.
    """
    value = F.col(value) if isinstance(value, str) else value
    key = F.col(key_col).cast("string") if key_col else F.lit(DEFAULT_MESSAGE_KEY)
    return df.select(F.lit(topic).alias("topic"), key.alias("key"), value.cast("string").alias("value"))


def publish(messages: DataFrame, folder: str | None = None, bootstrap_servers: str | None = None, mode: str = "append") -> None:
    """Write framed messages to Kafka, or as parquet under ``folder/<topic>/`` when no servers are given."""
    if bootstrap_servers:
        messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
        return
    if folder is None:
        raise ValueError("give a folder or Kafka bootstrap servers")
    messages.write.mode(mode).partitionBy("topic").parquet(folder)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Messages landed by :func:`publish` under ``folder``."""
    return spark.read.schema("key string, value string, topic string").parquet(folder).select("topic", "key", "value")
