"""Raw JSON Lines archives, one folder per snapshot (or per archive file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_archive(records: DataFrame, path: str, partition_col: str = "snapshot_id", mode: str = "errorifexists") -> None:
    """Write ``record`` text as JSON Lines under ``path/<partition_col>=<value>/``.

    With ``mode="overwrite"`` only the partitions present in ``records`` are
    replaced, so re-running one batch rewrites its own snapshots and nothing else.
    """
    (
        records.select(partition_col, "record")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .text(path)
    )


def read_archive(spark: SparkSession, path: str, partition_col: str = "snapshot_id", key_type: str = "long") -> DataFrame:
    """The archive read back: one row per written line, the partition value and the line as ``record``."""
    return spark.read.schema(f"value string, `{partition_col}` string").text(path).select(
        F.col(partition_col).cast(key_type).alias(partition_col), F.col("value").alias("record")
    )
