"""Read the landed tables of a folder, as batch DataFrames or as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The parquet table ``<tables_dir>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_table_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The same table as a file stream, picking up files as they land.

    A table stored as one parquet file is streamed from its folder with a
    file-name filter, since a file stream watches folders.
    """
    path = table_path(tables_dir, name)
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(schema or batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    if location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(location).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)
