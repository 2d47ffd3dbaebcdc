"""Aircraft-list snapshot documents and old comma-joined archive files, split into per-aircraft JSON records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.json_text import parse_object, split_joined_objects

# How a string starts that the reader may return like an object.
_BRACE_TEXTS = ('"{', '"\\u007')


def _with_elements(snapshots: DataFrame, id_col: str, body_col: str) -> DataFrame:
    """The top-level ``acList`` of each body as ``elements``, JSON texts; NULL without a readable list.

    The reader gives objects as their text, but strings without quotes.  So a list with other elements
    than objects is read again, with the types of its elements.
    """
    body = F.col(body_col)
    read = snapshots.select(id_col, body.alias("_body"), parse_object(body, "acList: array<string>")["acList"].alias("_texts"))
    odd = F.exists("_texts", lambda e: F.coalesce(~e.startswith("{"), F.lit(True)))
    for start in _BRACE_TEXTS:
        odd = odd | F.col("_body").contains(start)
    typed = F.transform(parse_object(F.col("_body"), "acList: array<variant>")["acList"], lambda e: F.coalesce(F.to_json(e), F.lit("null")))
    return read.select(id_col, F.coalesce(F.when(odd, typed), "_texts").alias("elements"))


def split_snapshots(snapshots: DataFrame, id_col: str = "snapshot_id", body_col: str = "body") -> DataFrame:
    """Each body parsed once: one row per aircraft element of a readable body, one row with a
    NULL ``seq`` for a body that gives no element.

    Columns: ``id_col``, seq, record and ``readable`` (the body parses and has a
    top-level ``acList``).
    """
    lists = _with_elements(snapshots, id_col, body_col).withColumn("readable", F.col("elements").isNotNull())
    return lists.select(id_col, "readable", F.posexplode_outer("elements").alias("seq", "record")).select(
        id_col, F.col("seq").cast("int").alias("seq"), "record", "readable"
    )


def records_of(split: DataFrame, id_col: str = "snapshot_id") -> DataFrame:
    """The aircraft records of a :func:`split_snapshots` result."""
    return split.filter(F.col("seq").isNotNull()).select(id_col, "seq", "record")


def unreadable_of(split: DataFrame, id_col: str = "snapshot_id") -> DataFrame:
    """Ids of the snapshots whose body does not parse or has no top-level aircraft list."""
    return split.filter(~F.col("readable")).select(id_col)


def explode_snapshots(snapshots: DataFrame, id_col: str = "snapshot_id", body_col: str = "body") -> DataFrame:
    """One row per element of the top-level ``acList`` of each body that parses.

    Columns: ``id_col``, seq (0-based position) and record (the element as
    JSON text, every field kept).  Bodies that do not parse, lack a top-level
    ``acList`` or hold an empty one give no rows; identical bodies each give
    their own rows.
    """
    lists = _with_elements(snapshots, id_col, body_col)
    # Without the condition, a filter on the list would be pushed below the parse and parse each body again.
    items = F.when(F.col("elements").isNotNull(), F.col("elements"))
    return lists.select(id_col, F.posexplode(items).alias("seq", "record")).withColumn("seq", F.col("seq").cast("int"))


def read_snapshots(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Snapshot documents saved one per file under ``path``, as (snapshot_id, body) rows.

    The file name without extension becomes the snapshot id when it is a number.
    """
    reader = spark.readStream if streaming else spark.read
    raw = reader.format("text").option("wholetext", True).load(path)
    name = F.regexp_extract(F.col("_metadata.file_name"), r"([0-9]+)", 1)
    return raw.select(name.try_cast("long").alias("snapshot_id"), F.col("value").alias("body"))


_SPLIT = "struct<records: array<string>, skipped: int, cut_off: boolean>"


def split_archives(archives: DataFrame, content_col: str = "content") -> DataFrame:
    """Split old archive contents written as ``{...},{...},`` into complete objects, nested to any depth.

    Replaces the content by ``records`` (JSON texts in order), ``skipped`` (damaged objects and other
    text left out) and ``cut_off`` (the file ends inside an object).  A missing content has no records.
    """
    split = F.udf(lambda text: tuple(split_joined_objects(text or "")), _SPLIT, useArrow=True)
    rest = [c for c in archives.columns if c != content_col]
    return archives.select(*rest, split(content_col).alias("_split")).select(*rest, "_split.*")


def archive_records(split: DataFrame) -> DataFrame:
    """One row per object of a :func:`split_archives` result, with ``seq`` from 0 in each file."""
    rest = [c for c in split.columns if c not in ("records", "skipped", "cut_off")]
    return split.select(*rest, F.posexplode("records").alias("seq", "record")).withColumn("seq", F.col("seq").cast("int"))
