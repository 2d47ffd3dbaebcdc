"""Report files: headerless comma CSV, sorted, refusing to overwrite."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Headerless comma CSV; text holding a comma, quote or line break is quoted with inner quotes doubled.
# Spaces at the edges of a text are part of it.
REPORT_CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def spread_order(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort rows so that equal ones, of which a listing can have very many, may fall into several ranges."""
    return rows.withColumn("_tie", F.monotonically_increasing_id()).orderBy(*order, "_tie").drop("_tie")


def write_report(df: DataFrame, path: str, order: Sequence[Column], single_file: bool = True) -> None:
    """Write ``df`` sorted by ``order`` as headerless comma CSV at ``path``; fails if ``path`` exists.

    ``single_file`` gathers the report into one partition and sorts it there,
    which suits aggregates (one row per group) and needs no sampling pass.
    Listings that grow with the data keep ``single_file=False``: a
    range-partitioned global sort writes part files whose name order is the
    row order, with no single task holding them all.
    """
    if single_file:
        ordered = df.repartition(1).sortWithinPartitions(*order)
    else:
        ordered = spread_order(df, order)
    ordered.write.mode("errorifexists").options(**REPORT_CSV_OPTIONS).csv(path)


def write_reports_concurrently(writes: Sequence[Callable[[], None]], parallelism: int = 4) -> None:
    """Run independent report writes as concurrent Spark jobs; the first failure is raised after all end."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(writes)))) as pool:
        futures = [pool.submit(w) for w in writes]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A single-file report read back in line order with a 1-based ``line_no``; empty fields read as NULL."""
    rows = spark.read.schema(schema).options(**REPORT_CSV_OPTIONS, multiLine=True).csv(path)
    rows = rows.withColumn("_pos", F.monotonically_increasing_id())
    line_no = F.row_number().over(Window.orderBy("_pos")).cast("int")
    return rows.select(line_no.alias("line_no"), *schema.fieldNames())
