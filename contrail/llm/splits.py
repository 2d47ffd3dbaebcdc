"""Which documents a model may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Steps in which a sample grows to twice its rows.
STEPS_PER_DOUBLING = 8


def is_held_out(folds: int, fold: int, id_col: str = "doc_id") -> Column:
    """Whether a document belongs to the held-out fold, by the CRC-32 of its id's text; false without an id."""
    crc = F.crc32(F.col(id_col).cast("string").cast("binary"))
    return F.coalesce(F.pmod(crc, F.lit(folds)) == fold, F.lit(False))


def sample_rows(rows: DataFrame, key_cols: list[str], size_col: str, limit: int, id_col: str = "doc_id") -> DataFrame:
    """Keep ``limit`` of ``size_col`` or a little more for every value of the key columns, whole rows at a time.

    Rows are taken in the order of a hash of their id, so the same rows are picked every
    time.  They are taken in steps, each adding about a tenth to the rows before, until the
    limit is reached; a key with less than ``limit`` keeps all its rows.
    """
    share = F.xxhash64(id_col).cast("double") / float(1 << 64) + 0.5
    stepped = rows.withColumn("_step", F.floor(F.log2(F.greatest(share, F.lit(2.0**-60))) * STEPS_PER_DOUBLING))
    sizes = stepped.groupBy(*key_cols, "_step").agg(F.sum(size_col).alias("_size_of_step"))
    up_to = F.sum("_size_of_step").over(Window.partitionBy(*key_cols).orderBy("_step"))
    taken = sizes.withColumn("_before", up_to - F.col("_size_of_step")).where(F.col("_before") < limit)
    return stepped.join(F.broadcast(taken.select(*key_cols, "_step")), [*key_cols, "_step"], "left_semi").drop("_step")


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int, id_col: str = "doc_id"
) -> DataFrame:
    """Documents with a label of 0 or 1, about ``limit`` of each, as columns of ``docs`` plus ``label``.

    Labels are sampled before the join, so what is broadcast is bounded by ``limit``.
    Of contradicting labels of one document the larger counts.
    """
    known = labels.select(F.col(id_col), F.col(label_col).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & F.col(id_col).isNotNull()
    )
    known = known.groupBy(id_col).agg(F.max("label").alias("label"))
    sample = sample_rows(known.withColumn("_size", F.lit(1)), ["label"], "_size", limit, id_col).drop("_size")
    return docs.drop("label").join(F.broadcast(sample), id_col)
