"""Draw the documents of a corpus that are most like a target corpus, by the importance of their hashed n-grams."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.arrow_text import text_blocks, with_columns_of
from contrail.llm.staging import Staging
from contrail.sources.tables import read_table

#: Features are runs of up to so many words, counted in so many buckets.
LONGEST_FEATURE = 3
BUCKETS = 10_000
#: Shorter documents are not drawn.
MIN_WORDS = 20
#: Documents drawn, of a hundred that are long enough.
DRAWN_PERCENT = 5
SEED = 42

#: Bytes of text encoded with one dictionary (or one longer text).
_PART_BYTES = 1 << 22
#: What stands between words, once ASCII letters are lower case.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ROW_BITS = 33  # of monotonically_increasing_id

_BYTES = np.arange(256, dtype=np.uint32)


def _apply(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit values, given by its values for each byte at each place."""
    return np.bitwise_xor.reduce([table[i][crcs >> np.uint32(8 * i) & np.uint32(255)] for i in range(4)])


@lru_cache(maxsize=64)
def _zeros_table(power: int) -> np.ndarray:
    """What 2 ** power zero bytes do to a CRC-32 that they follow."""
    if power:
        half = _zeros_table(power - 1)
        return _apply(half, half)
    crcs = np.stack([_BYTES << np.uint32(8 * i) for i in range(4)])
    first = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    return first[crcs & np.uint32(255)] ^ crcs >> np.uint32(8)


@lru_cache(maxsize=1024)
def _shift_table(size: int) -> np.ndarray:
    """What ``size`` zero bytes do to a CRC-32."""
    table = np.stack([_BYTES << np.uint32(8 * i) for i in range(4)])
    for power in range(size.bit_length()):
        if size >> power & 1:
            table = _apply(_zeros_table(power), table)
    return table


def joined_crcs(left: np.ndarray, right: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of joined byte strings, from those of their parts and the sizes of the right ones."""
    sizes, which = np.unique(right_sizes, return_inverse=True)
    if not len(sizes):
        return right
    tables = np.stack([_shift_table(size) for size in sizes.tolist()]).reshape(-1)
    shifted = right.copy()
    for i in range(4):
        shifted ^= tables[which * 1024 + 256 * i + (left >> np.uint32(8 * i) & np.uint32(255))]
    return shifted


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The features of each length, single words first: row numbers in order, and CRC-32 values.

    A CRC is worked out once for each distinct word, and for each distinct pair of a
    shorter run and the word after it.
    """
    words = pc.split_pattern_regex(pc.ascii_lower(texts), _BETWEEN_WORDS)
    flat, rows = pc.list_flatten(words), pc.list_parent_indices(words)
    real = pc.greater(pc.binary_length(flat), 0)
    encoded, rows = flat.filter(real).dictionary_encode(), rows.filter(real).to_numpy()
    codes = encoded.indices.to_numpy().astype(np.int64)
    spelled = encoded.dictionary.cast(pa.large_binary()).to_pylist()
    space = zlib.crc32(b" ")
    crcs = np.array([zlib.crc32(word) for word in spelled], np.uint32)
    after_space = np.array([zlib.crc32(word, space) for word in spelled], np.uint32)
    sizes = np.array([len(word) + 1 for word in spelled], np.int64)
    yield rows, crcs[codes]
    runs = codes
    for length in range(2, LONGEST_FEATURE + 1):
        pairs = pa.array(runs[:-1] * len(spelled) + codes[length - 1 :]).dictionary_encode()
        run, word = np.divmod(pairs.dictionary.to_numpy(), max(len(spelled), 1))
        crcs = joined_crcs(crcs[run], after_space[word], sizes[word])
        runs = pairs.indices.to_numpy().astype(np.int64)
        inside = rows[: len(runs)] == rows[length - 1 :]
        yield rows[: len(runs)][inside], crcs[runs[inside]]


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    for block in text_blocks(texts, _PART_BYTES):
        yield pc.fill_null(texts.slice(block.first_row, block.rows), "")


def bucket_counts(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; each task adds up its own first."""

    def count(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in stream:
            for texts in _parts(batch.column(0)):
                for _, crcs in features(texts):
                    counts += np.bincount(crcs % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    parts = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in the target than in the corpus: thousandths of the log ratio, rounded down."""
    corpus_total, target_total = (float(counts.sum() + len(counts)) for counts in (corpus, target))
    ratios = ((target + 1.0) * corpus_total) / ((corpus + 1.0) * target_total)
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios.tolist()], np.int64)


WEIGHED = T.StructType([T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight")])


def weigh(docs: DataFrame, gains: np.ndarray, text_col: str = "text") -> DataFrame:
    """Replace the text column by ``n_words``, ``n_features`` and ``weight``, the sum of all features' gains.

    Null texts and texts without words have zeros.  Other columns pass through; one named
    like an added column is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def add_up(texts: pa.Array) -> list[pa.Array]:
        sums = [np.zeros((3, 0), np.int64)]
        for part in _parts(texts):
            own = np.zeros((3, len(part)), np.int64)
            for number, (rows, crcs) in enumerate(features(part)):
                counts = np.bincount(rows, minlength=len(part))
                own[0] += 0 if number else counts
                own[1] += counts
                gained = shared.value[crcs % np.uint32(len(shared.value))]
                own[2] += np.bincount(rows, gained, len(part)).astype(np.int64)
            sums.append(own)
        return [pa.array(column) for column in np.concatenate(sums, axis=1)]

    return with_columns_of(docs, text_col, WEIGHED, add_up)


def _with_positions(rows: DataFrame, order: list[F.Column], stage: Staging) -> DataFrame:
    """Sort all rows and number them from 1 as ``position``, each task its own range."""
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stage(ranged.withColumn("_id", F.monotonically_increasing_id()))
    task = F.shiftrightunsigned("_id", _ROW_BITS)
    sizes = placed.groupBy(task.alias("_task")).count()
    before = F.sum("count").over(Window.orderBy("_task")) - F.col("count")
    starts = F.broadcast(sizes.select("_task", before.alias("_before")))  # one row for each task
    place = F.col("_before") + F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1) + 1
    return placed.join(starts, task == F.col("_task")).withColumn("position", place).drop("_id", "_task", "_before")


def resample(
    docs: DataFrame, target: DataFrame, text_col: str = "text", id_col: str = "doc_id", target_text_col: str = "text",
    percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED, buckets: int = BUCKETS,
) -> DataFrame:
    """Draw ``percent`` of a hundred documents at random, the more likely the more they resemble the target.

    Replaces the text column by ``n_words``, ``n_features``, ``weight`` (see ``weigh``), ``score`` and
    ``rank``.  The score is the weight with random noise of the extreme value distribution, so that
    the highest scores are a draw without replacement.  The noise depends on the seed and id alone.
    ``rank`` numbers the documents drawn from 1, highest score first, ties by id; it is null for
    others.  Documents of fewer than ``min_words`` words are not drawn, nor are rows without an id,
    which have no score.  Rows with equal ids count one by one.  Other columns pass through; one
    named like an added column is replaced.  An empty target makes rare features count more.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, target_text_col, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    weighed = weigh(docs, gains, text_col).withColumn("score", F.col("weight") + noise).drop("rank")
    can_be_drawn = F.col("score").isNotNull() & (F.col("n_words") >= min_words)
    stage = Staging(docs.sparkSession, "resampling")
    keyed = stage(
        weighed.select(F.struct("*").alias("row"), (~can_be_drawn).alias("out"), F.col("score").alias("by"), F.col(id_col).alias("id"))
    )
    drawn = keyed.where("not out").count() * percent // 100
    placed = _with_positions(keyed, [F.col("out"), F.desc("by"), F.col("id")], stage)
    return placed.select("row.*", F.when(F.col("position") <= drawn, F.col("position")).alias("rank"))


def target_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every document for a corpus like the benchmark, and the rank of those drawn."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    drawn = resample(docs, read_table(spark, tables_dir, "benchmark").select("text"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
