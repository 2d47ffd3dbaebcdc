"""Score the quality of documents with gradient-boosted trees over text statistics."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.arrow_text import Block, byte_set, plain_words, text_blocks, with_columns_of
from contrail.llm.splits import is_held_out, labelled_sample
from contrail.sources.tables import read_table

#: Labelled documents of each class to learn from (about).
TRAINING_DOCS = 20_000
#: Scores from here on count as good quality.
GOOD_FROM = 0.3

_CLASSES = {
    "upper": byte_set((0x41, 0x5A)),
    "lower": byte_set((0x61, 0x7A)),
    "digit": byte_set((0x30, 0x39)),
    "space": byte_set((0x20, 0x20), (0x09, 0x0D)),
    "stop": byte_set((0x2C, 0x2C), (0x2E, 0x2E), (0x3A, 0x3B), (0x3F, 0x3F)),
    "symbol": byte_set((0x21, 0x2B), (0x2D, 0x2D), (0x2F, 0x2F), (0x3C, 0x3E), (0x40, 0x40), (0x5B, 0x60), (0x7B, 0x7E)),
    "control": byte_set((0x00, 0x08), (0x0E, 0x1F), (0x7F, 0x7F)),
    "line_feed": byte_set((0x0A, 0x0A)),
}

STATISTICS = (
    "log_bytes", "log_words", *(f"{name}_share" for name in _CLASSES), "mean_word", "longest_word",
    "short_words", "bare_symbols", "symbol_ends", "repeated_next", "repeated_third", "distinct_words",
    "most_frequent_word", "distinct_pairs", "repeated_lines",
)


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums over consecutive ranges; 0 for empty ones."""
    running = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return running[offsets[1:]] - running[offsets[:-1]]


def _distinct(keys: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """How many distinct keys each row has, and how often its most frequent one occurs."""
    order = np.lexsort((keys, rows))
    keys, rows = keys[order], rows[order]
    heads = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1]))[: len(keys) + 1]))
    heads = heads[heads < len(keys)]
    most = np.zeros(n, np.int64)
    np.maximum.at(most, rows[heads], np.diff(np.append(heads, len(keys))))
    return np.bincount(rows[heads], minlength=n), most


def text_statistics(block: Block) -> np.ndarray:
    """One row of STATISTICS per text; shares of nothing are 0."""
    data, offsets, n = block.data, block.offsets, block.rows
    words = plain_words(block)
    rows = np.repeat(np.arange(n), np.diff(words.first))
    sizes, lengths, counts = np.diff(offsets), words.ends - words.starts, np.diff(words.first)
    share = lambda part, whole: part / np.maximum(whole, 1)

    def repeated(back: int) -> np.ndarray:
        same = np.zeros(len(rows), bool)
        same[back:] = (words.hashes[back:] == words.hashes[:-back]) & (rows[back:] == rows[:-back])
        return share(_sums(same, words.first), counts)

    symbol = _CLASSES["symbol"]
    longest = np.zeros(n)
    np.maximum.at(longest, rows, lengths)
    bare = (lengths == 1) & symbol[data[words.starts]] if len(rows) else np.zeros(0, bool)
    distinct, most = _distinct(words.hashes, rows, n)
    inner = np.flatnonzero(rows[1:] == rows[:-1])
    pairs, _ = _distinct(words.hashes[inner] * np.uint64(3) + words.hashes[inner + 1], rows[inner], n)
    # A line is known by the sum of its words' hashes; words sit on one line if no line feed lies between them.
    line = np.cumsum(_CLASSES["line_feed"][data])[words.starts] if len(rows) else np.zeros(0, np.int64)
    heads = np.flatnonzero(np.concatenate(([True], (line[1:] != line[:-1]) | (rows[1:] != rows[:-1])))[: len(rows)])
    lines = np.add.reduceat(words.hashes, heads) if len(heads) else np.zeros(0, np.uint64)
    distinct_lines, _ = _distinct(lines, rows[heads], n)
    line_counts = np.bincount(rows[heads], minlength=n)
    return np.column_stack(
        [
            np.log1p(sizes), np.log1p(counts),
            *(share(_sums(table[data], offsets), sizes) for table in _CLASSES.values()),
            share(_sums(lengths, words.first), counts), np.log1p(longest),
            share(_sums(lengths <= 2, words.first), counts), share(_sums(bare, words.first), counts),
            share(_sums(symbol[data[words.ends - 1]], words.first), counts),
            repeated(1), repeated(3), share(distinct, counts), share(most, counts), share(pairs, counts - 1),
            share(line_counts - distinct_lines, line_counts),
        ]
    )


class Forest(NamedTuple):
    """Complete binary trees of one depth, flattened: node i of a tree has its children at 2i + 1 and 2i + 2."""

    start: float
    feature: np.ndarray  # one row per tree
    threshold: np.ndarray
    leaf: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of label 1: every tree walks all rows down one level at a time."""
        total = np.full(len(rows), self.start)
        everyone = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (rows[everyone, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return total

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(rows), -500, 500)))


def train_forest(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15,
    leaf_weight: float = 2.0,
) -> Forest:
    """Boost trees on logistic loss over histograms of binned columns.

    Without both labels the forest has no trees and scores the share of label 1
    (smoothed by one document of each).
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(share / (1 - share)))
    nodes, n_columns = (1 << depth) - 1, rows.shape[1]
    if len(np.unique(labels)) < 2:
        return Forest(start, np.zeros((0, nodes), np.int64), np.zeros((0, nodes)), np.zeros((0, nodes + 1)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T, strict=True)])
    margin, forest = np.full(len(rows), start), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, bend = labels - chance, chance * (1 - chance)
        feature, threshold = np.zeros(nodes, np.int64), np.full(nodes, np.inf)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            cell = (node - first) * bins
            best = np.zeros(width)
            for column in range(n_columns):
                s, b = (
                    np.bincount(cell + binned[column], w, width * bins).reshape(width, bins).cumsum(axis=1)
                    for w in (slope, bend)
                )
                whole_s, whole_b = s[:, -1:], b[:, -1:]
                gain = s**2 / (b + leaf_weight) + (whole_s - s) ** 2 / (whole_b - b + leaf_weight)
                gain -= whole_s**2 / (whole_b + leaf_weight)
                cut = gain[:, : len(edges[column])].argmax(axis=1) if len(edges[column]) else np.zeros(width, int)
                for i in np.flatnonzero(gain[np.arange(width), cut] > best + 1e-9) if len(edges[column]) else ():
                    best[i] = gain[i, cut[i]]
                    feature[first + i], threshold[first + i] = column, edges[column][cut[i]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        place = node - nodes
        leaf = rate * np.bincount(place, slope, nodes + 1) / (np.bincount(place, bend, nodes + 1) + leaf_weight)
        margin += leaf[place]
        forest.append((feature, threshold, leaf))
    return Forest(start, *(np.stack(x) for x in zip(*forest, strict=True)))


def _statistics_batch(texts: pa.Array) -> np.ndarray:
    parts = [text_statistics(block) for block in text_blocks(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, len(STATISTICS)))


def train_quality_model(docs: DataFrame, labels: DataFrame, label_col: str = "quality", text_col: str = "text") -> Forest:
    """Learn from about TRAINING_DOCS labelled documents of each class; only their statistics reach the driver."""
    sample = labelled_sample(docs.select("doc_id", text_col), labels, label_col, TRAINING_DOCS)
    added = T.StructType([T.StructField("statistics", T.ArrayType(T.DoubleType()))])
    rows = with_columns_of(
        sample, text_col, added, lambda texts: [pa.array(list(_statistics_batch(texts)), pa.list_(pa.float64()))]
    ).select("label", "statistics").toPandas()
    statistics = np.array(rows["statistics"].tolist()).reshape(-1, len(STATISTICS))
    return train_forest(statistics, rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: Forest, text_col: str = "text") -> DataFrame:
    """Replace the text column by ``score``, the chance (0 to 1) that a document is of good quality.

    Every whole text is scored, null as empty.  Other columns pass through; one named
    ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = T.StructType([T.StructField("score", T.DoubleType())])
    return with_columns_of(docs, text_col, added, lambda texts: [pa.array(shared.value.scores(_statistics_batch(texts)))])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = is_held_out(5, 0)
    model = train_quality_model(docs.where(~held_out), read_table(spark, tables_dir, "labels"))
    scored = score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
