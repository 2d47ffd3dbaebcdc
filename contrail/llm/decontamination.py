"""Find benchmark passages inside training documents with an FM-index per shard of documents."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.arrow_text import Block, WordSplitter, byte_set, code_points, text_blocks, with_columns_of
from contrail.llm.suffixes import FMIndex
from contrail.sources.tables import read_table

#: Consecutive words of an item that count as copied.
WINDOW_WORDS = 13
#: A document is contaminated when at least one in so many of its words is copied.
CONTAMINATED_ONE_IN = 20
#: Largest benchmark, in bytes of text, that is sent to every task at once.
MAX_BENCHMARK_BYTES = 64 << 20
#: Words indexed together; a longer document has an index of its own.
SHARD_WORDS = 1 << 20

_UPPER = np.arange(256, dtype=np.uint8)
_UPPER[ord("A") : ord("Z") + 1] += 32

#: Letters, digits and every non-ASCII character make words; ASCII case is ignored.
benchmark_words = WordSplitter(byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)), _UPPER)

MATCHES = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField(
            "spans",
            T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])),
        ),
    ]
)


class Phrases(NamedTuple):
    """Distinct word windows of benchmark items, as numbers into a sorted vocabulary of word hashes."""

    vocabulary: np.ndarray
    windows: np.ndarray  # one per row, right-aligned
    lengths: np.ndarray
    items: np.ndarray  # item names
    window_of: np.ndarray  # (window, item) pairs, sorted by window
    item_of: np.ndarray


def collect_phrases(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> list[Phrases]:
    """The benchmark's windows, in parts of at most MAX_BENCHMARK_BYTES of text (or one longer item)."""
    rows = benchmark.select(F.col(item_col).cast("string"), F.col(text_col).cast("string")).where(
        F.col(text_col).isNotNull()
    )
    parts, names, texts, size = [], [], [], 0
    for name, text in rows.toLocalIterator():
        if texts and size + len(text) > MAX_BENCHMARK_BYTES:
            parts.append(_phrases(names, texts, window))
            names, texts, size = [], [], 0
        names.append(name)
        texts.append(text)
        size += len(text)
    if texts:
        parts.append(_phrases(names, texts, window))
    return parts


def _phrases(names: list[str | None], texts: list[str], window: int) -> Phrases:
    by_row = []
    for block in text_blocks(pa.array(texts, pa.string())):
        words = benchmark_words(block)
        by_row += [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    vocabulary = np.unique(np.concatenate(by_row))
    seen: dict[tuple[int, ...], int] = {}
    item_names, pairs = {}, set()
    for name, hashes in zip(names, by_row, strict=True):
        ids = np.searchsorted(vocabulary, hashes).tolist()
        for start in range(max(len(ids) - window, 0) + 1 if ids else 0):
            number = seen.setdefault(tuple(ids[start : start + window]), len(seen))
            if name is not None:
                pairs.add((number, item_names.setdefault(name, len(item_names))))
    windows = np.zeros((len(seen), window), np.int32)
    for row, ids in enumerate(seen):
        windows[row, window - len(ids) :] = ids
    pairs = np.array(sorted(pairs), np.int64).reshape(-1, 2)
    return Phrases(
        vocabulary, windows, np.array([len(ids) for ids in seen], np.int64),
        np.array(list(item_names), object), pairs[:, 0], pairs[:, 1],
    )


class _Shard:
    """Runs of benchmark words from consecutive documents, gathered for one index.

    A word that no phrase holds cannot be part of a match, so a single 0 stands
    for each stretch of such words and for the end of a document.
    """

    def __init__(self, phrases: Phrases):
        self.phrases = phrases
        self.shortest = int(phrases.lengths.min(initial=1 << 30))
        self.ids, self.rows, self.words, self.size = [], [], [], 0

    def add(self, row: int, hashes: np.ndarray, first: np.ndarray) -> None:
        """Take the words of rows ``row``, ``row + 1``, ...; ``first`` tells where each row begins."""
        vocabulary = self.phrases.vocabulary
        if not len(hashes) or not len(vocabulary):
            return
        ids = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = vocabulary[ids] == hashes
        rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
        breaks = np.flatnonzero(~known[1:] | ~known[:-1] | (rows[1:] != rows[:-1])) + 1
        starts = np.append(0, breaks)
        sizes = np.diff(np.append(starts, len(hashes)))
        use = known[starts] & (sizes >= self.shortest)
        starts, sizes = starts[use], sizes[use]
        if not len(starts):
            return
        ends = np.cumsum(sizes + 1)
        at = np.arange(ends[-1]) - np.repeat(ends - sizes - 1 - starts, sizes + 1)
        is_end = np.zeros(len(at), bool)
        is_end[ends - 1] = True
        at[is_end] -= 1
        self.ids.append(np.where(is_end, 0, ids[at] + 1))
        self.rows.append(rows[at] + row)
        self.words.append(at - first[rows[at]])
        self.size += len(at)

    def matches(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per document with a match: its row, the covered word numbers, the items found."""
        if not self.size:
            return
        phrases = self.phrases
        ids, rows, words = (np.concatenate(x) for x in (self.ids, self.rows, self.words))
        index = FMIndex(ids)
        low, high = index.search(phrases.windows + 1, phrases.lengths)
        counts = high - low
        window = np.repeat(np.arange(len(counts)), counts)
        if not len(window):
            return
        places = np.arange(len(window)) + np.repeat(low - np.cumsum(counts) + counts, counts)
        positions = index.locate(places)
        cover = np.zeros(len(ids) + 1, np.int64)
        np.add.at(cover, positions, 1)
        np.add.at(cover, positions + phrases.lengths[window], -1)
        covered = np.flatnonzero(np.cumsum(cover[:-1]) > 0)
        found = np.unique(rows[positions] * len(phrases.lengths) + window)
        found_row, found_window = np.divmod(found, len(phrases.lengths))
        covered_row = rows[covered]
        for row in np.unique(covered_row):
            own = found_window[slice(*np.searchsorted(found_row, [row, row + 1]))]
            low = np.searchsorted(phrases.window_of, own)
            high = np.searchsorted(phrases.window_of, own, "right")
            pairs = [phrases.item_of[a:b] for a, b in zip(low, high, strict=True)]
            yield (
                int(row),
                words[covered[slice(*np.searchsorted(covered_row, [row, row + 1]))]],
                phrases.items[np.unique(np.concatenate(pairs))],
            )


def _spans(block: Block, row: int, starts: np.ndarray, ends: np.ndarray, hit: np.ndarray) -> list[dict[str, int]]:
    """Maximal runs of hit words as character ranges of the text."""
    text = block.data[block.offsets[row] : block.offsets[row + 1]]
    cuts = np.flatnonzero(np.diff(hit) > 1)
    first, last = hit[np.append(0, cuts + 1)], hit[np.append(cuts, len(hit) - 1)]
    begin = code_points(text, starts[first] - block.offsets[row])
    end = code_points(text, ends[last] - block.offsets[row])
    return [{"start": a, "end": b} for a, b in zip(begin.tolist(), end.tolist(), strict=True)]


def _match_batch(texts: pa.Array, parts: list[Phrases]) -> list[pa.Array]:
    n_words = np.zeros(len(texts), np.int64)
    hits: dict[int, tuple[np.ndarray, set[str]]] = {}
    shards = [_Shard(part) for part in parts]

    def search(number: int) -> None:
        for row, words, items in shards[number].matches():
            before, names = hits.get(row, (words[:0], set()))
            hits[row] = np.union1d(before, words), names | set(items)
        shards[number] = _Shard(parts[number])

    for block in text_blocks(texts):
        words = benchmark_words(block)
        n_words[block.first_row : block.first_row + block.rows] = np.diff(words.first)
        for number, shard in enumerate(shards):
            shard.add(block.first_row, words.hashes, words.first)
            if shard.size >= SHARD_WORDS:
                search(number)
    for number in range(len(shards)):
        search(number)

    n_hit, items, spans = np.zeros(len(texts), np.int64), [[]] * len(texts), [[]] * len(texts)
    for row, (hit, names) in hits.items():
        block = next(text_blocks(texts.slice(row, 1)))
        words = benchmark_words(block)
        n_hit[row] = len(hit)
        items[row] = sorted(names)
        spans[row] = _spans(block, 0, words.starts, words.ends, hit)
    return [pa.array(n_words), pa.array(n_hit), pa.array(items, pa.list_(pa.string())), pa.array(spans, _SPANS)]


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Mark the words of each document that lie in a passage of a benchmark item.

    A passage is ``window`` consecutive words of an item, or the whole of a shorter
    item.  Each task joins the words of its documents into shards, builds one
    FM-index per shard and searches all passages backwards through it, so documents
    are read once and never shuffled.

    Replaces the text column by ``n_words``, ``n_hit`` (words covered), ``items``
    (item names with a passage, sorted) and ``spans`` (maximal covered runs as
    character ranges, end exclusive); every other column passes through.  Null and
    empty texts have no words.  Items without words match nothing, an item without a
    name still marks words, and equal names count once.
    """
    parts = collect_phrases(benchmark, item_col, item_text_col, window)
    shared = [docs.sparkSession.sparkContext.broadcast(part) for part in parts]
    return with_columns_of(docs, text_col, MATCHES, lambda texts: _match_batch(texts, [x.value for x in shared]))


def is_contaminated() -> F.Column:
    """Whether copied words make up at least one word in CONTAMINATED_ONE_IN."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * CONTAMINATED_ONE_IN >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: copied words, the benchmark items they come from, and whether it is contaminated."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "items",
        "spans",
    )
