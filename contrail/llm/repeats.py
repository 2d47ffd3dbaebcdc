"""Remove passages that already occurred earlier in a corpus.

A passage is a window of fixed length, in words or bytes.  Every window is known by
its anchor, the smallest hash among the short n-grams inside it, so equal windows have equal
anchors and neighbouring windows mostly share one.  Only stretches whose anchor occurs more than once
can repeat; they alone are sent to the shard of their anchor, where a suffix automaton (words)
or a suffix array (bytes) finds the windows that are new there.  What is left of a
document's windows is repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.arrow_text import BYTE_CODES, Block, gram_hashes, mix, plain_words, sliding_min, text_blocks, with_columns_of


class Units(NamedTuple):
    """The units of a block: their codes, and the first of each row (rows + 1 entries).

    Unit i is data[starts[i]:ends[i]], followed by ``gap`` separating bytes.
    """

    codes: np.ndarray
    first: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    gap: int


def byte_units(block: Block) -> Units:
    places = np.arange(len(block.data) + 1)
    return Units(BYTE_CODES[block.data], block.offsets, block.data, places[:-1], places[1:], 0)


def word_units(block: Block) -> Units:
    """Words between ASCII white space, with one space after each."""
    words = plain_words(block)
    sizes = words.ends - words.starts + 1
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.starts - ends + sizes, sizes)
    data = np.append(block.data, np.uint8(0x20))[at]
    data[ends - 1] = 0x20
    return Units(words.hashes, words.first, data, ends - sizes, ends - 1, 1)


class Passages(NamedTuple):
    """What counts as a passage."""

    units: Callable[[Block], Units]
    window: int
    gram: int  # units in the n-grams that anchors are chosen from

    def stretches(self, units: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Runs of neighbouring windows with one anchor: row, first window, number of windows, anchor."""
        if len(units.codes) < self.window:
            return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
        anchors = sliding_min(gram_hashes(units.codes, self.gram), self.window - self.gram + 1)
        rows = np.repeat(np.arange(len(units.first) - 1), np.diff(units.first))
        inside = rows[: len(anchors)] == rows[self.window - 1 :]
        rows = rows[: len(anchors)]
        heads = inside.copy()
        heads[1:] &= ~inside[:-1] | (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
        heads = np.flatnonzero(heads)
        last = inside.copy()
        last[:-1] &= ~inside[1:] | (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
        return rows[heads], heads, np.flatnonzero(last) - heads + 1, anchors[heads]

    def recurring(self, units: Units) -> tuple[np.ndarray, np.ndarray]:
        """Anchors whose n-gram occurs twice in one stretch, which may then repeat itself: row and anchor."""
        if len(units.codes) < self.window:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        width = self.window - self.gram + 1
        grams = gram_hashes(units.codes, self.gram)
        least = np.pad(sliding_min(grams, width), width - 1)
        chosen = np.flatnonzero(~sliding_min(~least, width) == grams)
        twice = chosen[1:][grams[chosen[1:]] == grams[chosen[:-1]]]
        return np.searchsorted(units.first, twice, "right") - 1, grams[twice]


def _of_row(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    return mix(values + mix(rows.astype(np.uint64) + BYTE_CODES[7]))


def _flat(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The row of every list entry, and the entries."""
    sizes = np.nan_to_num(np.asarray(lists.value_lengths().to_numpy(zero_copy_only=False), float)).astype(np.int64)
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten()


def _anchors(docs: DataFrame, passages: Passages, within_document: bool) -> DataFrame:
    """The anchor of every stretch; that of a stretch which may repeat itself comes twice."""

    def emit(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for block in text_blocks(batch.column(1), 1 << 20):
                units = passages.units(block)
                rows, _, _, anchors = passages.stretches(units)
                if within_document:
                    more_rows, more = passages.recurring(units)
                    rows, anchors = np.concatenate((rows, more_rows)), np.concatenate((anchors, more))
                ids = batch.column(0).take(pa.array(rows + block.first_row))
                yield pa.RecordBatch.from_arrays([ids, pa.array(anchors.view(np.int64))], names=["doc_id", "anchor"])

    return docs.where("doc_id is not null").mapInArrow(emit, "doc_id long, anchor long")


def _is_candidate(rows: np.ndarray, anchors: np.ndarray, wanted_rows: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    return np.isin(_of_row(rows, anchors), _of_row(wanted_rows, wanted))


def _routed(marked: DataFrame, passages: Passages) -> DataFrame:
    """Stretches that may repeat, by anchor; of equal ones in a batch, the first by document and place."""

    def emit(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            batch = batch.filter(batch.column(2).is_valid())
            ids = batch.column(0).to_numpy()
            wanted_rows, wanted = _flat(batch.column(2))
            wanted = wanted.to_numpy().view(np.uint64)
            best: dict[tuple[int, bytes], tuple[int, int]] = {}
            for block in text_blocks(batch.column(1)):
                units = passages.units(block)
                rows, heads, counts, anchors = passages.stretches(units)
                own = slice(*np.searchsorted(wanted_rows, [block.first_row, block.first_row + block.rows]))
                use = _is_candidate(rows + block.first_row, anchors, wanted_rows[own], wanted[own])
                rows, heads, counts, anchors = rows[use], heads[use], counts[use], anchors[use]
                data = units.data.tobytes()
                for doc, place, anchor, start, end in zip(
                    ids[rows + block.first_row].tolist(), (heads - units.first[rows]).tolist(),
                    anchors.view(np.int64).tolist(), units.starts[heads].tolist(),
                    units.ends[heads + counts + passages.window - 2].tolist(), strict=True,
                ):
                    key, at = (anchor, data[start:end]), (doc, place)
                    if best.setdefault(key, at) > at:
                        best[key] = at
            columns = [[k[0] for k in best], [v[0] for v in best.values()], [v[1] for v in best.values()]]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns), pa.array([k[1] for k in best], pa.binary())],
                names=["anchor", "doc_id", "place", "stretch"],
            )

    return marked.mapInArrow(emit, "anchor long, doc_id long, place long, stretch binary")


#: Finds new windows in sorted stretches: gets anchors and stretches, each anchor's in order of
#: document and place, and returns for every stretch whether each of its windows is the first of its kind.
Finder = Callable[[np.ndarray, list[bytes]], tuple[np.ndarray, np.ndarray]]


def _new_windows(routed: DataFrame, make_finder: Callable[[], Finder], shard_bytes: int) -> DataFrame:
    """First occurrences among the stretches of each anchor, as runs of windows of a document."""

    def search(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = make_finder()
        held: list[pa.RecordBatch] = []

        def flush(part: pa.Table) -> pa.RecordBatch:
            docs, places = part.column("doc_id").to_numpy(), part.column("place").to_numpy()
            owner, window = finder(part.column("anchor").to_numpy(), part.column("stretch").to_pylist())
            heads = np.ones(len(owner), bool)
            heads[1:] = (owner[1:] != owner[:-1]) | (window[1:] != window[:-1] + 1)
            heads = np.flatnonzero(heads)
            counts = np.diff(np.append(heads, len(owner)))
            columns = docs[owner[heads]], places[owner[heads]] + window[heads], counts
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "start", "windows"])

        size = 0
        for batch in stream:
            for start in range(0, len(batch), 1000):
                held.append(batch.slice(start, 1000))
                size += held[-1].column(3).nbytes
                if size >= shard_bytes:
                    yield flush(pa.Table.from_batches(held))
                    held, size = [], 0
        if held:
            yield flush(pa.Table.from_batches(held))

    in_order = routed.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "place")
    return in_order.mapInArrow(search, "doc_id long, start long, windows long")


_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
KEPT = T.StructType(
    [
        T.StructField("n_units", T.LongType()),
        T.StructField("n_removed", T.LongType()),
        T.StructField("spans", _SPANS),
        T.StructField("kept", T.BinaryType()),
    ]
)


def remove_repeats(
    docs: DataFrame, passages: Passages, make_finder: Callable[[], Finder], within_document: bool, shard_bytes: int,
) -> DataFrame:
    """Remove every unit covered by a window that also starts earlier in the corpus.

    ``docs`` has doc_id and text.  Earlier means in a document with a smaller id or, if
    ``within_document``, at an earlier place of the same one.  Windows are judged on the
    texts as given.  Returns for each row doc_id, ``n_units``, ``n_removed``, ``spans``
    (maximal removed runs of units, end exclusive) and ``kept``, the remaining text in UTF-8 (words
    joined by one space).  Null texts are empty.  Rows under one id should be
    copies; a row without an id is kept whole and not compared.
    """
    anchors = _anchors(docs, passages, within_document)
    repeated = anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    suspected = anchors.join(repeated, "anchor", "left_semi").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    # Both uses of this join read the same shuffled texts.  It is a merge join at every size.
    marked = docs.join(suspected.hint("merge"), "doc_id", "left").select("doc_id", "text", "anchors")
    new = _new_windows(_routed(marked, passages), make_finder, shard_bytes)
    new = new.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("new"))

    def cut(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            wanted_rows, wanted = _flat(batch.column(2))
            wanted = wanted.to_numpy().view(np.uint64)
            new_rows, new_runs = _flat(batch.column(3))
            starts, counts = (new_runs.field(i).to_numpy() for i in range(2))
            for block in text_blocks(batch.column(1)):
                a, b = block.first_row, block.first_row + block.rows
                own = slice(*np.searchsorted(wanted_rows, [a, b]))
                runs = slice(*np.searchsorted(new_rows, [a, b]))
                units = passages.units(block)
                removed = _removed(
                    passages, units, within_document, (wanted_rows[own] - a, wanted[own]),
                    (new_rows[runs] - a, starts[runs], counts[runs]),
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, block.rows), *_outcome(units, removed)], names=["doc_id", *KEPT.fieldNames()]
                )

    out = T.StructType([T.StructField("doc_id", T.LongType()), *KEPT.fields])
    return marked.join(new.hint("merge"), "doc_id", "left").select("doc_id", "text", "anchors", "new").mapInArrow(cut, out)


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def _removed(
    passages: Passages, units: Units, within_document: bool,
    wanted: tuple[np.ndarray, np.ndarray], new: tuple[np.ndarray, np.ndarray, np.ndarray],
) -> np.ndarray:
    """Which units of a block lie in a repeated window.

    ``wanted`` has the rows and values of anchors that occur more than once, ``new`` the rows, first
    windows and lengths of runs of windows that are new in their document.
    """
    rows, heads, counts, anchors = passages.stretches(units)
    use = _is_candidate(rows, anchors, *wanted)
    repeated = np.zeros(len(units.codes) + 1, bool)
    repeated[_spread(heads[use], counts[use])] = True
    first = _spread(new[1] + units.first[new[0]], new[2])
    repeated[first] = False
    if not within_document and len(first):
        # Windows of this document that equal a new one are as new.
        kinds = gram_hashes(units.codes, passages.window)
        row_of = np.repeat(np.arange(len(units.first) - 1), np.diff(units.first))[: len(kinds)]
        open_ = np.flatnonzero(repeated)
        same = np.isin(_of_row(row_of[open_], kinds[open_]), _of_row(row_of[first], kinds[first]))
        repeated[open_[same]] = False
    cover = np.zeros(len(units.codes) + 1, np.int64)
    places = np.flatnonzero(repeated)
    cover[places] += 1
    np.subtract.at(cover, places + passages.window, 1)
    return np.cumsum(cover)[:-1] > 0


def _outcome(units: Units, removed: np.ndarray) -> list[pa.Array]:
    counts, spans, kept = [], [], []
    running = np.concatenate(([0], np.cumsum(removed)))
    for a, b in zip(units.first[:-1].tolist(), units.first[1:].tolist(), strict=True):
        counts.append(int(running[b] - running[a]))
        low, high = (int(units.starts[a]), int(units.ends[b - 1])) if b > a else (0, 0)
        if not counts[-1]:
            spans.append([])
            kept.append(units.data[low:high].tobytes())
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([False], removed[a:b], [False]))))
        spans.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
        stay = np.flatnonzero(~removed[a:b]) + a
        own = units.data[_spread(units.starts[stay], units.ends[stay] - units.starts[stay] + units.gap)]
        kept.append(own[: len(own) - units.gap].tobytes() if len(own) else b"")
    return [
        pa.array(np.diff(units.first)), pa.array(counts, pa.int64()),
        pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary()),
    ]
