"""Vectorised access to the texts of Arrow record batches: bytes, words and their hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes worked on at once; arrays of this length stay in a core's cache.
BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over the whole word."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: One random-looking number per byte value.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class Block(NamedTuple):
    """Consecutive texts of a column as one run of UTF-8 bytes; text i is data[offsets[i]:offsets[i + 1]]."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of a column in order, nulls as empty, in blocks of whole texts.

    A block ends before the text that would take it over ``size`` bytes, so only a
    longer text makes a longer block.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


class Words(NamedTuple):
    """Words of a block: byte ranges, 64-bit hashes, and the first word of each row (rows + 1 entries)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


class WordSplitter:
    """Splits texts into runs of word bytes and hashes them.

    ``is_word`` marks the 256 byte values that belong to words; every byte of a
    multi-byte character must be alike.  ``fold`` maps bytes before hashing.
    """

    def __init__(self, is_word: np.ndarray, fold: np.ndarray | None = None):
        self.is_word = is_word
        self.codes = BYTE_CODES if fold is None else BYTE_CODES[fold]
        self._powers = self._inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._powers) <= n:
            n = max(n + 1, BLOCK_BYTES + 1)
            self._powers, self._inverses = (
                np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64)), dtype=np.uint64)
                for base in (_BASE, pow(_BASE, -1, 1 << 64))
            )

    def __call__(self, block: Block) -> Words:
        data, offsets = block.data, block.offsets
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = self.is_word[data]
        starts = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        edges = edges[inside[edges] & inside[edges + 1]]
        starts[edges] = True
        ends[edges] = True
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
        self._grow(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self._powers[: len(data)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self._inverses[starts])
        return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of the 256 byte values, true within the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Words between ASCII white space, unchanged.
plain_words = WordSplitter(~byte_set((0x20, 0x20), (0x09, 0x0D)))


def gram_hashes(codes: np.ndarray, k: int) -> np.ndarray:
    """A hash of every ``k`` consecutive codes, built by doubling."""
    done, size, power, step, result = 0, 1, codes, _BASE, None
    while True:
        if k & size:
            if result is None:
                result = power
            else:
                n = max(len(codes) - done - size + 1, 0)
                result = result[:n] * np.uint64((step ^ 0x5555) | 1) + power[done : done + n]
            done += size
        size *= 2
        if size > k:
            return mix(result)
        half = size // 2
        power = power[: max(len(power) - half, 0)] * np.uint64(step) + power[half:]
        step = step * step * _BASE % (1 << 64) | 1


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def code_points(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Character offsets of byte offsets within one UTF-8 text."""
    before = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=before[1:])
    return before[positions]


def with_columns_of(
    docs: DataFrame,
    text_col: str,
    added: T.StructType,
    function: Callable[[pa.Array], list[pa.Array]],
) -> DataFrame:
    """Replace the text column by columns computed from it, one record batch at a time.

    ``function`` gets the texts of a batch and returns one array for each field of
    ``added``.  Other columns pass through; one named like an added column is replaced.
    """
    names = set(added.fieldNames())
    kept = [f for f in docs.schema.fields if f.name != text_col and f.name not in names]
    out = T.StructType([*kept, *added.fields])

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            columns = [batch.column(i + 1) for i in range(len(kept))]
            yield pa.RecordBatch.from_arrays([*columns, *function(batch.column(0))], names=out.fieldNames())

    quoted = [f"`{f.name.replace('`', '``')}`" for f in kept]
    return docs.select(docs[text_col].cast("string").alias("text"), *quoted).mapInArrow(batches, out)
