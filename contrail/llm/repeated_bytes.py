"""Remove byte strings that occurred earlier in the corpus, found with suffix arrays."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.repeats import Passages, byte_units, remove_repeats
from contrail.llm.suffixes import common_prefixes, suffix_array
from contrail.sources.tables import read_table

WINDOW_BYTES = 100
#: Text with one suffix array.
SHARD_BYTES = 2 << 20


class SuffixArrayFinder:
    """Sorts the suffixes of a shard of stretches; windows with a common prefix of full length are equal.

    A shard may end among the stretches of an anchor.  The next one then looks its
    windows up in the sorted windows of that anchor by binary search, and merges them.
    """

    def __init__(self) -> None:
        self.anchor: int | None = None
        self.seen = np.zeros(0, f"S{WINDOW_BYTES}")

    def __call__(self, anchors: np.ndarray, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # Copies of a whole stretch hold nothing new.
        numbers = np.array(list({s: i for i, s in reversed(list(enumerate(stretches)))}.values()))
        numbers.sort()
        owner, window = self._search(anchors[numbers], [stretches[i] for i in numbers])
        return numbers[owner], window

    def _search(self, anchors: np.ndarray, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        text = np.frombuffer(b"".join(stretches), np.uint8)
        sizes = np.array([len(s) for s in stretches])
        ends = np.cumsum(sizes)
        padded = np.concatenate((text, np.zeros(7, np.uint8))).astype(np.uint64)
        packed = np.zeros(len(text), np.uint64)
        for i in range(8):
            packed = (packed << np.uint64(8)) | padded[i : i + len(text)]
        order, _ = suffix_array(packed, depth=8, most=WINDOW_BYTES)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        whole = np.arange(len(text)) + WINDOW_BYTES <= ends[owner]
        order = order[whole[order]]
        heads = np.flatnonzero(common_prefixes(text, order, WINDOW_BYTES) < WINDOW_BYTES)
        # Stretches of an anchor are in order, so the first of equal windows is the one at the smallest position.
        first = np.sort(np.minimum.reduceat(order, heads))

        windows = np.lib.stride_tricks.sliding_window_view(text, WINDOW_BYTES)
        as_strings = lambda places: np.ascontiguousarray(windows[places]).view(f"S{WINDOW_BYTES}").reshape(-1)
        carried = np.flatnonzero(anchors[owner[first]] == self.anchor)
        if len(carried) and len(self.seen):
            own = as_strings(first[carried])
            at = np.minimum(np.searchsorted(self.seen, own), len(self.seen) - 1)
            first = np.delete(first, carried[self.seen[at] == own])
        latest = as_strings(first[anchors[owner[first]] == anchors[-1]])
        self.seen = np.sort(np.concatenate((self.seen, latest)) if anchors[-1] == self.anchor else latest)
        self.anchor = int(anchors[-1])
        return owner[first], first - (ends - sizes)[owner[first]]


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by WINDOW_BYTES bytes that also start earlier: in a document
    with a smaller id, or before in the same one.

    Texts are taken in UTF-8, so what is kept may begin or end inside a character.  Takes
    doc_id and text; see ``remove_repeats`` for the result and for odd rows.
    """
    return remove_repeats(docs, Passages(byte_units, WINDOW_BYTES, 32), SuffixArrayFinder, True, SHARD_BYTES)


def repeated_byte_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed as repeats, and a digest of the rest."""
    found = remove_repeated_bytes(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        F.col("n_units").alias("n_bytes"),
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
