"""Remove passages of words that an earlier document has, found with suffix automata."""

from __future__ import annotations

from collections.abc import Hashable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.repeats import Passages, remove_repeats, word_units
from contrail.sources.tables import read_table

WINDOW_WORDS = 13
#: Words of reference text in one automaton.
SHARD_WORDS = 100_000
SHARD_BYTES = 4 << 20


class SuffixAutomaton:
    """All substrings of the sequences added so far, as the least automaton that accepts them."""

    def __init__(self) -> None:
        self.next: list[dict[Hashable, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, edges: dict[Hashable, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, symbol: Hashable, target: int) -> int:
        """The target of an edge, cloned if it also stands for longer substrings."""
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = clone
            state = self.link[state]
        return clone

    def add(self, sequence: Sequence[Hashable]) -> None:
        last = 0
        for symbol in sequence:
            if symbol in self.next[last]:
                last = self._split(last, symbol, self.next[last][symbol])
                continue
            new, state = self._state(self.length[last] + 1, {}, 0), last
            while state >= 0 and symbol not in self.next[state]:
                self.next[state][symbol] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, symbol, self.next[state][symbol])
            last = new

    def matching_statistics(self, sequence: Sequence[Hashable]) -> list[int]:
        """For each place, the length of the longest known substring that ends there."""
        found, state, length = [], 0, 0
        for symbol in sequence:
            while state and symbol not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.next[state]:
                state, length = self.next[state][symbol], length + 1
            found.append(length)
        return found


class AutomatonFinder:
    """Streams each anchor's stretches past automata of the ones before.

    An automaton is first built when a second stretch arrives.  A full one is closed and
    another started; later stretches are matched against all of them.
    """

    def __init__(self) -> None:
        self.anchor: int | None = None
        self.waiting: list[bytes] = []
        self.shards: list[SuffixAutomaton] = []

    def __call__(self, anchors: np.ndarray, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        owners, windows = [], []
        for number, (anchor, stretch) in enumerate(zip(anchors.tolist(), stretches, strict=True)):
            words = stretch.split(b" ")
            known = [0] * len(words)
            if anchor != self.anchor:
                self.anchor, self.waiting, self.shards = anchor, [], []
            else:
                if not self.shards or len(self.shards[-1].next) > 2 * SHARD_WORDS:
                    self.shards.append(SuffixAutomaton())
                self.shards[-1].add(self.waiting)
                for shard in self.shards:
                    known = list(map(max, known, shard.matching_statistics(words)))
            self.waiting = words
            new = [i for i, length in enumerate(known[WINDOW_WORDS - 1 :]) if length < WINDOW_WORDS]
            owners += [number] * len(new)
            windows += new
        return np.array(owners, np.int64), np.array(windows, np.int64)


def remove_repeated_words(docs: DataFrame) -> DataFrame:
    """Remove every word covered by WINDOW_WORDS words in a row that a document with a smaller id also has.

    Words are what stands between ASCII white space.  Takes doc_id and text; see
    ``remove_repeats`` for the result and for odd rows.
    """
    return remove_repeats(docs, Passages(word_units, WINDOW_WORDS, 5), AutomatonFinder, False, SHARD_BYTES)


def repeated_word_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats of earlier documents, and a digest of the rest."""
    found = remove_repeated_words(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
