"""Find phrases whose words occur together far more often than apart, best first, for each language."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.arrow_text import Block, WordSplitter, byte_set, mix, text_blocks
from contrail.llm.staging import Staging
from contrail.operators.lookup_join import bounded_broadcast
from contrail.sources.tables import read_table

#: Phrases have two or three words and occur at least so often.
MIN_COUNT = 10
#: Phrases listed for each language.
LISTED = 2000
#: A phrase is dropped if a longer one has this share of its occurrences, in percent.
COVERED_PERCENT = 50
UNKNOWN_LANGUAGE = "und"

#: Occurrences that a task holds before it adds them up.
_HELD = 1 << 22
_FILTER_BITS = 26
#: Larger tables of counts are shuffled when phrases are joined to their parts.
_SENT_BYTES = 16 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BREAKS = byte_set((0x0A, 0x0D), *((ord(c), ord(c)) for c in ".,;:!?"))
_phrase_words = WordSplitter(~(_BREAKS | byte_set((0x20, 0x20), (0x09, 0x09))), _LOWER)


class _Text(NamedTuple):
    """Words of a block: their hashes, rows, and the unbroken piece of text each lies in."""

    hashes: np.ndarray
    rows: np.ndarray
    pieces: np.ndarray


def _read(block: Block) -> _Text:
    words = _phrase_words(block)
    rows = np.repeat(np.arange(block.rows), np.diff(words.first))
    return _Text(words.hashes, rows, np.cumsum(_BREAKS[block.data])[words.starts] + rows)


def _joined(words: list[np.ndarray]) -> np.ndarray:
    """One hash for each phrase, given the hashes of its words by place."""
    whole = words[0]
    for word in words[1:]:
        whole = mix(whole * np.uint64(0x9E3779B97F4A7C15) + word)
    return whole


def _places(size: int) -> list[str]:
    return [f"w{i}" for i in range(size)]


class PhraseFilter:
    """A set of phrases as bits at their hashes: of fixed size, never without a member, perhaps with others."""

    def __init__(self, phrases: DataFrame, size: int):
        def slots(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in stream:
                spots = _joined([c.to_numpy().view(np.uint64) for c in batch.columns]) >> np.uint64(64 - _FILTER_BITS)
                bits = np.uint64(1) << (spots & np.uint64(63))
                yield pa.RecordBatch.from_arrays(
                    [pa.array((spots >> np.uint64(6)).view(np.int64)), pa.array(bits.view(np.int64))], names=["slot", "bits"]
                )

        marked = phrases.select(*_places(size)).mapInArrow(slots, "slot long, bits long")
        found = marked.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
        self.bits = np.zeros(1 << (_FILTER_BITS - 6), np.uint64)
        self.bits[found["slot"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        spots = hashes >> np.uint64(64 - _FILTER_BITS)
        return (self.bits[spots >> np.uint64(6)] >> (spots & np.uint64(63)) & np.uint64(1)).astype(bool)


def count_phrases(docs: DataFrame, size: int, choose: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """How often each phrase of ``size`` words occurs in each language, as lang, word hashes w0, w1, ... and n.

    Phrases don't reach across punctuation or line ends.  ``choose`` gets the word hashes of a text run
    and says which phrases may be of interest, by their first word.  Every task adds up its phrases first.
    """
    names = ["lang", *_places(size), "n"]

    def count(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages: dict[str, int] = {}
        held: list[tuple[np.ndarray, ...]] = []

        def add_up() -> pa.RecordBatch:
            language, *words = (np.concatenate(column) for column in zip(*held, strict=True))
            keys = _joined([language.astype(np.uint64), *words])
            _, first, counts = np.unique(keys, return_index=True, return_counts=True)
            columns = [pa.array(list(languages), pa.string()).take(pa.array(language[first]))]
            columns += [pa.array(word[first].view(np.int64)) for word in words]
            return pa.RecordBatch.from_arrays([*columns, pa.array(counts)], names=names)

        total = 0
        for batch in stream:
            of_row = np.array([languages.setdefault(name, len(languages)) for name in batch.column(0).to_pylist()], np.int64)
            for block in text_blocks(batch.column(1), 1 << 20):
                text = _read(block)
                last = len(text.hashes) - size + 1
                if last <= 0:
                    continue
                use = text.pieces[:last] == text.pieces[size - 1 :]
                if choose:
                    use &= choose(text.hashes)[:last]
                use = np.flatnonzero(use)
                held.append((of_row[text.rows[use] + block.first_row], *(text.hashes[use + i] for i in range(size))))
                total += len(use)
                if total >= _HELD:
                    yield add_up()
                    held, total = [], 0
        if held:
            yield add_up()

    counted = docs.select("lang", "text").mapInArrow(count, ", ".join(f"{name} {'string' if name == 'lang' else 'long'}" for name in names))
    # Already added up by task, the rows are dealt out at once.
    return counted.repartition(*_places(size)).groupBy(*names[:-1]).agg(F.sum("n").alias("n"))


def _spelled(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The spelling of the words in ``wanted`` (w0), found in the texts."""
    shared = docs.sparkSession.sparkContext.broadcast(PhraseFilter(wanted, 1))

    def spell(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told: set[int] = set()
        for batch in stream:
            for block in text_blocks(batch.column(0), 1 << 20):
                words = _phrase_words(block)
                hashes, first = np.unique(words.hashes, return_index=True)
                new = shared.value.holds(hashes)
                new[new] = [h not in told for h in hashes[new].tolist()]
                if len(told) < _HELD:
                    told.update(hashes[new].tolist())
                data = _LOWER[block.data].tobytes()
                texts = [data[a:b] for a, b in zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)]
                columns = [pa.array(hashes[new].view(np.int64)), pa.array(texts, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["w0", "word"])

    found = docs.select("text").mapInArrow(spell, "w0 long, word string")
    return found.distinct().join(wanted.select("w0").distinct(), "w0", "left_semi")


def _score(a: str, left: str, right: str) -> Column:
    """Millionths of a * a / (left * right), rounded down; exact, since the products are decimals."""
    a, left, right = (f"cast({c} as decimal(16, 0))" for c in (a, left, right))
    return F.expr(f"({a} * {a} * 1000000) div ({left} * {right})").cast("long")


def _with_count(phrases: DataFrame, counts: DataFrame, places: list[str], name: str) -> DataFrame:
    """Add how often the part of each phrase at ``places`` occurs."""
    part = counts.select("lang", *(F.col(own).alias(place) for own, place in zip(_places(len(places)), places)), F.col("n").alias(name))
    return phrases.join(bounded_broadcast(part, max_bytes=_SENT_BYTES), ["lang", *places])


def _thresholds(pairs: DataFrame, wanted: int) -> DataFrame:
    """Per language, the score that ``wanted`` pairs reach, or 0 if there are fewer."""
    by_score = pairs.groupBy("lang", "score").count()
    reached = F.sum("count").over(Window.partitionBy("lang").orderBy(F.desc("score"))) >= wanted
    return by_score.withColumn("reached", reached).groupBy("lang").agg(
        F.coalesce(F.max(F.when(F.col("reached"), F.col("score"))), F.lit(0)).alias("least")
    )


def _triples(docs: DataFrame, words: DataFrame, pairs: DataFrame, frontier: DataFrame, known: PhraseFilter, min_count: int) -> DataFrame:
    """Three-word phrases that begin or end with a pair of the frontier, with their cut of the lowest score."""
    shared = docs.sparkSession.sparkContext.broadcast((known, PhraseFilter(frontier, 2)))

    def choose(hashes: np.ndarray) -> np.ndarray:
        known, frontier = shared.value
        pair = _joined([hashes[:-1], hashes[1:]])
        frequent, grown = known.holds(pair), frontier.holds(pair)
        return frequent[:-1] & frequent[1:] & (grown[:-1] | grown[1:])

    triples = count_phrases(docs, 3, choose).where(F.col("n") >= min_count).withColumnRenamed("n", "a")
    for counts, places, name in ((words, ["w0"], "l1"), (pairs, ["w1", "w2"], "r1"), (pairs, ["w0", "w1"], "l2"), (words, ["w2"], "r2")):
        triples = _with_count(triples, counts, places, name)
    late = F.col("s2") < F.col("s1")
    scored = triples.withColumn("s1", _score("a", "l1", "r1")).withColumn("s2", _score("a", "l2", "r2"))
    pick = lambda name: F.when(late, F.col(f"{name}2")).otherwise(F.col(f"{name}1"))
    return scored.select("lang", *_places(3), "a", pick("l").alias("l"), pick("r").alias("r"), pick("s").alias("score"))


def find_phrases(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", listed: int = LISTED, min_count: int = MIN_COUNT,
    covered_percent: int = COVERED_PERCENT,
) -> DataFrame:
    """The ``listed`` best phrases of two or three words in each language.

    A phrase that occurs ``a`` times and is cut into parts that occur ``l`` and ``r`` times scores
    a * a / (l * r) in millionths; its worst cut counts, the first of equal ones.  A phrase is left out if a
    longer one around it has ``covered_percent`` of its occurrences.

    Longer phrases are grown from pairs, best first: no phrase that begins with the pair xy can score more
    than f(xy) / f(x).  Pairs below a threshold are not grown until the phrases above it turn out to be
    too few; then the threshold of that language falls.

    Returns lang, ``rank``, ``phrase``, a, l, r, ``n`` (words in the language) and ``score``; ties are ranked by a,
    then by phrase.  Only ASCII case is ignored.  Rows without a language are in UNKNOWN_LANGUAGE, null
    texts have no words, repeated rows count again, and other columns are not read.
    """
    stage = Staging(docs.sparkSession, "phrases")
    docs = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_col).cast("string").alias("text")
    )
    counted = stage(count_phrases(docs, 1))
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    words = stage(counted.where(F.col("n") >= min_count))

    frequent = docs.sparkSession.sparkContext.broadcast(PhraseFilter(words, 1))

    def both_frequent(hashes: np.ndarray) -> np.ndarray:
        found = frequent.value.holds(hashes)
        return found[:-1] & found[1:]

    pairs = count_phrases(docs, 2, both_frequent).where(F.col("n") >= min_count)
    pairs = stage(_with_count(_with_count(pairs, words, ["w0"], "l"), words, ["w1"], "r").withColumn("score", _score("n", "l", "r")))
    best_longer = F.expr("1000000 * n div l")
    known = PhraseFilter(pairs, 2)

    found, open_pairs, wanted = [], pairs, 2 * listed
    while not open_pairs.isEmpty():
        least = stage(_thresholds(open_pairs, wanted))
        frontier = open_pairs.join(least, "lang").where(best_longer >= F.col("least"))
        triples = stage(_triples(docs, words, pairs, frontier, known, min_count))
        parts = triples.select("lang", "w0", "w1", "a").union(triples.select("lang", "w1", "w2", "a"))
        longer = parts.groupBy("lang", "w0", "w1").agg(F.max("a").alias("longer"))
        left = open_pairs.join(longer, ["lang", "w0", "w1"], "left").where(
            F.coalesce(100 * F.col("longer") < covered_percent * F.col("n"), F.lit(True))
        )
        left = left.select("lang", "w0", "w1", F.lit(None).cast("long").alias("w2"), F.col("n").alias("a"), "l", "r", "score")
        above = stage(left.union(triples).join(least, "lang").where("score >= least"))
        enough = above.groupBy("lang").agg(F.count("*").alias("found"))
        settled = stage(least.join(enough, "lang", "left").where((F.col("least") == 0) | (F.col("found") >= listed)).select("lang"))
        found.append(above.join(settled, "lang", "left_semi").drop("least"))
        open_pairs, wanted = stage(open_pairs.join(settled, "lang", "left_anti")), 4 * wanted

    if not found:
        none = "lang string, `rank` long, phrase string, a long, l long, r long, n long, score long"
        return docs.sparkSession.createDataFrame([], none)
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    # Before words are spelled, only what is below the last listed count is known to be too low.
    place = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a")))
    best = stage(best.withColumn("place", place).where(F.col("place") <= listed).drop("place"))
    used = best.select("w0").union(best.select("w1")).union(best.where("w2 is not null").select("w2"))
    spelled = stage(_spelled(docs, used))
    for place in _places(3):
        best = best.join(spelled.select(F.col("w0").alias(place), F.col("word").alias(f"{place}_word")), place, "left")
    phrases = best.withColumn("phrase", F.concat_ws(" ", *(f"{place}_word" for place in _places(3))))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = phrases.withColumn("rank", rank).where(F.col("rank") <= listed).join(totals, "lang")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of all documents, by language."""
    return find_phrases(read_table(spark, tables_dir, "documents").select("text", "lang"))
