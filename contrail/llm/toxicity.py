"""Score the toxicity of documents with averaged subword embeddings and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.arrow_text import mix, plain_words, text_blocks, with_columns_of
from contrail.llm.splits import is_held_out, labelled_sample, sample_rows
from contrail.sources.tables import read_table

#: Labelled documents of each class to learn from, and bytes of their text (about).
TRAINING_DOCS = 5_000
TRAINING_BYTES = 12_000_000
#: Scores from here on count as toxic.
TOXIC_FROM = 0.3

#: Lengths of the character n-grams that make up a word's vector, and how many vectors they share.
GRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 18
DIMENSIONS = 8
#: Words whose n-grams are hashed at once.
PART_WORDS = 1 << 15
#: Bytes of text scored at once (or one longer text).
SCORED_BYTES = 1 << 22
#: Words in the windows that vectors learn from: single words, so that one misspelled insult tells.
WINDOW_WORDS = 1
#: Words averaged to judge a document, besides the whole text.
JUDGED_WINDOWS = (1, 4, 16, 64, 256)
LEAST_WORDS = 16
#: Words up to these log-odds count as harmless, those from 1 above as toxic, others in part.
HARMLESS_ODDS = 0.5
#: Random windows of each harmless document that every round learns from, besides its worst.
HARMLESS_WINDOWS = 12

#: Fixed bias of the softmax: log-odds of words that share nothing with the words learned from.
UNKNOWN_ODDS = -0.7

_EDGES = " \t\r\n.,;:!?\"'()[]{}<>*&%$#~|/\\-_=+"


class Vocabulary(NamedTuple):
    """Distinct words as lists of n-gram buckets: word i has buckets[first[i]:first[i + 1]]."""

    buckets: np.ndarray
    first: np.ndarray

    def means(self, values: np.ndarray) -> np.ndarray:
        """The mean of each word's bucket values."""
        found = [np.zeros(0)]
        for start in range(0, len(self.first) - 1, PART_WORDS):
            first = self.first[start : start + PART_WORDS + 1]
            part = values[self.buckets[first[0] : first[-1]]]
            found.append(np.add.reduceat(part, first[:-1] - first[0]) / np.diff(first))
        return np.concatenate(found)


def subword_buckets(words: list[str]) -> Vocabulary:
    """Hash the character n-grams of words, set between < and >, ignoring case and outer punctuation.

    A word too short for the smallest n-gram counts as one.
    """
    return _vocabulary([words])


def _vocabulary(parts: Iterable[list[str]]) -> Vocabulary:
    found = [(np.zeros(0, np.int32), np.zeros(0, np.int64)), *(_bucket_part(part) for part in parts if part)]
    buckets, sizes = (np.concatenate(x) for x in zip(*found, strict=True))
    return Vocabulary(buckets, np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))))


def _bucket_part(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words in order, and how many each word has."""
    cleaned = [f"<{w.lower().strip(_EDGES)}>" for w in words]
    letters = np.frombuffer("".join(cleaned).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    sizes = np.array([len(w) for w in cleaned], np.int64)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(letters))  # letters from here to the end of the word
    word = np.repeat(np.arange(len(words)), sizes)
    tiny = np.flatnonzero(sizes == 2)
    owners, hashes = [tiny], [np.zeros(len(tiny), np.uint64)]
    running = np.zeros(len(letters), np.uint64)
    for size in range(1, max(GRAM_SIZES) + 1):
        fits = np.flatnonzero(left >= size)
        running[fits] = running[fits] * np.uint64(0x100000001B3) + letters[fits + size - 1] + np.uint64(1)
        if size in GRAM_SIZES:
            owners.append(word[fits])
            hashes.append(running[fits] + np.uint64(size))
    owners, hashes = np.concatenate(owners), np.concatenate(hashes)
    buckets = mix(hashes[np.argsort(owners, kind="stable")]) >> np.uint64(64 - BUCKETS.bit_length() + 1)
    return buckets.astype(np.int32), np.bincount(owners, minlength=len(words))


class TokenisedTexts(NamedTuple):
    """Texts as word numbers: text i has words[first[i]:first[i + 1]]."""

    vocabulary: Vocabulary
    words: np.ndarray
    first: np.ndarray

    def of(self, rows: np.ndarray) -> TokenisedTexts:
        """Only the texts at ``rows``."""
        sizes = np.diff(self.first)[rows]
        first = np.concatenate(([0], np.cumsum(sizes)))
        at = np.arange(first[-1]) + np.repeat(self.first[rows] - first[:-1], sizes)
        return TokenisedTexts(self.vocabulary, self.words[at], first)


def tokenise(texts: pa.Array) -> TokenisedTexts:
    """Number the distinct words of a column of texts."""
    words, counts, spelled = [], [np.zeros(1, np.int64)], []
    known, first_places, base = [], [], 0
    for block in text_blocks(texts):
        found = plain_words(block)
        distinct, sample = np.unique(found.hashes, return_index=True)
        known.append(distinct)
        first_places.append(np.stack([found.starts[sample], found.ends[sample]]) + base)
        words.append(found.hashes)
        counts.append(np.diff(found.first))
        spelled.append(block.data)
        base += len(block.data)
    if not words:
        return TokenisedTexts(subword_buckets([]), np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64))
    distinct, sample = np.unique(np.concatenate(known), return_index=True)
    starts, ends = np.concatenate(first_places, axis=1)[:, sample]
    data = b"".join(spelled)
    numbers = np.concatenate([np.searchsorted(distinct, hashes).astype(np.int32) for hashes in words])
    del words, known, first_places, spelled, distinct, sample
    spell = lambda i: [data[a:b].decode("utf-8", "replace") for a, b in zip(starts[i : i + PART_WORDS], ends[i : i + PART_WORDS], strict=True)]
    vocabulary = _vocabulary(spell(i) for i in range(0, len(starts), PART_WORDS))
    return TokenisedTexts(vocabulary, numbers, np.cumsum(np.concatenate(counts)))


def _top_windows(values: np.ndarray, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best mean value of WINDOW_WORDS consecutive words in each text, and where that window starts.

    A shorter text is one window; an empty one has -inf.
    """
    best, where = np.full(len(first) - 1, -np.inf), np.zeros(len(first) - 1, np.int64)
    for text, (start, end) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
        if end > start:
            own = values[words[start:end]]
            size = min(WINDOW_WORDS, len(own))
            means = own if size == 1 else np.convolve(own, np.full(size, 1 / size), "valid")
            top = int(means.argmax())
            best[text], where[text] = means[top], start + top
    return best, where


class ToxicityModel(NamedTuple):
    """Bucket vectors with a two-class softmax, and the weights that turn a document's averages into a chance."""

    vectors: np.ndarray
    softmax: np.ndarray  # one row per class
    weights: np.ndarray  # of the columns of ``averages``, then a constant

    def word_odds(self, texts: TokenisedTexts) -> np.ndarray:
        return texts.vocabulary.means(self.vectors @ (self.softmax[1] - self.softmax[0]) + UNKNOWN_ODDS)

    def averages(self, texts: TokenisedTexts) -> np.ndarray:
        """For each text, the share of toxic words in its worst window of each length and as a whole, and its length.

        Shares are square roots, which tells few apart from none; the length is logarithmic.  Harmless
        words fill up a text that is shorter than a window, and every text to LEAST_WORDS.
        """
        toxic = np.clip(self.word_odds(texts) - HARMLESS_ODDS, 0, 1)
        shares = np.zeros((len(texts.first) - 1, len(JUDGED_WINDOWS) + 1))
        for text, (start, end) in enumerate(zip(texts.first[:-1].tolist(), texts.first[1:].tolist(), strict=True)):
            if end > start:
                sums = np.concatenate(([0.0], np.cumsum(toxic[texts.words[start:end]])))
                for column, size in enumerate((*JUDGED_WINDOWS, max(end - start, LEAST_WORDS))):
                    own = min(size, end - start)
                    shares[text, column] = (sums[own:] - sums[:-own]).max() / size
        return np.column_stack([np.sqrt(np.maximum(shares, 0)), np.log1p(np.diff(texts.first))])

    def scores(self, texts: TokenisedTexts) -> np.ndarray:
        odds = self.averages(texts) @ self.weights[:-1] + self.weights[-1]
        # A text without words gives no reason, unless nothing was learned.
        return np.where((np.diff(texts.first) > 0) | ~self.weights[:-1].any(), 1 / (1 + np.exp(-np.clip(odds, -500, 500))), 0.0)


def _telling_words(texts: TokenisedTexts, labels: np.ndarray) -> np.ndarray:
    """How far each word's share of toxic documents is above chance, in standard deviations."""
    toxic, seen = np.zeros((2, len(texts.vocabulary.first) - 1))
    for label, first, last in zip(labels, texts.first[:-1], texts.first[1:], strict=True):
        words = np.unique(texts.words[first:last])
        seen[words] += 1
        toxic[words] += label
    share = labels.mean()
    return (toxic - share * seen) / np.sqrt(share * (1 - share) * seen + 1)


def train_embeddings(
    texts: TokenisedTexts, labels: np.ndarray, rounds: int = 3, steps: int = 80, seed: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Fit bucket vectors and softmax together by gradient descent.

    The label of a document is put on one window of it: at first the one whose
    words set toxic documents apart most, later the one that the model finds most toxic.
    Some random windows of other documents join the harmless side in each round.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax = np.stack([-np.ones(DIMENSIONS), np.ones(DIMENSIONS)]) * 0.3
    known = np.flatnonzero(np.diff(texts.first) > 0)
    _, where = _top_windows(_telling_words(texts, labels), texts.words, texts.first)
    vocabulary = texts.vocabulary
    harmless = known[labels[known] == 0]
    speed_v, speed_s = np.zeros_like(vectors), np.zeros_like(softmax)
    for _ in range(rounds):
        row = np.concatenate((known, np.repeat(harmless, HARMLESS_WINDOWS)))
        lengths = np.diff(texts.first)[row[len(known) :]]
        anywhere = texts.first[row[len(known) :]] + (rng.random(len(lengths)) * lengths).astype(np.int64)
        start = np.concatenate((where[known], anywhere))
        target = labels[row]
        weight = np.where(target > 0, 0.5 / target.sum(), 0.5 / (len(target) - target.sum()))
        size = np.minimum(WINDOW_WORDS, texts.first[row + 1] - start)
        window = np.repeat(np.arange(len(row)), size)
        word = texts.words[np.arange(len(window)) + np.repeat(start - np.cumsum(size) + size, size)]
        grams = np.diff(vocabulary.first)[word]
        owner = np.repeat(window, grams)
        shift = np.repeat(vocabulary.first[word] - np.cumsum(grams) + grams, grams)
        bucket = vocabulary.buckets[np.arange(len(owner)) + shift]
        part = (1 / np.repeat(grams, grams)) / size[owner]
        used, local = np.unique(bucket, return_inverse=True)
        for _ in range(steps):
            means = np.stack(
                [np.bincount(owner, vectors[used, d][local] * part, len(row)) for d in range(DIMENSIONS)], axis=1
            )
            odds = means @ (softmax[1] - softmax[0]) + UNKNOWN_ODDS
            error = (1 / (1 + np.exp(-np.clip(odds, -500, 500))) - target) * weight
            pull = softmax[1] - softmax[0]
            by_bucket = np.bincount(local, error[owner] * part, len(used))
            slope_v = by_bucket[:, None] * pull + 1e-6 * vectors[used]
            slope_s = np.outer([-1, 1], error @ means) + 1e-4 * softmax
            speed_v[used] = 0.9 * speed_v[used] - 40.0 * slope_v
            speed_s = 0.9 * speed_s - 0.5 * slope_s
            vectors[used] += speed_v[used]
            softmax = softmax + speed_s
        odds = vocabulary.means(vectors @ (softmax[1] - softmax[0]))
        _, where = _top_windows(odds, texts.words, texts.first)
    return vectors, softmax


def train_model(texts: TokenisedTexts, labels: np.ndarray) -> ToxicityModel:
    """Learn vectors from each half of the documents, and from the other half how far to trust them.

    Vectors fit the words they have seen too well; judged by those alone, unseen words in
    long texts would raise false alarms.  The model has the vectors of both halves side by side, which
    averages them.  If a class is missing, every text has the share of the other.
    """
    known = np.flatnonzero(np.diff(texts.first) > 0)
    if len(np.unique(labels[known])) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        weights = np.append(np.zeros(len(JUDGED_WINDOWS) + 2), np.log(share / (1 - share)))
        return ToxicityModel(np.zeros((BUCKETS, 1)), np.zeros((2, 1)), weights)
    order = known[np.argsort(labels[known], kind="stable")]
    halves = [order[0::2], order[1::2]]
    if any(len(np.unique(labels[half])) < 2 for half in halves):
        halves = [known, known]
    unweighted = np.zeros(len(JUDGED_WINDOWS) + 3)
    models = [ToxicityModel(*train_embeddings(texts.of(half), labels[half]), unweighted) for half in halves]
    averages = [model.averages(texts.of(half)) for model, half in zip(models, reversed(halves), strict=True)]
    weights = _fit_weights(np.concatenate(averages), labels[np.concatenate(halves[::-1])])
    vectors, softmax = (np.concatenate([model[i] for model in models], axis=1) for i in range(2))
    return ToxicityModel(vectors, softmax / 2, weights)


def _fit_weights(averages: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps; weights are held back in proportion to each column's spread."""
    middle, spread = averages.mean(axis=0), averages.std(axis=0) + 1e-9
    columns = np.column_stack([(averages - middle) / spread, np.ones(len(averages))])
    held_back = np.append(np.ones(len(middle)), 1e-3)
    fit = np.zeros(columns.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(columns @ fit, -30, 30)))
        slope = columns.T @ (labels - chance) - held_back * fit
        bend = (columns * (chance * (1 - chance))[:, None]).T @ columns + np.diag(held_back)
        fit = fit + np.clip(np.linalg.solve(bend, slope), -2, 2)
    weights = fit[:-1] / spread
    return np.append(weights, fit[-1] - weights @ middle)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", text_col: str = "text") -> ToxicityModel:
    """Learn from a bounded sample of labelled documents: TRAINING_DOCS and TRAINING_BYTES of each class."""
    sample = labelled_sample(docs.select("doc_id", text_col), labels, label_col, TRAINING_DOCS)
    sized = sample.withColumn("_size", F.octet_length(text_col)).where("_size > 0")
    rows = sample_rows(sized, ["label"], "_size", TRAINING_BYTES).select("label", text_col, "doc_id").toArrow().sort_by("doc_id")
    known = rows.column(0).to_numpy().astype(float)
    texts = tokenise(rows.column(1).combine_chunks())
    del rows  # the texts are no longer needed while the model learns
    return train_model(texts, known)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Replace the text column by ``score``, the chance (0 to 1) that a document is toxic.

    Word vectors are averaged over the worst windows of several lengths and over the whole text.
    A text without words has the lowest score.  Other columns pass through; one named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = T.StructType([T.StructField("score", T.DoubleType())])

    def score(texts: pa.Array) -> list[pa.Array]:
        parts = [texts.slice(part.first_row, part.rows) for part in text_blocks(texts, SCORED_BYTES)]
        return [pa.array(np.concatenate([[], *(shared.value.scores(tokenise(part)) for part in parts)]))]

    return with_columns_of(docs, text_col, added, score)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = is_held_out(4, 2)
    model = train_toxicity_model(docs.where(~held_out), read_table(spark, tables_dir, "labels"))
    scored = score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
