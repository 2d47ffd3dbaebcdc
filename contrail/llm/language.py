"""Identify the language of documents by how well per-language context models compress them."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.arrow_text import byte_set, text_blocks, with_columns_of
from contrail.llm.splits import is_held_out, sample_rows
from contrail.sources.tables import read_table

#: Bytes of context before each coded byte.
ORDER = 4
#: Bytes of labelled text to learn from, per language (about; whole documents are taken).
TRAINING_BYTES = 2_000_000
#: Languages that a model can tell apart; a label beyond them is an error.
MAX_LANGUAGES = 1000
UNDETERMINED = "und"

_LETTERS = byte_set((0x41, 0x5A), (0x61, 0x7A))


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts packed with its ORDER predecessors (line feeds before the first), and row starts."""
    rows = np.repeat(np.arange(1, len(offsets)), np.diff(offsets))
    padded = np.full(len(data) + ORDER * (len(offsets) - 1), 0x0A, np.int64)
    places = np.arange(len(data)) + ORDER * rows
    padded[places] = data
    keys = padded[places]
    for back in range(1, ORDER + 1):
        keys |= padded[places - back] << (8 * back)
    return keys, offsets


class _Level(NamedTuple):
    """Code lengths in bits for one context length: of each known gram, and of escaping from each context."""

    grams: np.ndarray
    bits: np.ndarray  # one column per language
    contexts: np.ndarray
    escapes: np.ndarray


class LanguageModel:
    """Prediction by partial matching with frozen counts, for several languages at once.

    A byte seen after its longest context costs -log2(count / (total + distinct)); an
    unseen one pays for the escape, -log2(distinct / (total + distinct)), and is coded
    in the next shorter context, down to eight bits without any.
    """

    def __init__(self, languages: list[str], counts: pd.DataFrame):
        """``counts`` has language (its number), gram (ORDER + 1 packed bytes) and count."""
        self.languages = languages
        width = len(languages)
        self.levels: list[_Level] = []
        language, gram, count = (counts[c].to_numpy() for c in ("language", "gram", "count"))
        below = np.full((1, width), 8.0)
        for order in range(ORDER + 1):
            grams, place = np.unique(gram & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
            seen = np.zeros((len(grams), width))
            np.add.at(seen, (place, language), count)
            contexts, context = np.unique(grams >> 8, return_inverse=True)
            total, distinct = np.zeros((2, len(contexts), width))
            np.add.at(total, context, seen)
            np.add.at(distinct, context, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escapes = np.where(total > 0, -np.log2(distinct / (total + distinct)), 0.0)
                direct = -np.log2(seen / (total + distinct)[context])
            if self.levels:
                below = self.levels[-1].bits[np.searchsorted(self.levels[-1].grams, grams & ((1 << 8 * order) - 1))]
            bits = np.where(seen > 0, direct, escapes[context] + below)
            self.levels.append(_Level(grams, bits.astype(np.float32), contexts, escapes.astype(np.float32)))

    @cached_property
    def _indexes(self) -> list[tuple[pd.Index, pd.Index]]:
        return [(pd.Index(level.grams), pd.Index(level.contexts)) for level in self.levels]

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each text takes in each language: one row per text."""
        keys, offsets = _grams(data, offsets)
        bits = np.zeros((len(keys) + 1, len(self.languages)), np.float32)
        open_ = np.arange(len(keys))
        for order in range(ORDER, -1, -1):
            level, (grams, contexts) = self.levels[order], self._indexes[order]
            at = grams.get_indexer(keys)
            known = at >= 0
            bits[open_[known]] += level.bits[at[known]]
            open_, keys = open_[~known], keys[~known]
            at = contexts.get_indexer(keys >> 8)
            known = at >= 0
            bits[open_[known]] += level.escapes[at[known]]
            keys = keys & ((1 << 8 * order) - 1)
        bits[open_] += 8.0
        sums = np.add.reduceat(bits, np.minimum(offsets[:-1], len(bits) - 1), axis=0, dtype=np.float64)
        return np.where(np.diff(offsets)[:, None] > 0, sums, 0.0)


def train_language_model(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
    training_bytes: int = TRAINING_BYTES,
) -> LanguageModel:
    """Count byte contexts in a sample of labelled documents: about ``training_bytes`` per language.

    Rows without text or label are left out.  The counts gathered are bounded by the
    sample, whatever the size of the corpus.
    """
    labelled = docs.select(
        F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")
    ).where("lang is not null and text is not null")
    sample = sample_rows(labelled.withColumn("size", F.octet_length("text")), ["lang"], "size", training_bytes, "id")

    def count(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            parts = []
            names = batch.column(0).dictionary_encode()
            for block in text_blocks(batch.column(1)):
                grams, _ = _grams(block.data, block.offsets)
                codes = names.indices.to_numpy()[block.first_row : block.first_row + block.rows]
                parts.append(pd.DataFrame({"lang": np.repeat(codes, np.diff(block.offsets)), "gram": grams}))
            if parts:
                counts = pd.concat(parts).value_counts(sort=False).reset_index(name="count")
                lang = names.dictionary.take(pa.array(counts["lang"].to_numpy()))
                columns = [lang, pa.array(counts["gram"].to_numpy()), pa.array(counts["count"].to_numpy())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "gram", "count"])

    counts = (
        sample.select("lang", "text")
        .mapInArrow(count, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{len(languages)} languages are labelled; at most {MAX_LANGUAGES} are supported")
    counts["language"] = np.searchsorted(languages, counts["lang"].to_numpy().astype(str)) if languages else []
    return LanguageModel(languages, counts.astype({"language": np.int64, "gram": np.int64, "count": np.int64}))


PREDICTED = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


def _has_letter(texts: pa.Array, row: int, data: np.ndarray) -> bool:
    return bool(_LETTERS[data].any()) or any(map(str.isalpha, texts[row].as_py() or ""))


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Name the language in which each whole text has the shortest code.

    Replaces the text column by ``lang_pred`` and ``score``, the language's share of
    the probability that all languages give the text, with each byte's weight
    reduced in texts beyond 100 bytes so that the score keeps telling close calls.
    Ties go to the first language by name.  A text that is null or has no letter
    is UNDETERMINED with score 0, as is every text if nothing was learned.  Other
    columns pass through; one named like an added column is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> list[pa.Array]:
        model, names, scores = shared.value, [], []
        for block in text_blocks(texts):
            bits = model.code_lengths(block.data, block.offsets) if model.languages else np.zeros((block.rows, 1))
            best = bits.argmin(axis=1)
            sizes = np.diff(block.offsets)
            gaps = (bits - bits.min(axis=1, keepdims=True)) * (100 / np.maximum(sizes, 100))[:, None]
            share = 1 / np.exp2(-gaps).sum(axis=1)
            for i in range(block.rows):
                own = block.data[block.offsets[i] : block.offsets[i + 1]]
                known = bool(model.languages) and _has_letter(texts, block.first_row + i, own)
                names.append(model.languages[best[i]] if known else UNDETERMINED)
                scores.append(float(share[i]) if known else 0.0)
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return with_columns_of(docs, text_col, PREDICTED, predict)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = is_held_out(3, 1)
    model = train_language_model(docs.where(~held_out))
    predicted = identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return predicted.select("doc_id", "held_out", "lang_pred", "score")
