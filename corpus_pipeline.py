"""Turn the landed documents into packed training sequences.

Stages run in order, each on all that the one before kept: language
identification, near-duplicates, benchmark decontamination, personal data and packing.
``run`` writes every stage's result to the shared checkpoint folder and reads it back, so a
lost executor repeats work of one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.decontamination import find_benchmark_passages, is_contaminated
from contrail.llm.language import UNDETERMINED, identify_language, train_language_model
from contrail.llm.near_duplicates import join_near_duplicates
from contrail.llm.packing import VOCABULARY_FILE, pack_documents
from contrail.llm.personal_data import find_personal_data
from contrail.llm.staging import Staging
from contrail.sources.tables import read_table


def _with_original(docs: DataFrame) -> DataFrame:
    """The text beside the whole row, which then passes through an operator whatever its columns are called."""
    return docs.select("text", F.struct(*(f"`{c}`" for c in docs.columns)).alias("document"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts and texts without letters.

    If no document has a language label, nothing can be recognised and all stay.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    found = identify_language(_with_original(docs), model)
    return found.where(F.col("lang_pred") != UNDETERMINED).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near-duplicates.

    Of several rows with one id one stays.  Rows without an id can't be told apart and all stay.
    """
    classes = join_near_duplicates(docs)
    kept = classes.where("doc_id = class_id").select("doc_id").distinct()
    first = docs.join(kept.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return first.select(*(f"`{c}`" for c in docs.columns)).union(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a notable part; others stay as they are."""
    found = find_benchmark_passages(_with_original(docs), read_table(spark, sf_dir, "benchmark"))
    return found.where(~is_contaminated()).select("document.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind in brackets, and bring ``n_chars`` up to date."""
    found = find_personal_data(_with_original(docs))
    changed = {"text": F.col("masked_text"), "n_chars": F.length("masked_text").cast("long")}
    return found.select(*(changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack what is left: one row per piece, with its token ids and place in a sequence.

    The vocabulary is read from the folder in the environment variable TOKENIZER_DIR.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    stage = Staging(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for _, function in STAGES:
        docs = stage(function(spark, docs, sf_dir))
    return docs
