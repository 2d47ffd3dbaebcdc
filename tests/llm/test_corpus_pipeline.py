"""The address in the documents below is made up for the test."""

import numpy as np
import pytest

import corpus_pipeline
from contrail.llm.packing import SEPARATOR_ID


@pytest.fixture
def folder(spark, documents, prose, tmp_path):
    item, text = prose(40), prose(120)
    rows = [(i, prose(60)) for i in range(30)]
    rows += [(40, text), (41, text + " more"), (42, text), (43, item), (44, prose(900) + " " + item[:60]), (45, None)]
    rows += [(46, "12 .. 34"), (47, prose(30) + " jane@mail.example.com " + prose(30)), (48, rows[0][1]), (49, rows[1][1]), (49, rows[1][1])]
    docs = documents(rows).selectExpr("doc_id", "text", "'xx' as lang", "source", "n_chars", "1.5 as score", "'z' as items")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, gone = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id: r for r in docs.collect()}
        docs = stage(spark, docs, folder)
        after = {r.doc_id: r for r in docs.collect()}
        assert docs.columns == columns and set(after) <= set(before)
        gone.append(set(before) - set(after))
    assert gone == [{45, 46}, {41, 42, 48, 49}, {43}, set()]
    assert "[email]" in after[47].text and "@" not in after[47].text and after[47].n_chars == len(after[47].text)
    assert all(after[i] == before[i] for i in after if i != 47) and docs.count() == len(after)


def test_run_packs_all_kept_documents(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} == {*range(30), 40, 44, 47}
    assert sum(np.frombuffer(r.ids, "<u4")[-1] == SEPARATOR_ID for r in rows) == 33


def test_nothing_to_do(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
