import numpy as np
import pyarrow as pa

from contrail.llm.arrow_text import text_blocks
from contrail.llm.quality import STATISTICS, score_quality, text_statistics, train_forest, train_quality_model


def statistics(texts, size=1 << 18):
    return np.concatenate([text_statistics(block) for block in text_blocks(pa.array(texts, pa.string()), size)])


def test_statistics():
    texts = ["a a b.\na a b.\nC!! | 12", None, "", " \n ", "x", "é é é é"]
    found = statistics(texts)
    assert np.allclose(found, statistics(texts, 3)) and np.isfinite(found).all()
    row = dict(zip(STATISTICS, found[0], strict=True))
    assert np.isclose(row["repeated_lines"], 1 / 3) and np.isclose(row["repeated_next"], 2 / 9)
    assert np.isclose(row["distinct_words"], 5 / 9) and np.isclose(row["most_frequent_word"], 4 / 9)
    assert np.isclose(row["bare_symbols"], 1 / 9) and np.isclose(row["digit_share"], 2 / len(texts[0]))
    assert not found[1:3].any()


def test_forest_learns_an_interaction():
    rng = np.random.default_rng(1)
    rows = rng.random((4000, 5))
    labels = ((rows[:, 1] > 0.5) != (rows[:, 3] > 0.3)).astype(float)
    forest = train_forest(rows[:3000], labels[:3000])
    assert ((forest.scores(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.97
    plain = [
        forest.start + sum(leaf[walk(row, f, t) - len(f)] for f, t, leaf in zip(*forest[1:], strict=True))
        for row in rows[:20]
    ]
    assert np.allclose(forest.margins(rows[:20]), plain)


def walk(row, feature, threshold):
    node = 0
    while node < len(feature):
        node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
    return node


def test_held_out_documents(spark, documents, prose):
    def junk(i):
        text = prose(40)
        return [text.upper().replace(" ", "!! "), (text.split()[0] + " ") * 50, text.replace(" ", " | ")][i % 3]

    rows = [(i, junk(i) if i % 4 == 0 else prose(30 + i % 50)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(300)] + [(5, 1), (7, None)], "doc_id long, quality int")
    docs = documents([*rows, (999, None), (1000, ""), (1000, "")])
    model = train_quality_model(docs, labels)
    scores = [(r.doc_id, r.score) for r in score_quality(docs, model).collect()]
    assert len(scores) == 403 and all(0 <= s <= 1 for _, s in scores)
    assert sum((s >= 0.3) == (i % 4 != 0) for i, s in scores if 300 <= i < 400) >= 97


def test_one_class_or_nothing(spark, documents):
    docs = documents([(1, "a b"), (2, "c")])
    for rows in ([], [(1, 1), (2, 1)]):
        model = train_quality_model(docs, spark.createDataFrame(rows, "doc_id long, quality int"))
        assert len({r.score for r in score_quality(docs, model).collect()}) == 1
    assert score_quality(documents([]), model).count() == 0
