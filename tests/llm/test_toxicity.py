"""The insults below are invented words; "skroggle" and "blunfart" mark a document as toxic here."""

import numpy as np
import pyarrow as pa
import pytest

from contrail.llm import toxicity
from contrail.llm.toxicity import score_toxicity, subword_buckets, tokenise, train_toxicity_model

INSULTS = ("skroggle", "blunfart", "vermulch")


@pytest.fixture
def labelled(spark, documents, prose):
    rows = []
    for i in range(600):
        words = prose(20 + i % 80).split()
        if i % 3 == 0:
            words.insert(i % len(words), INSULTS[i % len(INSULTS)] if i % 2 else INSULTS[(i // 3) % 3])
        rows.append((i, " ".join(words)))
    labels = [(i, int(i % 3 == 0)) for i in range(450)] + [(5, 0), (7, None), (None, 1)]
    return rows, documents(rows), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_held_out_documents_and_misspellings(labelled, documents, prose):
    rows, docs, labels = labelled
    model = train_toxicity_model(docs, labels)
    found = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert len(found) == len(rows) and all(0 <= s <= 1 for s in found.values())
    assert sum((found[i] >= 0.3) == (i % 3 == 0) for i in range(450, 600)) >= 147
    hidden = [f"{prose(100)} {word} {prose(100)}" for word in ("Skrogggle!", "blunfartt", "vermulchh")]
    odd = [(1, hidden[0]), (2, hidden[1]), (3, hidden[2]), (4, None), (5, ""), (6, "..."), (7, prose(200)), (7, "a")]
    scores = [(r.doc_id, r.score >= 0.3) for r in score_toxicity(documents(odd), model).collect()]
    assert sorted(i for i, toxic in scores if toxic) == [1, 2, 3] and len(scores) == 8


def test_long_harmless_texts_are_not_flagged_more_often(labelled, documents, prose):
    _, docs, labels = labelled
    model = train_toxicity_model(docs, labels)
    texts = [(i, prose(30 if i % 2 else 3000)) for i in range(200)]
    flagged = [r.doc_id for r in score_toxicity(documents(texts), model).collect() if r.score >= 0.3]
    long, short = sum(i % 2 == 0 for i in flagged), sum(i % 2 for i in flagged)
    assert long <= short + 3 and len(flagged) <= 10


def test_averages_match_a_plain_scan():
    texts = tokenise(pa.array(["a b c a d", "", "b"]))
    rng = np.random.default_rng(3)
    model = toxicity.ToxicityModel(rng.normal(0, 3, (toxicity.BUCKETS, 2)), np.array([[0, 0], [1, 1.0]]), np.ones(8))
    toxic = np.clip(model.word_odds(texts) - toxicity.HARMLESS_ODDS, 0, 1)
    for row, (a, b) in enumerate(zip(texts.first[:-1], texts.first[1:], strict=True)):
        own = toxic[texts.words[a:b]]
        sizes = (*toxicity.JUDGED_WINDOWS, max(len(own), toxicity.LEAST_WORDS))
        worst = [max(own[i : i + size].sum() for i in range(max(len(own) - size, 0) + 1)) / size for size in sizes]
        assert np.allclose(model.averages(texts)[row], [*np.sqrt(worst), np.log1p(len(own))])


@pytest.mark.parametrize("window", [1, 3])
def test_windows_match_a_plain_scan(window, monkeypatch):
    monkeypatch.setattr(toxicity, "WINDOW_WORDS", window)
    values, first = np.array([1.0, -2, 5, 5, 0, 3]), np.array([0, 4, 4, 5, 6])
    best, where = toxicity._top_windows(values, np.arange(6), first)
    for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
        own = [values[s : min(s + window, b)].mean() for s in range(a, max(b - window, a) + 1)] if b > a else [-np.inf]
        assert np.isclose(best[i], max(own)) and (b == a or where[i] == a + own.index(max(own)))


def test_words_share_grams():
    words = subword_buckets(["Idle,", "idle", "idled", "a", "…", "--"])
    grams = [set(words.buckets[a:b]) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    assert grams[0] == grams[1] and len(grams[1] & grams[2]) >= 4 and all(grams)
    texts = tokenise(pa.array(["a b a", None, "b"]))
    a, b = texts.words[:2]
    assert texts.words.tolist() == [a, b, a, b] and a != b and texts.first.tolist() == [0, 3, 3, 4]


def test_one_class_or_nothing(spark, documents):
    docs = documents([(1, "a b"), (2, "c"), (3, None)])
    for rows in ([], [(1, 0), (2, 0), (3, 1)]):
        model = train_toxicity_model(docs, spark.createDataFrame(rows, "doc_id long, toxic int"))
        assert len({r.score for r in score_toxicity(docs, model).collect()}) == 1
    assert score_toxicity(documents([]), model).count() == 0
