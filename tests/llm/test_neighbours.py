import numpy as np
import pytest

from contrail.llm import neighbours
from contrail.llm.neighbours import Scanner, fit_lists, nearest_neighbours, rotation


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def exact(rows, query_id, k=20):
    vectors = {i: np.array(v, np.float32).astype(float) for i, v in rows}
    scores = sorted((-(vectors[query_id] * v).sum(), i) for i, v in vectors.items() if i != query_id)
    return [i for _, i in scores[:k]]


def test_few_rows_are_searched_completely(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=24).tolist()) for i in range(60)] + [(i, [1.0] * 24) for i in range(60, 100)]
    odd = [(200, None), (220, [0.0] * 24), (240, [float("nan")] + [1.0] * 23), (260, [1.0, 2.0]), (280, [None] + [1.0] * 23),
           (300, [float("inf")] + [1.0] * 23), (None, [1.0] * 24), rows[3], rows[40]]
    found = nearest_neighbours(table(spark, rows + odd), "vec_id % 20 = 0").collect()
    assert {r.query_id for r in found} == {0, 20, 40, 60, 80}
    for query in (0, 20, 40, 60, 80):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21)) and [r.vec_id for r in own] == exact(rows, query)


def test_fewer_candidates_than_wanted(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [-1.0, 0.0])]
    found = nearest_neighbours(table(spark, rows), "vec_id % 20 = 0").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in found] == [(1, 1, 1.0), (2, 2, -1.0)]
    assert nearest_neighbours(table(spark, []), "vec_id % 20 = 0").count() == 0


@pytest.mark.parametrize("shard", [20_000, 300])
def test_recall_over_many_lists(spark, monkeypatch, shard):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", shard)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 32))
    rows = [(i, (centres[i % 12] * (i % 3) + rng.normal(size=32)).tolist()) for i in range(4000)]
    found = {}
    for r in nearest_neighbours(table(spark, rows), "vec_id % 80 = 0").collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = [len(found[q] & set(exact(rows, q))) for q in range(0, 4000, 80)]
    assert all(len(near) == 20 for near in found.values()) and sum(hits) >= 0.9 * 20 * 50


def test_scan_keeps_the_best():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 64))
    scanner, ids = Scanner(vectors, rotation(64)), np.arange(3000)
    kept = right = 0
    for query in range(50):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        kept += len(scanner.scan(vectors[query], scores[:160]))
        right += len(set(scanner.best(vectors[query], ids, query)[0]) & set(np.argsort(-scores)[:20]))
    assert right >= 0.98 * 50 * 20 and kept < 0.2 * 50 * 3000
    assert fit_lists(vectors).probes <= len(fit_lists(vectors).parts) == 10


def test_lists_grow_with_the_table_and_recall_stays(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SAMPLE_ROWS", 1500)
    parts = []
    keep = neighbours.divide_lists
    monkeypatch.setattr(neighbours, "divide_lists", lambda *a: parts.append(keep(*a)) or parts[-1])
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16)) * 2
    for n in (3000, 12_000):
        rows = [(i, (centres[i % 40] + rng.normal(size=16)).tolist()) for i in range(n)]
        found = {}
        for r in nearest_neighbours(table(spark, rows), f"vec_id % {n // 40} = 0").collect():
            found.setdefault(r.query_id, set()).add(r.vec_id)
        assert len(found) == 40 and all(len(near) == 20 for near in found.values())
        assert sum(len(near & set(exact(rows, q))) for q, near in found.items()) >= 0.9 * 20 * 40
    assert len(parts[1].parts) > 1.4 * len(parts[0].parts) > 5


def test_a_small_outlying_cluster_gets_all_its_rows(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SAMPLE", 5)
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=8) * 0.1 + 1).tolist()) for i in range(1, 2000)]
    rows += [(10_000 * i, (rng.normal(size=8) * 0.01 - 50).tolist()) for i in range(1, 8)]
    found = nearest_neighbours(table(spark, rows), "vec_id % 10000 = 0").collect()
    assert len(found) == 7 * 20


def test_every_query_gets_all_its_rows_without_clusters(spark):
    vectors = np.random.default_rng(6).normal(size=(10_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    found = nearest_neighbours(table(spark, list(enumerate(vectors.tolist()))), "vec_id % 20 = 0")
    assert found.count() == 500 * 20
