import random
from itertools import combinations

import numpy as np
import pytest

from contrail.llm import near_duplicates
from contrail.llm.near_duplicates import join_near_duplicates, link_sets, prefix_length
from contrail.llm.staging import Staging, linked_groups


def grams(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_force(rows):
    """Class, representative and links of each id, from all pairs."""
    sets = {i: grams(t) for i, t in rows}
    text_id = {i: min(j for j in sets if sets[j] == sets[i]) for i in sets}
    links = {i: set() for i in sets}
    for i, j in combinations(sorted(set(text_id.values())), 2):
        both = len(sets[i] & sets[j])
        if both and both >= 0.8 * len(sets[i] | sets[j]):
            links[i].add(j)
            links[j].add(i)
    found = {}
    for i in sets:
        seen, waiting = {text_id[i]}, [text_id[i]]
        while waiting:
            new = links[waiting.pop()] - seen
            seen |= new
            waiting += new
        found[i] = (min(seen), text_id[i], len(links[text_id[i]]))
    return found


def edited(text, rng, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(1000)}"
    return " ".join(words)


@pytest.fixture
def corpus(prose):
    rng = random.Random(2)
    base, other = prose(200), prose(60)
    texts = [prose(80) for _ in range(40)] + [edited(base, rng, i % 7) for i in range(60)]
    texts += [edited(other, rng, 1) for _ in range(12)] + [base] * 5 + [None, "", "one two", "one two", "one  two three", prose(4000)]
    chain = prose(100)
    for _ in range(12):
        texts.append(chain)
        chain = edited(chain, rng, 1)
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [4096, 9])
def test_matches_all_pairs(documents, corpus, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", block)
    found = {r.doc_id: (r.class_id, r.text_id, r.n_links) for r in join_near_duplicates(documents(corpus)).collect()}
    assert found == brute_force(corpus)


def test_repeated_rows_and_no_rows(documents, prose):
    text = prose(50)
    rows = join_near_duplicates(documents([(1, text), (1, text), (2, text + " end"), (3, None)])).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in rows) == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 3, 0)]
    assert join_near_duplicates(documents([])).count() == 0


def test_link_sets_on_random_sets():
    rng = np.random.default_rng(4)
    core = rng.integers(0, 1 << 40, 30)
    sets = [np.unique(np.concatenate((rng.choice(core, 27, replace=False), rng.integers(0, 50, k % 5)))) for k in range(60)]
    first = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
    side = np.arange(60) % 2
    for sides in (None, side):
        links, parent = link_sets(np.concatenate(sets).astype(np.uint64), first, 0.8, sides)
        for i in range(60):
            linked = [
                j for j in range(60)
                if j != i and (sides is None or side[i] != side[j])
                and len(np.intersect1d(sets[i], sets[j])) >= 0.8 * len(np.union1d(sets[i], sets[j]))
            ]
            assert links[i] == len(linked) and (parent[i] == i or parent[i] in linked)


def test_prefixes_shorten_until_the_recall_is_met():
    assert prefix_length(1, 8, 0.8, 0.8) == 1 and prefix_length(1000, 8, 0.8, 0.99) == 8
    assert prefix_length(40, 10, 0.8, 0.9999) == 7
    with pytest.raises(ValueError):
        prefix_length(2, 8, 0.8, 0.9999)


def test_linked_groups(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(3, 3), (200, 199)]
    found = linked_groups(spark.createDataFrame(links, "a long, b long"), Staging(spark, "test")).collect()
    expected = {i: 100 for i in range(100, 161)} | {i: 7 for i in (7, *range(20, 60))} | {199: 199, 200: 199}
    assert {r.node: r.group for r in found} == expected and len(found) == len(expected)
