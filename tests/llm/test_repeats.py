import random
import re

import numpy as np
import pytest

from contrail.llm import repeated_bytes, repeated_words
from contrail.llm.repeated_bytes import remove_repeated_bytes
from contrail.llm.repeated_words import SuffixAutomaton, remove_repeated_words
from contrail.llm.suffixes import common_prefixes, suffix_array


def brute_force(rows, split, window, within_document):
    """Kept units and removed runs per id, from a dictionary of all windows."""
    seen, out = {}, {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        units = split(text or "")
        removed = [False] * len(units)
        for at in range(len(units) - window + 1):
            first = seen.setdefault(tuple(units[at : at + window]), (doc, at))
            if first[0] < doc or (within_document and first < (doc, at)):
                removed[at : at + window] = [True] * window
        kept = [u for u, gone in zip(units, removed, strict=True) if not gone]
        runs = re.findall("x+", "".join("x" if gone else "." for gone in removed))
        out[doc] = (len(units), sum(removed), len(runs), kept)
    return out


@pytest.fixture
def corpus(prose):
    rng = random.Random(8)
    passages = [prose(rng.randint(20, 60)) for _ in range(5)]
    rows = []
    for i in range(70):
        parts = [prose(rng.randint(0, 40)) for _ in range(3)]
        parts.insert(1, rng.choice(passages))
        parts.insert(3, passages[0][rng.randint(0, 60) :])
        rows.append((i * 3 % 70, "  ".join(parts) + rng.choice(["", "\n", " é"])))
    rows += [(100, rows[3][1]), (101, rows[3][1]), (102, None), (103, ""), (104, prose(5)), (105, "ab " * 300)]
    rows += [(106, "ab " * 300), (107, prose(14) * 2), (108, "x" * 500), (109, prose(3000)), (110, "\u0000" * 250)]
    return rows


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


@pytest.mark.parametrize("small_shards", [False, True])
def test_words_match_a_dictionary_of_windows(documents, corpus, monkeypatch, small_shards):
    if small_shards:
        monkeypatch.setattr(repeated_words, "SHARD_WORDS", 10)
        monkeypatch.setattr(repeated_words, "SHARD_BYTES", 100)
    expected = brute_force(corpus, words, 13, False)
    found = remove_repeated_words(documents(corpus).select("doc_id", "text")).collect()
    assert {r.doc_id: (r.n_units, r.n_removed, len(r.spans), r.kept.decode()) for r in found} == {
        doc: (*counts, " ".join(kept)) for doc, (*counts, kept) in expected.items()
    }


@pytest.mark.parametrize("small_shards", [False, True])
def test_bytes_match_a_dictionary_of_windows(documents, corpus, monkeypatch, small_shards):
    if small_shards:
        monkeypatch.setattr(repeated_bytes, "SHARD_BYTES", 1)
    expected = brute_force(corpus, str.encode, 100, True)
    found = remove_repeated_bytes(documents(corpus).select("doc_id", "text")).collect()
    assert {r.doc_id: (r.n_units, r.n_removed, len(r.spans), r.kept) for r in found} == {
        doc: (*counts, bytes(kept)) for doc, (*counts, kept) in expected.items()
    }


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_no_rows_and_rows_without_id(spark, documents, prose, remove):
    assert remove(documents([]).select("doc_id", "text")).count() == 0
    text = prose(60)
    rows = remove(documents([(None, text), (None, text), (1, text)]).select("doc_id", "text")).collect()
    assert [(r.n_removed, r.kept.decode()) for r in rows] == [(0, text)] * 3


def test_automaton_statistics():
    rng = random.Random(1)
    for _ in range(30):
        known = ["".join(rng.choices("ab", k=rng.randint(0, 12))) for _ in range(4)]
        automaton = SuffixAutomaton()
        for text in known:
            automaton.add(text)
        query = "".join(rng.choices("abc", k=25))
        assert automaton.matching_statistics(query) == [
            max(n for n in range(end + 2) if any(query[end + 1 - n : end + 1] in k for k in known) or n == 0)
            for end in range(len(query))
        ]


def test_common_prefixes():
    rng = np.random.default_rng(2)
    for n in (1, 2, 700):
        text = rng.integers(0, 2, n)
        order, _ = suffix_array(text)
        found = common_prefixes(text, order, 9)
        for i in range(1, n):
            a, b = text[order[i - 1] :], text[order[i] :]
            same = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
            assert found[i] == min(same, 9)
        assert found[0] == 0


def test_common_prefixes_of_some_suffixes():
    text = np.frombuffer(b"abcabcabd", np.uint8)
    assert common_prefixes(text, np.array([0, 3, 6, 1]), 4).tolist() == [0, 4, 2, 0]
    assert common_prefixes(text, np.array([3, 0]), 9).tolist() == [0, 5]


def test_suffixes_alike_over_the_compared_length_stay_a_group():
    rng = np.random.default_rng(4)
    text = rng.integers(0, 2, 500)
    for most in (1, 5, 8, 11):
        order, ranks = suffix_array(text, most=most)
        heads = [tuple(text[i : i + most]) for i in range(len(text))]
        assert [heads[i] for i in order] == sorted(heads)
        assert ranks.tolist() == [sorted(heads).index(head) for head in heads]


def test_suffix_array_finder_on_zero_bytes():
    stretches = [b"a" * 100, b"\0" * 250]
    owners, windows = repeated_bytes.SuffixArrayFinder()(np.zeros(2, np.int64), stretches)
    assert (owners.tolist(), windows.tolist()) == ([0, 1], [0, 0])


def test_suffix_array_finder_on_near_copies():
    rng = random.Random(3)
    base = bytes(rng.choices(b"abcdefgh", k=400))
    stretches, seen, expected = [], set(), set()
    for number in range(1500):
        start = rng.randrange(300)
        stretch = bytearray(base[start : start + rng.randint(100, 169)])
        if rng.random() < 0.5:
            stretch[rng.randrange(len(stretch))] = 65 + number % 26
        stretches.append(bytes(stretch))
        for at in range(len(stretch) - 99):
            window = stretches[-1][at : at + 100]
            if window not in seen:
                seen.add(window)
                expected.add((number, at))
    for size in (1500, 400):
        finder, found = repeated_bytes.SuffixArrayFinder(), set()
        for start in range(0, 1500, size):
            part = stretches[start : start + size]
            owners, windows = finder(np.zeros(len(part), np.int64), part)
            found |= set(zip((owners + start).tolist(), windows.tolist(), strict=True))
        assert found == expected
