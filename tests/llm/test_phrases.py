import random
import re
from collections import Counter, defaultdict

import pytest

from contrail.llm import phrases
from contrail.llm.phrases import find_phrases


def brute_force(rows, listed, min_count):
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = defaultdict(int)
        for p, a in candidates.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    covered[part] = max(covered[part], a)
        kept = []
        for p, a in candidates.items():
            if 100 * covered[p] >= 50 * a and covered[p]:
                continue
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:listed], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


def check(spark, rows, listed, min_count):
    docs = spark.createDataFrame([(t, g, "x", 1) for t, g in rows], "text string, lang string, phrase string, n int").repartition(3)
    found = sorted(map(tuple, find_phrases(docs, listed=listed, min_count=min_count).collect()))
    assert found == brute_force(rows, listed, min_count)
    return found


@pytest.fixture
def speech():
    """Invented texts of few words, some of which stick together."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(25)] + ["New York", "as soon as", "É é", "ein"]

    def make(n):
        return "".join(rng.choice(words) + rng.choice([" "] * 12 + [", ", "\t", ".\n", "\x0b"]) for _ in range(n))

    return make


def test_matches_brute_force_with_odd_rows(spark, speech, monkeypatch):
    monkeypatch.setattr(phrases, "_HELD", 500)
    rows = [(speech(120), lang) for lang in ("en", "en", "fr", None, "de") for _ in range(8)]
    rows += [(None, "en"), ("", "xx"), (" ,.! ", None), ("solo", "one"), ("b b b b b b b", "bb"), rows[0], rows[0]]
    found = check(spark, rows, 12, 4)
    assert {"en", "fr", "de", "und", "bb"} == {f[0] for f in found} and any(f[2] == "as soon as" for f in found)


def test_the_threshold_falls_until_enough_is_found(spark, speech):
    # Nearly every pair at the top is part of a longer phrase, so the first threshold leaves too few.
    rows = [(f"a{i} b{i} c{i} d{i} e{i} f{i}. " * 5 + speech(60), "en") for i in range(12)]
    check(spark, rows, 30, 5)
    check(spark, rows, 5000, 2)


def test_empty_table(spark):
    assert find_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
