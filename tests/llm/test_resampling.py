import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from contrail.llm import resampling
from contrail.llm.resampling import features, joined_crcs, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(f.encode()) for f in found]


def brute_force(rows, target, buckets, percent, min_words):
    """Every document's (features, weight, score), and the ids drawn in order."""
    seen, wanted = (Counter(c % buckets for t in texts for c in runs(t)[1]) for texts in ([t for _, t in rows], target))
    s, t = sum(seen.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((seen[b] + 1) * (t + buckets)))) for b in range(buckets)]
    found, eligible = [], []
    for doc, text in rows:
        n_words, crcs = runs(text)
        weight, score = sum(gain[c % buckets] for c in crcs), None
        if doc is not None:
            h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
            if n_words >= min_words:
                eligible.append((-score, doc))
        found.append((doc, len(crcs), weight, score))
    return found, [doc for _, doc in sorted(eligible)[: percent * len(eligible) // 100]]


def check(documents, spark, rows, target, **options):
    drawn = resample(documents(rows), spark.createDataFrame([(t,) for t in target], "text string"), **options).collect()
    expected, order = brute_force(rows, target, options.get("buckets", 10_000), options["percent"], options["min_words"])
    key = lambda row: tuple((v is None, v) for v in row)
    assert sorted(((r.doc_id, r.n_features, r.weight, r.score) for r in drawn), key=key) == sorted(expected, key=key)
    ranked = sorted((r["rank"], r.doc_id) for r in drawn if r["rank"] is not None)
    assert ranked == list(enumerate(order, 1))
    return drawn


def test_matches_brute_force_with_odd_rows(documents, spark, prose, monkeypatch):
    monkeypatch.setattr(resampling, "_PART_BYTES", 3000)
    rows = [(i, prose(5 + i)) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "?! ."), (63, "Ünï-CODE Straße ÀÉ x\tY\n9 " * 9), (64, "w" * 70_000 + " b " + prose(30))]
    rows += [(7, rows[7][1]), (None, prose(40)), (-5, rows[30][1])]
    check(documents, spark, rows, [rows[40][1].upper(), None, "", prose(50)], percent=40, min_words=20)
    check(documents, spark, rows, [], percent=100, min_words=0, buckets=97)


def test_empty_table_and_clashing_columns(documents, spark, prose):
    target = spark.createDataFrame([("a b",)], "text string")
    assert resample(documents([]), target).count() == 0
    docs = spark.sql("select 1 doc_id, 'a b c' text, 'mine' score, 'x' `rank`, 2 position, 'kept' note, 3 out")
    row = resample(docs, target, percent=100, min_words=1).first()
    assert (row.note, row["rank"], row.position, row.out, row.n_words) == ("kept", 1, 2, 3, 3) and row.score != "mine"


def test_documents_like_the_target_are_drawn_first(documents, spark, prose):
    wanted = [f"invoice {i} of the harbour office about {i % 7} tons of salted fish and rope" * 3 for i in range(40)]
    rows = [(i, prose(60)) for i in range(200)] + [(1000 + i, text) for i, text in enumerate(wanted[:20])]
    drawn = resample(documents(rows), spark.createDataFrame([(t,) for t in wanted[20:]], "text string"), percent=9)
    assert sum(r.doc_id >= 1000 for r in drawn.where("`rank` is not null").collect()) == 19


def test_crcs_of_joined_strings():
    pairs = [(b"", b"x"), (b"abc", b" def"), (b"q" * 99, "é".encode() * 5000), (b"z", b"")]
    left, right = (np.array([zlib.crc32(p[i]) for p in pairs], np.uint32) for i in range(2))
    assert joined_crcs(left, right, np.array([len(b) for _, b in pairs])).tolist() == [zlib.crc32(a + b) for a, b in pairs]
    assert [len(crcs) for _, crcs in features(pa.array([""]))] == [0, 0, 0]
