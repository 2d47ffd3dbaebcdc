import re

from contrail.llm import decontamination
from contrail.llm.decontamination import find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(text, items, window):
    words = WORD.findall(lower(text))
    hit, found = set(), set()
    for item, item_text in items:
        item_words = WORD.findall(lower(item_text))
        size = min(window, len(item_words))
        for start in range(len(item_words) - size + 1 if size else 0):
            phrase = item_words[start : start + size]
            for at in range(len(words) - size + 1):
                if words[at : at + size] == phrase:
                    hit.update(range(at, at + size))
                    if item is not None:
                        found.add(item)
    return len(words), len(hit), sorted(found)


def check(documents, spark, rows, items, window=5):
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = find_benchmark_passages(documents(rows), benchmark, window=window).collect()
    texts = {}
    for doc, text in rows:
        texts.setdefault(doc, []).append(text)
    assert len(found) == len(rows)
    for row in found:
        expected = [brute_force(text, items, window) for text in texts[row.doc_id]]
        assert (row.n_words, row.n_hit, row["items"]) in expected
        text = next(t for t in texts[row.doc_id] if brute_force(t, items, window)[1] == row.n_hit) or ""
        assert sum(len(WORD.findall(lower(text[s.start : s.end]))) for s in row.spans) == row.n_hit
    return {row.doc_id: row for row in found}


def test_matches_brute_force_with_odd_rows(documents, spark, prose):
    first, second = prose(30), prose(12)
    items = [("b", first), ("a", second), ("a", second), ("short", "Tres palabras é"), (None, prose(9)),
             ("empty", ""), ("null", None), ("twin", first[: len(first) // 2])]
    rows = [
        (1, prose(20) + " " + first + " " + prose(10)),
        (2, second.upper() + "! " + prose(40)),
        (3, "x tres, PALABRAS é. tres palabras"),
        (4, None), (5, ""), (6, "?!"), (7, prose(300)), (7, prose(300)),
        (8, (second + " ") * 4), (9, items[4][1]),
        (10, " ".join(second.split()[:4]) + " . " + prose(3)),
    ]
    found = check(documents, spark, rows, items)
    assert found[1].n_hit >= 30 and found[9].n_hit == 9 and found[9]["items"] == []


def test_small_shards_and_benchmark_parts_change_nothing(documents, spark, prose, monkeypatch):
    items = [(str(i), prose(15)) for i in range(6)]
    rows = [(i, prose(10) + " " + items[i % 6][1] + " " + prose(5)) for i in range(20)]
    monkeypatch.setattr(decontamination, "MAX_BENCHMARK_BYTES", 150)
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 40)
    check(documents, spark, rows, items)


def test_empty_tables_and_passed_columns(documents, spark, prose):
    none = spark.createDataFrame([], "item_id string, text string")
    row = find_benchmark_passages(documents([(1, prose(5))]), none).first()
    assert (row.n_words, row.n_hit, row["items"], row.spans) == (5, 0, [], [])
    assert find_benchmark_passages(documents([]), none).count() == 0
    extra = spark.sql("select 1 doc_id, 'a b' text, 'mine' n_words, 'kept' note")
    row = find_benchmark_passages(extra, none).first()
    assert row.n_words == 2 and row.note == "kept"
