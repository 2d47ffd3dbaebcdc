"""All addresses and numbers below are made up for the tests."""

import hashlib
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from contrail.llm.personal_data import KINDS, find_personal_data, find_spans, passes_luhn, personal_data_spans, plain_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def straightforward(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": True,
                "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and passes_luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if valid:
                spans.append((kind, *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


@settings(max_examples=600, deadline=None)
@given(st.text(alphabet="a1.@+- 0425é()%", max_size=60))
def test_plain_spans_equal_the_patterns(text):
    assert plain_spans(text) == straightforward(text)


def test_plain_examples():
    text = "4111 1111 1111 1111, a.b@x.example.com; 10.0.0.255 300.1.1.1 +1 (212) 555-0100; 00000000000000"
    assert plain_spans(text) == straightforward(text)
    assert [s[0] for s in plain_spans(text)] == ["card", "email", "ip", "phone", "card"]


def found(text):
    plain, every = find_spans(text)
    assert set(plain) <= set(every)
    return [(kind, text[a:b]) for kind, a, b in every]


def test_disguised_identifiers_map_back_to_the_source():
    for kind, hidden in [
        ("email", "jane.roe [at] mail [dot] example [dot] com"),
        ("email", "jane.roe(at)example(dot)com"),
        ("email", "jane dot roe at example dot com"),
        ("email", "jаne.rоe@exаmple.cоm"),
        ("email", "jane.roe@example.com"),
        ("email", "ja\u200bne@exam\u00adple.com"),
        ("ip", "one nine two dot one six eight dot zero dot one"),
        ("ip", "eight dot eight dot eight dot eight"),
        ("ip", "192 dot 168 dot 1 dot 1"),
        ("ip", "192.168 dot one dot 1"),
        ("email", "jan at example dot nl"),
        ("email", "jan at example dot com dot br"),
        ("email", "raj at example dot in"),
        ("email", "ugo at example dot it"),
        ("card", "4111\u20131111\u20131111\u20131111"),
        ("card", "four one one one one one one one one one one one one one one one"),
        ("card", "\u0664\u0661" + "\u0661" * 14),
        ("phone", "plus one two one two five five five zero one zero zero"),
        ("phone", "+1 212 555 01O0"),
    ]:
        assert (kind, hidden) in found(f"É Write to {hidden}, or é not"), hidden


def test_plain_prose_has_no_finds():
    for text in [
        "Look at the dot on the map. We met at nine; six or seven came.",
        "See it at example.com or at home (at last) and on page 12.",
        "One two three, one two three, waltz. Point de vue 2019–2020.",
        "Sept huit neuf. Das war null Punkt eins.",
        "We knew at that point it was over. Look at the dot in the middle, at the dot so small.",
        "Held at gun point it was scary. Robbed at knife point us two ran. Look at figure dot it shows",
        "He scored 3 point 5, then 4 dot 6 dot 1.",
    ]:
        assert found(text) == []


def test_long_runs_take_linear_time():
    start = time.process_time()
    for text in ["a" * 300_000, "1" * 300_000, "1." * 150_000, "+1" * 150_000, "a@" * 150_000, " at a" * 60_000,
                 "one " * 80_000, "+1" + " " * 300_000, "(" * 300_000, "a dot " * 50_000, "<  " * 100_000,
                 "1 dot " * 50_000, "one dot one " * 30_000, "1 dot 1" + " " * 300_000]:
        find_spans(text)
    assert time.process_time() - start < 60


def test_masks_whole_table(documents):
    rows = [(1, "to a@b.example now"), (2, None), (3, ""), (4, "x"), (4, "x"), (5, "é +1 212 555 0100")]
    result = sorted(find_personal_data(documents(rows)).collect(), key=lambda r: r.doc_id)
    assert [r.masked_text for r in result] == ["to [email] now", None, "", "x", "x", "é [phone]"]
    assert [tuple(s) for s in result[-1].spans] == [("phone", 2, 17)]
    assert find_personal_data(documents([])).count() == 0


def test_document_digest(spark, documents, tmp_path):
    rows = [(1, "a@b.example 10.0.0.1 a@c.example"), (2, None), (3, "jane (at) example (dot) com +1 212 555 0100")]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    for row in personal_data_spans(spark, str(tmp_path)).collect():
        text = dict(rows)[row.doc_id] or ""
        plain = straightforward(text)
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in plain)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(k == kind for k, _, _ in plain) for kind in KINDS]
        assert row.spans == ",".join(f"{k}:{a}:{b}" for k, a, b in find_spans(text)[1])
