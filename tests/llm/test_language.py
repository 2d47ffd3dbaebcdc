import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from contrail.llm.arrow_text import text_blocks
from contrail.llm.language import ORDER, identify_language, train_language_model

SYLLABLES = {"x1": ["an", "the", "ing", "er"], "x2": ["le", "é", "eau", "an"], "x3": ["zü", "sch", "er", "und"]}


def text_in(lang, words, rng):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture
def labelled(spark):
    rng = random.Random(5)
    rows = [(i, text_in(lang, 60, rng), lang) for i, lang in enumerate(list(SYLLABLES) * 20)]
    rows += [(900, None, "x1"), (901, "", "x2"), (902, "no label", None)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, lang string")


def code_length(text, training):
    """Bits of one text, straight from the definition."""
    counts = defaultdict(Counter)
    for other in training:
        data = b"\n" * ORDER + other.encode()
        for i in range(ORDER, len(data)):
            for order in range(ORDER + 1):
                counts[data[i - order : i]][data[i]] += 1
    bits, data = 0.0, b"\n" * ORDER + text.encode()
    for i in range(ORDER, len(data)):
        for order in range(ORDER, -1, -1):
            seen = counts.get(data[i - order : i])
            if seen:
                whole = sum(seen.values()) + len(seen)
                if data[i] in seen:
                    bits -= math.log2(seen[data[i]] / whole)
                    break
                bits -= math.log2(len(seen) / whole)
        else:
            bits += 8
    return bits


def test_code_lengths_follow_the_definition(labelled):
    rows, docs = labelled
    model = train_language_model(docs)
    assert model.languages == ["x1", "x2", "x3"]
    texts = ["the eau", "", None, "Zürich 7 €", "an" * 40, "\n\n"]
    for block in text_blocks(pa.array(texts, pa.string()), 8):
        bits = model.code_lengths(block.data, block.offsets)
        for i in range(block.rows):
            text = texts[block.first_row + i] or ""
            expected = [code_length(text, [t for _, t, lang in rows if lang == name and t]) for name in model.languages]
            assert np.allclose(bits[i], expected, rtol=1e-4)


def test_held_out_accuracy_and_odd_texts(spark, labelled):
    rng = random.Random(6)
    model = train_language_model(labelled[1])
    rows = [(i, text_in(lang, 12, rng), lang) for i, lang in enumerate(list(SYLLABLES) * 30)]
    rows += [(900, None, "und"), (901, "", "und"), (902, "12 .. 3", "und"), (903, "the the", "x1"), (903, "the the", "x1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = identify_language(docs, model).collect()
    expected = {i: lang for i, _, lang in rows}
    assert len(found) == len(rows)
    assert sum(r.lang_pred == expected[r.doc_id] for r in found) >= 0.97 * len(rows)
    assert all(r.lang_pred == "und" and r.score == 0 for r in found if 900 <= r.doc_id <= 902)
    assert all(0 <= r.score <= 1 for r in found)


def test_nothing_to_learn_from(documents):
    model = train_language_model(documents([(1, "abc")]))
    assert [r.lang_pred for r in identify_language(documents([(1, "abc")]), model).collect()] == ["und"]
    assert identify_language(documents([]), model).count() == 0


def test_sample_is_bounded(labelled):
    small = train_language_model(labelled[1], training_bytes=2000)
    full = train_language_model(labelled[1])
    assert 0 < len(small.levels[-1].grams) < len(full.levels[-1].grams)
