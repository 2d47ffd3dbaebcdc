import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from contrail.llm.packing import SEPARATOR_ID, first_fit_decreasing, pack_documents, token_encoder

FOLDER = os.environ["TOKENIZER_DIR"]
VOCABULARY = os.path.join(FOLDER, "byte_bpe_50k.json")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_ids_of_the_file(name, prose):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, name))
    tokenizer.encode_special_tokens = True
    encode = token_encoder(os.path.join(FOLDER, name))
    for text in ["", " ", "a  b\n\n c's ", "é€😀\u0000 x", "12345 <|endoftext|>", "x" * 3000, prose(200), "\t\r\n" * 9]:
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_first_fit_decreasing_matches_a_plain_scan():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 57, 200):
        sizes = rng.integers(1, 101, n)
        bins, offsets = first_fit_decreasing(sizes, 100)
        filled, expected = [], {}
        for item in np.argsort(-sizes, kind="stable"):
            place = next((b for b, used in enumerate(filled) if used + sizes[item] <= 100), len(filled))
            filled += [0] * (place == len(filled))
            expected[item] = (place, filled[place])
            filled[place] += sizes[item]
        assert {i: (bins[i], offsets[i]) for i in range(n)} == expected


def test_round_trip(documents, prose):
    rows = [(i, prose(n)) for i, n in enumerate([1, 5, 40, 3000, 900, 900, 12])]
    rows += [(7, None), (8, ""), (9, "a"), (9, "a"), (10, " x " * 5000)]
    pieces = pack_documents(documents(rows), VOCABULARY).collect()
    sequences, texts = {}, {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert sequences.get(p.sequence_id, 0) == p.offset and len(p.ids) == 4 * p.length
        sequences[p.sequence_id] = p.offset + p.length
        texts.setdefault((p.doc_id, p.start), np.frombuffer(p.ids, "<u4"))
    assert max(sequences.values()) <= 2048
    encode = token_encoder(VOCABULARY)
    for doc, text in rows:
        ids = np.concatenate([texts[key] for key in sorted(texts) if key[0] == doc])
        assert ids.tolist() == [*encode(text or "").tolist(), SEPARATOR_ID]
    assert len([p for p in pieces if p.doc_id == 9]) == 2
    assert len(sequences) <= sum(p.length for p in pieces) // 2048 + 1


def test_no_documents(documents):
    assert pack_documents(documents([]), VOCABULARY).count() == 0
