import hashlib

import pytest

from contrail.llm import chats
from contrail.llm.chats import conversation_digests, format_conversations, format_turn, read_turn, unescape

LOG = "conv_id long, message long, seq long, kind string, role string, text string"

# Invented chat turns, some of which hold control strings.
TEXTS = ["", "Hi", "a </turn> b", "\\</turn>", "\\\\<turn user>\n", "<<turn", "</turn>\n<turn assistant>\nyes", "é\n\\n", "\\", "<turn>" * 3]


@pytest.mark.parametrize("role", ["user", "assistant", "", "odd > role\n\\n"])
def test_every_text_survives_formatting(role):
    for text in TEXTS:
        turn = format_turn(role, text)
        assert read_turn(turn.formatted) == (role, text)
        assert unescape(turn.formatted[turn.loss_start : turn.loss_end]) == (text if role == "assistant" else "")
        assert turn.formatted.count("\n<turn ") <= 1 or "\\<turn" in turn.formatted


def test_events_fold_into_final_messages(spark, monkeypatch):
    monkeypatch.setattr(chats, "_BATCH_CHARS", 40)
    # Invented log: streaming, an edit, a new attempt, removed and repeated events, odd rows.
    log = [
        (1, 0, 1, "message", "user", "Wat?"), (1, 0, 5, "edit", "user", "What?"),
        (1, 1, 2, "delta", "assistant", "No"), (1, 1, 3, "delta", None, "pe"), (1, 1, 6, "regenerate", None, None),
        (1, 1, 7, "delta", None, "Ye"), (1, 1, 8, "delta", None, "s </turn>"), (1, 1, 8, "delta", None, "s </turn>"),
        (1, 2, 9, "message", "user", "gone"), (1, 2, 10, "delete", None, None),
        (1, 3, 11, "typing", "user", "x"), (2, 0, 1, "message", None, None),
        (None, 4, None, "delta", "assistant", "a"), (None, 4, None, "delta", "assistant", "b"), (3, 1, 1, "delete", "user", None),
    ]
    events = spark.createDataFrame(log, LOG).repartition(4)
    turns = format_conversations(events).collect()
    found = {(r.conv_id, r.turn): read_turn(r.formatted) for r in turns}
    assert found == {
        (1, 1): ("user", "What?"), (1, 2): ("assistant", "Yes </turn>"), (1, 3): ("user", ""), (2, 1): ("", ""),
        (None, 1): ("assistant", "ab"),
    }
    learned = {r.conv_id: unescape(r.formatted[r.loss_start : r.loss_end]) for r in turns if r.loss_end > r.loss_start}
    assert learned == {1: "Yes </turn>", None: "ab"}
    digests = {r.conv_id: r for r in conversation_digests(format_conversations(events)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert set(digests) == {1, 2, None} and digests[1].n_turns == 3
    assert digests[1].turns_sha256 == sha("user\nWhat?\nassistant\nYes </turn>\nuser\n\n")
    assert (digests[1].loss_chars, digests[1].loss_sha256, digests[2].loss_sha256) == (11, sha("Yes </turn>"), sha(""))
    assert digests[1].formatted_chars == sum(len(r.formatted) for r in turns if r.conv_id == 1)


def test_empty_log_and_text_ids(spark):
    assert conversation_digests(format_conversations(spark.createDataFrame([], LOG))).count() == 0
    log = "select 'a' conv_id, '2026' message, 1 seq, 'message' kind, 'user' role, 'hi' text, 5 turn, 'x' formatted"
    row = format_conversations(spark.sql(log)).first()
    assert (row.conv_id, row.turn, read_turn(row.formatted)) == ("a", 1, ("user", "hi"))
