"""Rebuild conversations from event logs and format them as training text with a loss mask."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The role whose texts a model learns to write.
LEARNED_ROLE = "assistant"

#: Characters of formatted text handed on at once.
_BATCH_CHARS = 1 << 22

_CONTROL = re.compile(r"(\\*</?turn)")
_ESCAPED = re.compile(r"\\(\\*</?turn)")
_TURN = re.compile(r"<turn ([^\n]*)>\n(.*)</turn>\n", re.DOTALL)


class Turn(NamedTuple):
    """One formatted message; the loss mask covers formatted[loss_start:loss_end]."""

    formatted: str
    loss_start: int
    loss_end: int


def format_turn(role: str | None, text: str | None, learned_role: str = LEARNED_ROLE) -> Turn:
    r"""Set a message between ``<turn role>`` and ``</turn>``.

    A control string inside the text gets a backslash in front, as does one that has some
    already, so that ``read_turn`` gives back every text.  Other text stays as it is.
    """
    name = (role or "").replace("\\", "\\\\").replace("\n", "\\n")
    head = f"<turn {name}>\n"
    body = _CONTROL.sub(r"\\\1", text or "")
    end = len(head) + len(body)
    return Turn(f"{head}{body}</turn>\n", len(head) if role == learned_role else end, end)


def unescape(text: str) -> str:
    """The original of a formatted text or of a whole masked part."""
    return _ESCAPED.sub(r"\1", text)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted message."""
    name, body = _TURN.fullmatch(formatted).groups()
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], name), unescape(body)


class _Message:
    """A message as its events leave it."""

    def __init__(self) -> None:
        self.role: str | None = None
        self.parts: list[str] = []
        self.deleted = False

    def apply(self, kind: str | None, role: str | None, text: str | None) -> None:
        if self.role is None:
            self.role = role
        if kind in ("message", "edit", "regenerate"):
            self.parts = []
            self.deleted = False
        if kind == "delete":
            self.deleted = True
        elif kind in ("message", "edit", "delta"):
            self.parts.append(text or "")


def format_conversations(events: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """Fold the events of every conversation into its final messages and format them, one row each.

    ``events`` has conv_id, ``message`` (any type; messages are in its order), ``seq`` (the order of
    events), ``kind``, role and text.  Kinds: ``message`` and ``edit`` set the whole text, ``delta``
    adds to it, ``regenerate`` empties it for a new attempt, ``delete`` removes the message until it
    is set anew; others change nothing.  The first role given counts.  Of events with one sequence
    number the first by kind and text counts, so repeated deliveries do no harm; without a number all
    count, before the others.  Null texts are empty, null ids make one conversation, and other columns
    are not read.

    Returns conv_id, ``turn`` (from 1), ``formatted``, and ``loss_start`` and ``loss_end``, the characters of
    it that a model learns from.  The training text of a conversation is its rows joined by ``turn``;
    they lie in this order in one partition.  Tasks hold one message at a time.
    """
    conv_type = events.schema["conv_id"].dataType.simpleString()
    keyed = events.select(
        "conv_id", "message", "seq", F.col("kind").cast("string"), F.col("role").cast("string"), F.col("text").cast("string"),
        F.xxhash64("conv_id").alias("_conv"), F.xxhash64("conv_id", "message").alias("_message"),
    )
    ordered = keyed.repartition("conv_id").sortWithinPartitions("conv_id", "_conv", "message", "_message", "seq", "kind", "text")

    def fold(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, id_type = [], 0, pa.null()
        conversation, turn, last, at, message = None, 0, None, None, _Message()

        def close() -> int:
            nonlocal turn
            if last is None or message.deleted:
                return 0
            turn += 1
            formatted = format_turn(message.role, "".join(message.parts), learned_role)
            rows.append((conversation[1], turn, *formatted))
            return len(formatted.formatted)

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = (id_type, pa.int64(), pa.string(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["conv_id", "turn", "formatted", "loss_start", "loss_end"],
            )

        for batch in stream:
            id_type = batch.column(0).type
            for conv_id, seq, kind, role, text, conv_key, key in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != last:
                    size += close()
                    if conversation is None or conv_key != conversation[0]:
                        conversation, turn = (conv_key, conv_id), 0
                    last, at, message = key, None, _Message()
                if seq is None or seq != at:
                    message.apply(kind, role, text)
                at = seq
                if size >= _BATCH_CHARS:
                    yield flush()
                    rows, size = [], 0
        close()
        if rows:
            yield flush()

    out = f"conv_id {conv_type}, turn long, formatted string, loss_start long, loss_end long"
    return ordered.drop("message").mapInArrow(fold, out)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back, to compare them with their source.

    Takes the result of ``format_conversations`` as it is.  Returns per conversation ``n_turns``,
    ``turns_sha256`` (of role, line feed, text, line feed of each turn), ``loss_chars`` and ``loss_sha256``
    (of the text under the loss mask, unescaped) and ``formatted_chars``.
    """
    conv_type = formatted.schema["conv_id"].dataType.simpleString()

    def digest(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        done, current, id_type = [], None, pa.null()

        def rows() -> pa.RecordBatch:
            columns = list(zip(*((c[0], c[1], c[2].hexdigest(), c[3], c[4].hexdigest(), c[5]) for c in done), strict=True))
            types = (id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        for batch in stream:
            id_type = batch.column(0).type
            for conv_id, turn, text, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if turn == 1:
                    if current:
                        done.append(current)
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, said = read_turn(text)
                learned = unescape(text[start:end])
                current[1] += 1
                current[2].update(f"{role}\n{said}\n".encode())
                current[3] += len(learned)
                current[4].update(learned.encode())
                current[5] += len(text)
            if done:
                yield rows()
                done = []
        if current:
            done = [current]
            yield rows()

    out = f"conv_id {conv_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end").mapInArrow(digest, out)
