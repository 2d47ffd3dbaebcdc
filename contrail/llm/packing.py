"""Pack tokenised documents into training sequences of fixed length."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: Token that closes every document.
SEPARATOR_ID = 1
#: Documents whose pieces are packed together, on average.
GROUP_DOCS = 4096

VOCABULARY_FILE = "byte_bpe_50k.json"

#: How byte-level BPE cuts a text before merging, in the absence of another rule in the file.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if visible, else from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def token_encoder(vocabulary: str) -> Callable[[str], np.ndarray]:
    """A function from text to token ids for a ``tokenizers`` JSON file, without special tokens.

    Plain byte-level BPE, where ids follow the order of merges, runs on tiktoken,
    which gives the same ids in a quarter of the time; any other model runs on
    tokenizers.  The names of special tokens in a text are ordinary text.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = json.load(file)
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    ids = model.get("vocab", {})
    merged = ("".join(m if isinstance(m, list) else m.split(" ")) for m in model.get("merges", []))
    plain = (
        model["type"] == "BPE"
        and spec.get("normalizer") is None
        and (split.get("type"), split.get("add_prefix_space"), split.get("use_regex")) == ("ByteLevel", False, True)
        and not any(model.get(x) for x in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        and [ids[m] for m in merged] == list(range(256, len(ids)))
    )
    if plain:
        import tiktoken

        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in ids.items()}
        encoding = tiktoken.Encoding("corpus", pat_str=_BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        return lambda text: encoding.encode_to_numpy(text, disallowed_special=())

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


PIECES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("ids", T.BinaryType()),
    ]
)


def token_pieces(
    docs: DataFrame, vocabulary: str, text_col: str = "text", id_col: str = "doc_id", capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise documents and cut each into pieces of at most ``capacity`` tokens.

    Every document ends with SEPARATOR_ID, so a null or empty text is one token.
    Returns ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit).
    ``vocabulary`` is a file that every executor can open.
    """

    def pieces(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(vocabulary)
        for batch in stream:
            rows, starts, lengths, totals, ids = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                tokens = np.append(encode(text.as_py() or ""), SEPARATOR_ID).astype("<u4")
                for start in range(0, len(tokens), capacity):
                    piece = tokens[start : start + capacity]
                    rows.append(row)
                    starts.append(start)
                    lengths.append(len(piece))
                    totals.append(len(tokens))
                    ids.append(piece.tobytes())
            columns = [batch.column(0).take(pa.array(rows, pa.int64()))]
            columns += [pa.array(x, pa.int64()) for x in (starts, lengths, totals)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary())], names=PIECES.fieldNames())

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(pieces, PIECES)


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Put items, largest first, each into the first bin with room; returns bin and offset of each item.

    A tournament tree over the bins holds at every node the most room below it, so
    the first bin that fits is found on one path from the root.
    """
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack_pieces(pieces: DataFrame, groups: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place pieces into sequences of ``capacity`` tokens; adds ``sequence_id`` and ``offset``.

    Pieces are dealt at random (by a hash of document and start) into ``groups``
    groups, and first-fit decreasing packs each group on its own.  Offsets in a
    sequence are gapless from 0.  Any other column passes through; one named like an
    added column is replaced.  Pieces must have 1 to ``capacity`` tokens.
    """
    kept = pieces.drop("sequence_id", "offset", "packing_group")
    out = T.StructType(
        [*kept.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )

    def place(group: pa.Table) -> pa.Table:
        number = group.column("packing_group")[0].as_py()
        bins, offsets = first_fit_decreasing(group.column("length").to_numpy(), capacity)
        group = group.drop_columns(["packing_group"])
        return group.append_column("sequence_id", pa.array((number << 32) + bins)).append_column(
            "offset", pa.array(offsets)
        )

    group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)).alias("packing_group")
    return kept.select("*", group).groupBy("packing_group").applyInArrow(place, out)


def pack_documents(docs: DataFrame, vocabulary: str, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Tokenise documents and pack them into training sequences: one row per piece, with its token ids.

    Columns are those of ``token_pieces`` plus ``sequence_id`` and ``offset``.  A
    sequence is read by joining its pieces' ``ids`` in the order of ``offset``.
    """
    return pack_pieces(token_pieces(docs, vocabulary, text_col, id_col), packing_groups(docs))


def packing_groups(docs: DataFrame) -> int:
    """How many groups keep GROUP_DOCS documents together on average."""
    return docs.count() // GROUP_DOCS + 1


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its token ids.

    The vocabulary is read from the folder in the environment variable TOKENIZER_DIR.
    """
    docs = read_table(spark, tables_dir, "documents")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    pieces = token_pieces(docs, vocabulary).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces, packing_groups(docs)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
