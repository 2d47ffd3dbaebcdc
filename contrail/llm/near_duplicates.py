"""Join documents whose sets of word n-grams overlap: MinHash forest for candidates, exact check after."""

from __future__ import annotations


import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.arrow_text import BYTE_CODES, Block, gram_hashes, mix, plain_words, text_blocks, with_columns_of
from contrail.llm.staging import Staging, linked_groups
from contrail.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Tries of the forest, and hash values in a full signature of each.
TREES = 40
DEPTH = 10
#: Least chance that a pair at exactly SIMILARITY meets in some trie.
RECALL = 0.9999
#: Documents and words of a candidate group that one task compares with as many others.
BLOCK_DOCS = 4096
BLOCK_WORDS = 4_000_000


def prefix_length(trees: int, depth: int, similarity: float, recall: float) -> int:
    """The longest signature prefix that finds pairs at ``similarity`` with the wanted recall.

    Starts from whole signatures and shortens the prefix, one level of the tries at a time.
    """
    for length in range(depth, 0, -1):
        if 1 - (1 - similarity**length) ** trees >= recall:
            return length
    raise ValueError(f"{trees} trees can't reach a recall of {recall} at a similarity of {similarity}")


def shingles(block: Block, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, sorted, and where each text's begin (rows + 1 entries).

    A text of fewer than ``n`` words has one n-gram, all its words; one without words has none.
    """
    words = plain_words(block)
    counts = np.diff(words.first)
    rows = np.repeat(np.arange(block.rows), np.maximum(counts - n + 1, 0))
    starts = np.arange(len(words.hashes) - n + 1) if len(words.hashes) >= n else np.zeros(0, np.int64)
    owner = np.repeat(np.arange(block.rows), counts)
    whole = owner[starts] == owner[starts + n - 1] if len(starts) else np.zeros(0, bool)
    grams = gram_hashes(words.hashes, n)[whole] if len(starts) else np.zeros(0, np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < n))
    brief = [gram_hashes(words.hashes[words.first[r] : words.first[r + 1]], int(counts[r]))[0] for r in short]
    grams, rows = np.concatenate((grams, np.array(brief, np.uint64))), np.concatenate((rows, short))
    order = np.lexsort((grams, rows))
    grams, rows = grams[order], rows[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])
    return grams[new], np.searchsorted(rows[new], np.arange(block.rows + 1))


SIGNATURE = T.StructType(
    [
        T.StructField("set_low", T.LongType()),
        T.StructField("set_high", T.LongType()),
        T.StructField("n_words", T.LongType()),
        T.StructField("prefixes", T.ArrayType(T.LongType())),
    ]
)


def _signatures(texts: pa.Array, length: int) -> list[pa.Array]:
    """A 128-bit name of each text's n-gram set, its size, and one hashed signature prefix per tree."""
    seeds = mix(np.arange(1, 2 * TREES * length + 1, dtype=np.uint64) * BYTE_CODES[0]).reshape(2, TREES, length)
    columns = []
    for block in text_blocks(texts):
        grams, first = shingles(block)
        filled = np.flatnonzero(np.diff(first) > 0)
        names = np.zeros((2, block.rows), np.uint64)
        prefixes = np.zeros((block.rows, TREES), np.uint64)
        if len(filled):
            at = first[:-1][filled]
            for i in range(2):
                names[i, filled] = np.add.reduceat(mix(grams + BYTE_CODES[i + 1]), at)
            for tree in range(TREES):
                key = np.full(len(filled), tree, np.uint64)
                for level in range(length):
                    values = (grams ^ seeds[0, tree, level]) * (seeds[1, tree, level] | np.uint64(1))
                    key = mix(key * BYTE_CODES[3] + np.minimum.reduceat(values, at))
                prefixes[filled, tree] = key
        columns.append((names, np.diff(first), prefixes, np.isin(np.arange(block.rows), filled)))
    if not columns:
        return [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))]
    names, sizes, prefixes, filled = (np.concatenate(x, axis=-1 if i == 0 else 0) for i, x in enumerate(zip(*columns, strict=True)))
    ends = np.concatenate(([0], np.cumsum(np.where(filled, TREES, 0)))).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(prefixes[filled].reshape(-1).view(np.int64)))
    return [pa.array(names[0].view(np.int64)), pa.array(names[1].view(np.int64)), pa.array(sizes), lists]


def _expand(first: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Indexes of all entries of the given lists, one list after another."""
    sizes = first[keys + 1] - first[keys]
    return np.arange(sizes.sum()) + np.repeat(first[keys] - np.cumsum(sizes) + sizes, sizes)


def _lists(owners: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(owners, kind="stable")
    return values[order], np.searchsorted(owners[order], np.arange(n + 1))


class Overlaps:
    """Exact overlaps of one set with all others of a group.

    N-grams that most sets hold are counted by the few sets that lack them, so a group of
    near copies costs little more than its differences.
    """

    def __init__(self, grams: np.ndarray, first: np.ndarray):
        n = len(first) - 1
        self.sizes = np.diff(first)
        owner = np.repeat(np.arange(n), self.sizes)
        _, gram, seen = np.unique(grams, return_inverse=True, return_counts=True)
        common = seen * 2 > n
        number = np.cumsum(common) - 1
        lacks = np.ones((n, int(common.sum())), bool)
        own = common[gram]
        lacks[owner[own], number[gram[own]]] = False
        self.lacking = lacks.sum(axis=1)
        self.common = lacks.shape[1]
        rare = ~own & (seen[gram] > 1)
        row, column = np.nonzero(lacks)
        owners, keys = np.concatenate((owner[rare], row)), np.concatenate((gram[rare], column + len(seen)))
        _, keys = np.unique(keys, return_inverse=True)
        self.keys, self.keys_of = _lists(owners, keys, n)
        self.sets, self.sets_of = _lists(keys, owners, int(keys.max(initial=-1)) + 1)

    def with_all(self, i: int) -> np.ndarray:
        """Common n-grams of set i and every set."""
        keys = self.keys[self.keys_of[i] : self.keys_of[i + 1]]
        shared = np.bincount(self.sets[_expand(self.sets_of, keys)], minlength=len(self.sizes))
        return self.common - self.lacking[i] - self.lacking + shared


def link_sets(
    grams: np.ndarray, first: np.ndarray, similarity: float, side: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Exact links in a group of sets: how many each set has, and a link to an earlier visited set (or itself).

    Following the second result from any set leads to one root in each connected part.  With
    ``side`` given, only pairs on different sides count.
    """
    n = len(first) - 1
    overlaps = Overlaps(grams, first)
    links, parent = np.zeros(n, np.int64), np.full(n, -1)
    for root in range(n):
        if parent[root] >= 0:
            continue
        parent[root], waiting = root, [root]
        while waiting:
            i = waiting.pop()
            shared = overlaps.with_all(i)
            linked = shared >= similarity * (overlaps.sizes[i] + overlaps.sizes - shared) - 1e-9
            linked[i] = False
            if side is not None:
                linked &= side != side[i]
            links[i] = linked.sum()
            new = np.flatnonzero(linked & (parent < 0))
            parent[new] = i
            waiting += new.tolist()
    return links, parent


def _check_task(group: pa.Table) -> pa.Table:
    """Compare the documents of each candidate group in one task's share."""
    group = group.combine_chunks()
    texts = group.column("text").combine_chunks()
    grams, sizes = [], []
    for block in text_blocks(texts):
        found, first = shingles(block)
        grams.append(found)
        sizes.append(np.diff(first))
    grams, sizes = np.concatenate(grams), np.concatenate(sizes)
    first = np.concatenate(([0], np.cumsum(sizes)))
    nodes, blocks = group.column("node").to_numpy(), group.column("block").to_numpy()
    halves = group.column("low")[0].as_py() != group.column("high")[0].as_py()
    out = []
    members = pd.Series(np.arange(len(nodes))).groupby(group.column("group").to_numpy(), sort=False).indices
    for own in members.values():
        own = own[np.unique(nodes[own], return_index=True)[1]]
        ends = np.concatenate(([0], np.cumsum(sizes[own])))
        links, parent = link_sets(grams[_expand(first, own)], ends, SIMILARITY, blocks[own] if halves else None)
        out.append((nodes[own], links, nodes[own][parent]))
    return pa.table([np.concatenate(x) for x in zip(*out, strict=True)], names=["node", "links", "parent"])


def join_near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Group documents that are linked by n-gram similarity of at least SIMILARITY.

    Documents with equal n-gram sets are represented by the smallest id.  Each
    representative's MinHash signatures are keys into the sorted tries of a forest; all that
    share a prefix in some trie form a candidate group.  Inside those groups all overlaps are
    exact, in blocks of bounded size for large groups.

    Returns for every row ``doc_id``, ``class_id`` (smallest id of all documents connected
    by links), ``text_id`` (smallest id with the same n-grams) and ``n_links`` (other n-gram
    sets that are similar enough).  Texts without words are copies of one another.
    Ids should be unique: of several texts under one id one is compared.
    """
    stage = Staging(docs.sparkSession, "near_duplicates")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    length = prefix_length(TREES, DEPTH, SIMILARITY, RECALL)
    signed = stage(with_columns_of(texts, "text", SIGNATURE, lambda column: _signatures(column, length)))
    ids = stage(signed.groupBy("set_low", "set_high").agg(F.min("doc_id").alias("text_id")))

    keys = (
        signed.join(ids.select(F.col("text_id").alias("doc_id")), "doc_id", "left_semi")
        .select("doc_id", F.explode("prefixes").alias("key"))
    )
    hubs = keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    candidates = linked_groups(
        keys.join(hubs, "key").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")), stage
    )

    sized = stage(candidates.join(signed.select(F.col("doc_id").alias("node"), "n_words"), "node").dropDuplicates(["node"]))
    parts = sized.groupBy("group").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_words") / BLOCK_WORDS)).cast("int").alias("parts")
    )
    # Small groups share tasks; of a large one every pair of blocks is a task.
    shares = sized.count() // BLOCK_DOCS + 1
    block = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    task = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("group"), F.lit(shares))).otherwise(F.xxhash64("group"))
    members = (
        sized.join(parts, "group")
        .select("node", "group", task.alias("task"), block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )
    # Members grow with the corpus, so this is a merge join at every size.
    checked = stage(
        texts.join(members.hint("merge"), texts["doc_id"] == members["node"])
        .select("node", "group", "block", "low", "high", "task", "text")
        .groupBy("task", "low", "high")
        .applyInArrow(_check_task, "node long, links long, parent long")
    )
    links = checked.groupBy("node").agg(F.sum("links").alias("n_links"))
    classes = linked_groups(checked.select(F.col("node").alias("a"), F.col("parent").alias("b")), stage)
    named = ids.join(links, ids["text_id"] == links["node"], "left").drop("node")
    named = named.join(classes, named["text_id"] == classes["node"], "left")
    return signed.join(named, ["set_low", "set_high"]).select(
        "doc_id", F.coalesce("group", "text_id").alias("class_id"), "text_id", F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicates and number of links of every document."""
    return join_near_duplicates(read_table(spark, tables_dir, "documents"))
