"""Nearest neighbours by inner product: inverted lists scanned a few rotated dimensions at a time."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.staging import Staging
from contrail.operators.lookup_join import bounded_broadcast
from contrail.sources.tables import read_table

NEIGHBOURS = 20
#: Vectors that lists and probes are fitted on, at most about; each list of a larger table is divided
#: by a sample of its own.
SAMPLE_ROWS = 20_000
#: Sample vectors per list, and fewest per part of a divided list.
LIST_SAMPLE = 300
PART_SAMPLE = 40
#: Vectors of the sample that reach the least useful score of a query: more than are wanted, since the
#: scan may give up some of the best.
USEFUL = 2 * NEIGHBOURS
#: Vectors compared with all centres at once.
_COMPARED_ROWS = 250
#: Share of the sample's true neighbours that the probed lists must hold.
TARGET_RECALL = 0.97
#: Dimensions added between two tests, and standard deviations at which a candidate is given up.
BLOCK_DIMENSIONS = 16
DEVIATIONS = 3.0
#: Vectors of a list that one task scans; larger lists are split.
SHARD_ROWS = 20_000


class Lists(NamedTuple):
    """Inverted lists in two levels: list i is divided into the parts first[i] to first[i + 1]."""

    lists: np.ndarray  # centres
    first: np.ndarray
    parts: np.ndarray  # centres
    probes: int  # parts that a query looks into

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The part of each vector: the nearest of its nearest list, by Euclidean distance."""
        own = _nearest(self.lists, vectors)
        found = self.first[own]
        for number in np.unique(own[np.diff(self.first)[own] > 1]):
            rows = np.flatnonzero(own == number)
            found[rows] += _nearest(self.parts[self.first[number] : self.first[number + 1]], vectors[rows])
        return found

    def ranked(self, queries: np.ndarray) -> np.ndarray:
        """All parts for each query, those first whose centres have the largest inner product with it."""
        return np.argsort(-(queries @ self.parts.T), axis=1, kind="stable")

    def with_probes(self, sample: np.ndarray, seed: int = 1) -> Lists:
        """The fewest probes that reach TARGET_RECALL within the sample."""
        queries = np.random.default_rng(seed).choice(len(sample), min(400, len(sample)), replace=False)
        if len(self.parts) == 1 or len(sample) <= NEIGHBOURS:
            return self._replace(probes=len(self.parts))
        scores = sample[queries] @ sample.T
        scores[np.arange(len(queries)), queries] = -np.inf
        nearest = np.argpartition(-scores, NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
        place = np.argsort(self.ranked(sample[queries]), axis=1)
        needed = np.sort(place[np.arange(len(queries))[:, None], self.assign(sample)[nearest]].ravel())
        return self._replace(probes=int(needed[int(np.ceil(TARGET_RECALL * len(needed))) - 1]) + 1)


def _nearest(centres: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (vectors @ centres.T - 0.5 * (centres**2).sum(axis=1)).argmax(axis=1)


def k_means(sample: np.ndarray, n: int, seed: int = 1) -> np.ndarray:
    """Centres of ``n`` groups."""
    centres = sample[np.random.default_rng(seed).choice(len(sample), n, replace=False)] if n > 1 else np.zeros((1, sample.shape[1]))
    for _ in range(10 if n > 1 else 0):
        own = _nearest(centres, sample)
        order = np.argsort(own, kind="stable")
        counts = np.bincount(own, minlength=n)
        used = np.flatnonzero(counts)
        centres[used] = np.add.reduceat(sample[order], np.cumsum(counts)[used] - counts[used]) / counts[used, None]
    return centres


def fit_lists(sample: np.ndarray) -> Lists:
    """One list for LIST_SAMPLE vectors of the sample, not yet divided."""
    centres = k_means(sample, max(len(sample) // LIST_SAMPLE, 1))
    return Lists(centres, np.arange(len(centres) + 1), centres, 1).with_probes(sample)


def divide_lists(lists: Lists, sample: np.ndarray, vectors: DataFrame, rows: int) -> Lists:
    """Divide lists so that the number of parts grows with the square root of the table.

    Every list is divided in a task of its own, by at most about SAMPLE_ROWS of its vectors.  Vectors
    without clusters gain nothing from it: lists stay whole unless their parts save a tenth of the search.
    """
    held = np.bincount(lists.assign(sample), minlength=len(lists.lists)) / len(sample)
    wanted = len(lists.lists) * (rows / SAMPLE_ROWS) ** 0.5 * held
    parts = np.clip(np.ceil(wanted), 1, SAMPLE_ROWS // PART_SAMPLE).astype(int)
    shares = np.minimum(SAMPLE_ROWS / np.maximum(held * rows, 1), 1)
    dimensions = sample.shape[1]

    def choose(stream):
        for batch in stream:
            own = lists.assign(_matrix(batch.column(1), dimensions))
            use = pa.array((batch.column(0).to_numpy() < shares[own]) & (parts[own] > 1))
            yield pa.RecordBatch.from_arrays([pa.array(own).filter(use), batch.column(1).filter(use)], names=["list", "vector"])

    def divide(group: pa.Table) -> pa.Table:
        own, number = _matrix(group.column("vector"), dimensions), group.column("list")[0].as_py()
        centres = k_means(own, int(min(parts[number], max(len(own) // PART_SAMPLE, 1))))
        return pa.table([np.full(len(centres), number), pa.array(centres.tolist())], names=["list", "centre"])

    chance = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 20)) / float(1 << 20)
    chosen = vectors.select(chance.alias("chance"), "vector").mapInArrow(choose, f"list long, vector {vectors.schema['vector'].dataType.simpleString()}")
    found = chosen.groupBy("list").applyInArrow(divide, "list long, centre array<double>").toArrow()
    numbers, centres = found["list"].to_numpy(), _matrix(found["centre"], dimensions)
    divided = [centres[numbers == i] if (numbers == i).sum() > 1 else lists.lists[i : i + 1] for i in range(len(lists.lists))]
    first = np.concatenate(([0], np.cumsum([len(own) for own in divided])))
    finer = Lists(lists.lists, first, np.concatenate(divided), 1).with_probes(sample)
    return finer if finer.probes / len(finer.parts) < 0.9 * lists.probes / len(lists.parts) else lists


def rotation(dimensions: int, seed: int = 1) -> np.ndarray:
    """A random orthogonal matrix, which spreads every vector evenly over the dimensions."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, dimensions)))[0]


class Scanner:
    """Finds the best candidates of a list for one query after another.

    The dot product grows by BLOCK_DIMENSIONS rotated dimensions at a time.  Scaled up to all
    dimensions it estimates the score, with a known deviation if the score just reaches
    the current NEIGHBOURS-th best; a candidate more than DEVIATIONS below that is given up.
    """

    def __init__(self, vectors: np.ndarray, turn: np.ndarray):
        self.vectors, self.turn = vectors, turn
        turned = vectors @ turn
        self.cuts = list(range(0, vectors.shape[1], BLOCK_DIMENSIONS)) + [vectors.shape[1]]
        self.blocks = [np.ascontiguousarray(turned[:, a:b]) for a, b in zip(self.cuts[:-1], self.cuts[1:], strict=True)]
        self.norms = np.linalg.norm(vectors, axis=1)

    def scan(self, query: np.ndarray, known: np.ndarray, least: float = -np.inf) -> np.ndarray:
        """Rows that may be among the best, given exact scores of some candidates and the least useful score."""
        turned = query @ self.turn
        if len(known) >= NEIGHBOURS:
            least = max(least, np.partition(known, -NEIGHBOURS)[-NEIGHBOURS])
        rows, scores = np.arange(len(self.vectors)), np.zeros(len(self.vectors))
        reach = np.linalg.norm(query) * self.norms
        spread = np.sqrt(reach**2 + np.minimum(np.abs(least), reach) ** 2)
        for number, block in enumerate(self.blocks):
            a, b = self.cuts[number : number + 2]
            scores = scores + (block if len(rows) == len(block) else block[rows]) @ turned[a:b]
            deviation = spread[rows] * np.sqrt((len(turned) - b) / (b * len(turned)))
            keep = scores * len(turned) / b + DEVIATIONS * deviation >= least - 1e-9 * (1 + abs(least))
            rows, scores = rows[keep], scores[keep]
        return rows

    def best(self, query: np.ndarray, ids: np.ndarray, own_id: int, least: float = -np.inf) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the best candidates, ties to the smaller id."""
        first = (self.vectors[: 8 * NEIGHBOURS] * query).sum(axis=1)[ids[: 8 * NEIGHBOURS] != own_id]
        rows = self.scan(query, first, least)
        rows = rows[ids[rows] != own_id]
        scores = (self.vectors[rows] * query).sum(axis=1)
        order = np.lexsort((ids[rows], -scores))[:NEIGHBOURS]
        order = order[scores[order] >= least]
        return ids[rows[order]], scores[order]


def _matrix(vectors: pa.ChunkedArray | pa.Array, dimensions: int) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)


def nearest_neighbours(vectors: DataFrame, is_query: str, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The NEIGHBOURS candidates with the largest inner product for every query vector.

    ``is_query`` is a SQL condition on the rows that ask; every row but the query's own is
    a candidate.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` in double
    precision on the original vectors, ties to the smaller id.  Vectors that are null,
    zero, or hold null or non-finite components take no part, nor do those of
    another length than most, or without an id; of several rows with one id one takes part.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    single = vectors.schema[vector_col].dataType.simpleString() == "array<float>"
    usable = (
        vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull())
        .where(finite & F.exists(vector_col, lambda x: x != 0))
        .select(
            F.col(id_col).cast("long").alias("id"), F.expr(is_query).alias("asks"),
            F.col(vector_col).cast("array<float>" if single else "array<double>").alias("vector"),
        )
    )
    stage = Staging(vectors.sparkSession, "neighbours")
    # Only rows whose id is repeated are shuffled to keep one of them.
    repeated = bounded_broadcast(stage(usable.groupBy("id").count().where("count > 1").select("id")))
    usable = usable.join(repeated, "id", "left_anti").union(usable.join(repeated, "id", "left_semi").dropDuplicates(["id"]))
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimensions, rows = lengths or (1, 0)
    usable = usable.where(F.size("vector") == dimensions)
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(min(SAMPLE_ROWS / max(rows, 1), 1) * (1 << 20))
    sample = _matrix(usable.where(share).select("vector").toArrow().column(0), dimensions)
    lists = fit_lists(sample)
    if rows > SAMPLE_ROWS:
        lists = divide_lists(lists, sample, usable, rows)
    shared = vectors.sparkSession.sparkContext.broadcast((lists, rotation(dimensions), sample.astype(np.float32), lists.assign(sample)))
    vector_type = usable.schema["vector"].dataType.simpleString()

    def place(stream):
        for batch in stream:
            own = shared.value[0].assign(_matrix(batch.column(2), dimensions))
            yield pa.RecordBatch.from_arrays([pa.array(own), *batch.columns], names=["list", "id", "asks", "vector"])

    placed = stage(usable.select("id", "asks", "vector").mapInArrow(place, f"list long, id long, asks boolean, vector {vector_type}"))
    sizes = np.zeros(len(lists.parts), np.int64)
    for row in placed.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    shards = -(-sizes // SHARD_ROWS)

    def probe(stream):
        """Send each query to its best lists, and to further ones until they hold enough vectors.

        With it goes the score that enough vectors of the sample in these lists reach: lower ones are of no use.
        """
        _, _, known, list_of = shared.value
        for batch in stream:
            for start in range(0, len(batch), _COMPARED_ROWS):
                part = batch.slice(start, _COMPARED_ROWS)
                matrix = _matrix(part.column(1), dimensions)
                ranked = shared.value[0].ranked(matrix)
                before = np.cumsum(sizes[ranked], axis=1) - sizes[ranked]
                use = (np.arange(ranked.shape[1]) < lists.probes) | (before <= NEIGHBOURS)
                probed = np.zeros(use.shape, bool)
                np.put_along_axis(probed, ranked, use, axis=1)
                least = np.full(len(part), -np.inf)
                if len(known) > USEFUL:  # the query itself may be in the sample
                    scores = np.where(probed[:, list_of], matrix.astype(np.float32) @ known.T, -np.inf)
                    least = np.partition(scores, -USEFUL - 1, axis=1)[:, -USEFUL - 1].astype(float)
                    least -= 1e-4 * np.linalg.norm(matrix, axis=1) * np.linalg.norm(known, axis=1).max()  # single precision
                    least[~np.isfinite(least)] = -np.inf
                query, place = np.nonzero(use & (sizes[ranked] > 0))
                own = ranked[query, place]
                times = shards[own]
                shard = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                query = np.repeat(query, times)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(own, times)), pa.array(shard), pa.array(least[query]), *part.take(pa.array(query)).columns],
                    names=["list", "shard", "least", "id", "vector"],
                )

    asking = placed.where("asks").select("id", "vector").mapInArrow(
        probe, f"list long, shard long, least double, id long, vector {vector_type}"
    )
    split = vectors.sparkSession.createDataFrame([(i, int(n)) for i, n in enumerate(shards)], "list long, shards int")
    held = placed.join(F.broadcast(split), "list").select(  # one row for each list
        "list", F.pmod(F.xxhash64("id"), F.col("shards")).alias("shard"), F.lit(None).cast("double").alias("least"), "id", "vector"
    )
    dealt = held.union(asking)

    def search(group: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        asks = group.column("least").combine_chunks().is_valid()
        asking, held = group.filter(asks), group.filter(pc.invert(asks))
        if len(asking) and len(held):
            ids = held.column("id").to_numpy()
            scanner = Scanner(_matrix(held.column("vector"), dimensions), shared.value[1])
            queries = _matrix(asking.column("vector"), dimensions)
            for own_id, query, least in zip(asking.column("id").to_pylist(), queries, asking.column("least").to_pylist(), strict=True):
                near, scores = scanner.best(query, ids, own_id, least)
                found.append((np.full(len(near), own_id), near, scores))
        return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], names=["query_id", "vec_id", "score"])

    near = dealt.groupBy("list", "shard").applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEIGHBOURS).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all others."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")
