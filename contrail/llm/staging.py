"""Intermediate tables in the shared folder, and groups of linked ids built with them."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.workspace import new_work_dir


class Staging:
    """Writes intermediate tables to a fresh folder under ``spark.checkpoint.dir`` and reads them back.

    This cuts lineage: later steps survive lost executors without repeating earlier ones.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self.numbers = spark, new_work_dir(spark, job), count()

    def __call__(self, table: DataFrame) -> DataFrame:
        path = f"{self.folder}/{next(self.numbers)}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)


def linked_groups(links: DataFrame, stage: Staging) -> DataFrame:
    """Connected groups of a graph given by links (a, b): returns node and group, its smallest node.

    Each round points every node to its first neighbour in some order, if that comes before the
    node itself, and contracts the links accordingly.  The order is by id at first, which
    folds stars at once, and by a new hash in every other round, which folds chains.  Nodes
    without a link to another node are left out.
    """
    links = stage(links.select("a", "b").where("a <> b").distinct())
    labels = stage(links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("label", F.col("node")))
    for number in count():
        if links.isEmpty():
            break
        order = (lambda c: F.col(c)) if number % 2 == 0 else (lambda c, seed=number: F.xxhash64(c, F.lit(seed)))
        both = links.union(links.select("b", "a"))
        first = F.min(F.struct(order("b").alias("rank"), F.col("b").alias("to"))).alias("first")
        steps = stage(
            both.groupBy("a").agg(first).where(F.col("first.rank") < order("a")).select(F.col("a").alias("at"), "first.to")
        )
        labels = labels.join(steps, F.col("label") == F.col("at"), "left").select(
            "node", F.coalesce("to", "label").alias("label")
        )
        for end in ("a", "b"):
            links = links.join(steps, F.col(end) == F.col("at"), "left").withColumn(end, F.coalesce("to", end)).select("a", "b")
        labels, links = stage(labels), stage(links.where("a <> b").distinct())
    names = labels.groupBy("label").agg(F.min("node").alias("group"))
    return labels.join(names, "label").select("node", "group")
