from pyspark.sql import functions as F

from contrail.llm.language import train_language_model
from contrail.llm.splits import sample_rows


def test_every_key_reaches_the_limit(spark):
    rows = spark.range(300).select(F.col("id").alias("doc_id"), (F.col("id") % 60).alias("key"), F.lit(10).alias("size"))
    rows = rows.union(spark.range(1000, 21000).selectExpr("id", "-1L", "1")).union(spark.range(30000, 30003).selectExpr("id", "-2L", "1"))
    kept = {r.key: r.total for r in sample_rows(rows, ["key"], "size", 2000).groupBy("key").agg(F.sum("size").alias("total")).collect()}
    assert kept.pop(-2) == 3 and 2000 <= kept.pop(-1) <= 2400
    assert kept == dict.fromkeys(range(60), 50)
    few = sample_rows(rows.where("key >= 0"), ["key"], "size", 2).groupBy("key").count().collect()
    assert len(few) == 60 and sum(r["count"] for r in few) < 100


def test_learns_languages_of_a_few_long_texts(spark):
    rows = [(i, f"l{i % 20:02}", f"text {i} " * 100) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    assert train_language_model(docs, training_bytes=200).languages == [f"l{i:02}" for i in range(20)]


def test_limit_holds_for_a_sample_of_a_sample(spark):
    rows = spark.range(100_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("key"), F.lit(1).alias("one"), F.lit(10).alias("size"))
    sample = sample_rows(rows, ["key"], "one", 2000)
    assert 2000 <= sample.count() <= 2400
    assert 500 <= sample_rows(sample, ["key"], "size", 5000).count() <= 600
