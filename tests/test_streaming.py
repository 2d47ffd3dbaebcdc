"""Streams equal batch over several micro-batches, and a restart neither loses nor repeats output."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from contrail.operators import estimate_emissions
from contrail.plans.common import airport_lookup, fuel_lookup
from contrail.schemas import LOG_COLUMN_NAMES, MESSAGE_SCHEMA
from contrail.settings import LOG_HEADER
from contrail.sinks.emission_log import start_emission_log_stream
from contrail.sources.emission_log import read_log_records, scan_emission_log
from contrail.streaming.enrich import EnrichmentJob, Lookups, message_records
from contrail.streaming.ingest import SnapshotIngestJob
from contrail.streaming.jobs import publish_live_emissions
from contrail.streaming.topic_log import TopicLogJob
from contrail.sources.snapshots import explode_snapshots

RUN_TO_END = {"availableNow": True}


def _land(spark, table, folder, parts):
    """Write ``table`` as ``parts`` parquet files into ``folder``, one file per part, in key order."""
    keyed = table.withColumn("_part", F.ntile(parts).over(Window.orderBy(table.columns[0])))
    for p in range(1, parts + 1):
        keyed.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def _multiset(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_enrichment_stream_equals_batch_across_batches_and_restart(spark, small_tables, tmp_path):
    messages = spark.read.parquet(f"{small_tables}/feed_messages.parquet")
    lookups = Lookups.load(airport_lookup(spark, small_tables), fuel_lookup(spark, small_tables))
    expected = _multiset(message_records(messages, lookups).collect())

    first = messages.filter(F.col("msg_id") <= 130)
    second = messages.filter(F.col("msg_id") > 130)
    landing = str(tmp_path / "landing")
    _land(spark, first, landing, 2)
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")

    def run():
        stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        EnrichmentJob(spark, lookups, out).start(stream, checkpoint, RUN_TO_END).awaitTermination()

    run()
    _land(spark, second, landing, 2)
    run()
    got = EnrichmentJob(spark, lookups, out).records()
    assert _multiset(got.collect()) == expected
    batches = spark.read.parquet(f"{out}/counts")
    assert batches.select("batch_id").distinct().count() == 4
    totals = batches.agg(F.sum("messages"), F.sum("decoded"), F.sum("routes")).first()
    assert totals[2] == len(expected)
    log = read_log_records(spark, f"{out}/log")
    assert log.count() == len(expected)
    rejects = spark.read.parquet(f"{out}/rejects").count()
    eof = messages.filter(F.col("value") == "EOF").count()
    assert rejects + totals[1] + eof == messages.count()


def test_snapshot_ingest_restart(spark, small_tables, tmp_path):
    snapshots = spark.read.parquet(f"{small_tables}/snapshots.parquet")
    expected = _multiset(explode_snapshots(snapshots).collect())
    landing = str(tmp_path / "landing")
    ids = sorted(r.snapshot_id for r in snapshots.select("snapshot_id").collect())
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")

    def run():
        stream = spark.readStream.schema(snapshots.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        SnapshotIngestJob(spark, out).start(stream, checkpoint, RUN_TO_END).awaitTermination()

    snapshots.filter(F.col("snapshot_id") == ids[0]).write.mode("append").parquet(landing)
    run()
    snapshots.filter(F.col("snapshot_id") != ids[0]).write.mode("append").parquet(landing)
    run()
    job = SnapshotIngestJob(spark, out)
    assert _multiset(job.records().collect()) == expected
    archive = spark.read.text(f"{out}/archive")
    assert archive.count() == len(expected)
    topic = spark.read.parquet(f"{out}/topic")
    assert topic.filter(F.col("key") == "raw").count() == len(expected)


def test_batch_of_only_end_markers_writes_nothing(spark, small_tables, tmp_path):
    lookups = Lookups.load(airport_lookup(spark, small_tables), fuel_lookup(spark, small_tables))
    landing = str(tmp_path / "landing")
    # Invented messages: end markers and an HTML error page only.
    rows = [(1, "t", 0, 0, "raw", "EOF", None), (2, "t", 0, 1, "raw", "EOF", None),
            (3, "t", 0, 2, "raw", "<html>busy</html>", None)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(landing)
    out = tmp_path / "out"
    stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(landing)
    EnrichmentJob(spark, lookups, str(out)).start(stream, str(tmp_path / "checkpoint"), RUN_TO_END).awaitTermination()
    assert not (out / "records").exists() and not (out / "log").exists()
    assert spark.read.parquet(str(out / "rejects")).count() == 1
    counts = spark.read.parquet(str(out / "counts")).first()
    assert (counts.messages, counts.end_markers, counts.decoded, counts.rejected, counts.routes) == (1, 2, 0, 1, 0)


def test_log_file_sink_restart_neither_loses_nor_repeats(spark, small_tables, tmp_path):
    observations = spark.read.parquet(f"{small_tables}/observations.parquet")
    airports, fuel = airport_lookup(spark, small_tables), fuel_lookup(spark, small_tables)
    expected = _multiset(estimate_emissions(observations, airports, fuel).select(*LOG_COLUMN_NAMES).collect())
    landing = str(tmp_path / "landing")
    log, checkpoint = str(tmp_path / "log"), str(tmp_path / "checkpoint")

    def run():
        stream = spark.readStream.schema(observations.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        records = estimate_emissions(stream, airports, fuel).select(*LOG_COLUMN_NAMES)
        start_emission_log_stream(records, log, checkpoint, RUN_TO_END).awaitTermination()

    _land(spark, observations.filter(F.col("snapshot_id") % 2 == 0), landing, 2)
    run()
    run()
    _land(spark, observations.filter(F.col("snapshot_id") % 2 == 1), landing, 1)
    run()
    assert _multiset(read_log_records(spark, log).collect()) == expected
    for part in (tmp_path / "log").glob("part-*"):
        assert part.read_text().splitlines()[0] == LOG_HEADER


def test_topic_lines_become_the_log_and_survive_a_restart(spark, small_tables, tmp_path):
    lines = spark.read.parquet(f"{small_tables}/emission_log_lines.parquet")
    expected = sorted(map(str, scan_emission_log(lines).select(*LOG_COLUMN_NAMES).collect()))
    values = lines.select("line").union(spark.createDataFrame([("EOF",), ("junk",)], "line string")).withColumnRenamed("line", "value")
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    for part in values.randomSplit([0.5, 0.5], seed=3):
        part.coalesce(1).write.mode("append").parquet(topic)
        stream = spark.readStream.schema("value string").option("maxFilesPerTrigger", 1).parquet(topic)
        TopicLogJob(spark, out).start(stream, str(tmp_path / "checkpoint"), RUN_TO_END).awaitTermination()
    assert sorted(map(str, TopicLogJob(spark, out).records().collect())) == expected
    rejects = {r.value for r in spark.read.parquet(f"{out}/rejects").collect()}
    assert "junk" in rejects and "EOF" not in rejects


def test_published_lines_parse_to_the_stream_records(spark, small_tables):
    published = publish_live_emissions(spark, small_tables)
    lines = published.selectExpr("'f' as log_file", "1 as line_no", "value as line")
    parsed = scan_emission_log(lines).select(*LOG_COLUMN_NAMES)
    lookups = Lookups.load(airport_lookup(spark, small_tables), fuel_lookup(spark, small_tables))
    records = message_records(spark.read.parquet(f"{small_tables}/feed_messages.parquet"), lookups)
    assert parsed.count() == published.count() == records.count()
    assert {(r.topic, r.key) for r in published.select("topic", "key").distinct().collect()} == {("logFlightData", "raw")}
