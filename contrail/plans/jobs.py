"""Whole batch jobs: backfill the emission log, write the reports, ingest snapshots, recover old archives.

Each job writes its outputs under a fresh folder in the shared checkpoint
location (see :mod:`contrail.workspace`) and returns what it wrote, read
back, so a caller sees exactly what landed.  Intermediate results that feed
several outputs are written once as parquet and re-read, which cuts their
lineage: a lost executor costs a re-read, not a re-parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.enrich import reestimate
from contrail.operators.log_lines import log_line
from contrail.plans.common import airport_lookup, emission_records, fuel_lookup, log_records
from contrail.plans.reports import (
    BAND_REPORTS,
    LISTING_COLUMNS,
    MEAN_REPORTS,
    all_mean_reports,
    average_co2,
    band_records,
    listing_order,
    report_order,
)
from contrail.schemas import LOG_COLUMN_NAMES
from contrail.settings import EMISSION_TOPIC, FLIGHT_TOPIC
from contrail.sinks.archive import read_archive, write_archive
from contrail.sinks.emission_log import write_emission_log
from contrail.sinks.messages import publish, read_published, to_messages
from contrail.sinks.reports import read_report, write_report, write_reports_concurrently
from contrail.sources.emission_log import classify_lines, read_log_records
from contrail.sources.snapshots import (
    archive_records,
    explode_snapshots,
    records_of,
    split_archives,
    split_snapshots,
    unreadable_of,
)
from contrail.sources.tables import read_table
from contrail.workspace import new_work_dir

REPORT_PREFIX = "CO2PerPax_"

#: What the reports need of a log record.
REPORT_COLUMNS = tuple(dict.fromkeys((*(column for _, column in MEAN_REPORTS), *LISTING_COLUMNS)))


def snapshot_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw JSON record per aircraft of each readable snapshot."""
    return explode_snapshots(read_table(spark, tables_dir, "snapshots"))


def raw_archive_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the snapshot records as JSON Lines, one folder per snapshot, and read the archive back."""
    out = new_work_dir(spark, "raw_archive")
    write_archive(snapshot_explode(spark, tables_dir), out)
    return read_archive(spark, out)


def flight_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each snapshot record to the position topic under the key ``raw``; returns the landed messages."""
    out = new_work_dir(spark, "flight_topic")
    publish(to_messages(snapshot_explode(spark, tables_dir), FLIGHT_TOPIC, "record"), folder=out)
    return read_published(spark, out)


def emission_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each emission log line to the log topic under the key ``raw``; returns the landed messages."""
    out = new_work_dir(spark, "emission_topic")
    publish(to_messages(emission_records(spark, tables_dir), EMISSION_TOPIC, log_line()), folder=out)
    return read_published(spark, out)


def backfill_emission_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate emissions for all landed observations, write the ``;`` log, and return the log read back."""
    out = new_work_dir(spark, "emission_log")
    write_emission_log(emission_records(spark, tables_dir).select(*LOG_COLUMN_NAMES), out)
    return read_log_records(spark, out)


REPORT_SCHEMA = T.StructType([
    T.StructField("aircraft_type", T.StringType(), True),
    T.StructField("avg_co2_per_pax", T.DoubleType(), True),
])


def report_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the mean-by-aircraft-type report as one headerless CSV file and read it back in line order."""
    out = new_work_dir(spark, "report") + f"/{REPORT_PREFIX}PerAircraft"
    report = average_co2(log_records(spark, tables_dir, "aircraft_type", "co2_per_pax"), "aircraft_type")
    write_report(report, out, report_order("aircraft_type"))
    return read_report(spark, out, REPORT_SCHEMA)


def parse_log_once(spark: SparkSession, lines: DataFrame, out: str, columns: tuple[str, ...]) -> DataFrame:
    """Parse log lines in one pass into ``out/_lines`` and return the given columns of the records, read back.

    The table is partitioned by kind: ``_kind=record`` and ``_kind=reject``.  Records keep the named
    columns, rejects their file, number and unchanged line.
    """
    path = f"{out}/_lines"
    classified = classify_lines(lines.select("log_file", "line_no", "line"))
    kept = classified.where("_kind <> 'skip'").select(
        "_kind", "log_file", "line_no", F.when(F.col("_kind") == "reject", F.col("line")).alias("line"),
        *(c for c in columns if c in LOG_COLUMN_NAMES),
    )
    schema = ", ".join(f"{name} {kind}" for name, kind in kept.drop("_kind").dtypes)
    kept.write.partitionBy("_kind").parquet(path)
    return spark.read.schema(f"{schema}, _kind string").parquet(path).filter(F.col("_kind") == "record").select(*columns)


def run_emission_reports(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Parse an emission log once and write the seven mean reports and three distance listings under ``out``.

    The lines are parsed in one pass (see :func:`parse_log_once`).  The mean reports
    come from one aggregation; the ten report files are written by
    concurrent jobs.  Any existing report path fails the job.  Returns the
    mean reports as (report, group_value, avg_co2_per_pax).
    """
    means_path = f"{out}/_means"
    parsed = parse_log_once(spark, lines, out, REPORT_COLUMNS)

    all_mean_reports(parsed, MEAN_REPORTS).write.parquet(means_path)
    means = spark.read.schema("report string, group_value string, records long, avg_co2_per_pax double").parquet(means_path)

    def mean_report(label: str, column: str):
        report = means.filter(F.col("report") == label).select(F.col("group_value").alias(column), "avg_co2_per_pax")
        return lambda: write_report(report, f"{out}/{REPORT_PREFIX}{label}", report_order(column))

    def listing(label: str, band: str):
        rows = band_records(parsed, band)
        return lambda: write_report(rows, f"{out}/{REPORT_PREFIX}{label}", listing_order(), single_file=False)

    write_reports_concurrently(
        [mean_report(label, column) for label, column in MEAN_REPORTS]
        + [listing(label, band) for label, band in BAND_REPORTS]
    )
    return means.select("report", "group_value", "avg_co2_per_pax")


def emission_log_rejects_of(out: str) -> str:
    """Where :func:`run_emission_reports` keeps the rejected lines of the log it parsed."""
    return f"{out}/_lines/_kind=reject"


def emission_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole report job over the landed emission log lines."""
    return run_emission_reports(
        spark, read_table(spark, tables_dir, "emission_log_lines"), new_work_dir(spark, "emission_reports")
    )


def run_reestimation(
    spark: SparkSession, lines: DataFrame, airports_lookup: DataFrame, fuel_lookup: DataFrame, out: str
) -> DataFrame:
    """Estimate every record of an emission log again, after a correction of a lookup, and write the corrected log.

    The old log stays as it is.  ``out/log`` holds each record once with its new distance, countries and
    measures, ``out/estimates`` the same with file, line number, status and the old CO2 per passenger,
    and the folder of :func:`emission_log_rejects_of` the rejected lines.  Returns the estimates.
    """
    records = parse_log_once(spark, lines, out, ("log_file", "line_no", *LOG_COLUMN_NAMES))
    logged = records.withColumn("logged_co2_per_pax", F.col("co2_per_pax"))
    reestimate(logged, airports_lookup, fuel_lookup).write.parquet(f"{out}/estimates")
    estimates = spark.read.parquet(f"{out}/estimates")
    write_emission_log(estimates.select(*LOG_COLUMN_NAMES), f"{out}/log")
    return estimates.select(
        "log_file", "line_no", "emission_status", "distance_km", "from_country", "to_country",
        "co2_per_pax", "co2_flight_total", "flight_seats", "logged_co2_per_pax",
    )


def reestimate_emission_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed emission log estimated again with the landed lookups."""
    return run_reestimation(
        spark, read_table(spark, tables_dir, "emission_log_lines"), airport_lookup(spark, tables_dir),
        fuel_lookup(spark, tables_dir), new_work_dir(spark, "reestimated_log"),
    )


def run_snapshot_ingest(spark: SparkSession, snapshots: DataFrame, out: str, bootstrap_servers: str | None = None) -> DataFrame:
    """Split snapshots into records, archive them as JSON Lines per snapshot and publish them.

    Each body is parsed once into ``out/_split`` (records and a readable flag);
    from it come ``out/archive`` (JSON Lines per snapshot), ``out/topic``
    (messages, unless Kafka servers are given), ``out/unreadable`` (ids of
    snapshots whose body does not parse or has no aircraft list) and ``out/counts`` (snapshots,
    unreadable ones and records).  Returns the records.
    """
    split_snapshots(snapshots.select("snapshot_id", "body")).write.parquet(f"{out}/_split")
    split = spark.read.parquet(f"{out}/_split")
    unreadable_of(split).write.parquet(f"{out}/unreadable")
    split.agg(
        F.count_if(F.coalesce(F.col("seq"), F.lit(0)) == 0).alias("snapshots"),
        F.count_if(~F.col("readable")).alias("unreadable"), F.count("seq").alias("records"),
    ).write.parquet(f"{out}/counts")
    records = records_of(split)
    write_archive(records, f"{out}/archive")
    publish(to_messages(records, FLIGHT_TOPIC, "record"), folder=f"{out}/topic", bootstrap_servers=bootstrap_servers)
    return records


def ingest_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ingest job over the landed snapshot documents."""
    return run_snapshot_ingest(spark, read_table(spark, tables_dir, "snapshots"), new_work_dir(spark, "ingest"))


def run_legacy_recovery(spark: SparkSession, archives: DataFrame, out: str) -> DataFrame:
    """Recover the records of old comma-joined archive files and rewrite them as JSON Lines.

    Writes ``out/records`` (parquet), ``out/jsonl`` (one folder per archive
    file) and ``out/cut_off`` (per file: objects found, damaged ones skipped and whether
    it was cut off).  Returns (archive_file, seq, record).
    """
    split = split_archives(archives.select("archive_file", "content"))
    split.write.parquet(f"{out}/records")
    split = spark.read.schema(split.schema).parquet(f"{out}/records")
    split.select("archive_file", F.size("records").alias("objects"), "skipped", "cut_off").write.parquet(f"{out}/cut_off")
    records = archive_records(split)
    write_archive(records, f"{out}/jsonl", partition_col="archive_file")
    return records.select("archive_file", "seq", "record")


def legacy_archive_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover the landed legacy archives as JSON Lines records."""
    return run_legacy_recovery(
        spark, read_table(spark, tables_dir, "legacy_archives"), new_work_dir(spark, "legacy_recovery")
    )
