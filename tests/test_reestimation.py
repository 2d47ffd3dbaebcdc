"""Estimating a logged record again: the same lookups change nothing, corrected ones only what they touch."""

from pyspark.sql import functions as F

from contrail.operators.log_lines import log_line
from contrail.plans.common import airport_lookup, emission_records, fuel_lookup
from contrail.plans.jobs import emission_log_rejects_of, run_reestimation, run_snapshot_ingest
from contrail.schemas import LOG_COLUMN_NAMES
from contrail.sources.emission_log import read_log_records, scan_emission_log

MEASURES = ("distance_km", "from_country", "to_country", "co2_per_pax", "co2_flight_total", "flight_seats")


def _log(records):
    lines = records.select(F.lit("emissions_1.csv").alias("log_file"), log_line().alias("line")).withColumn("line_no", F.monotonically_increasing_id().cast("int"))
    return lines.select("log_file", "line_no", "line")


def test_same_lookups_give_the_same_estimates(spark, small_tables, tmp_path):
    airports, fuel = airport_lookup(spark, small_tables), fuel_lookup(spark, small_tables)
    records = emission_records(spark, small_tables).coalesce(1)
    lines = _log(records).union(spark.sql("select 'emissions_1.csv', -1, 'junk;line'")).cache()
    again = run_reestimation(spark, lines, airports, fuel, str(tmp_path / "a"))
    logged = scan_emission_log(lines).select("log_file", "line_no", *MEASURES)
    assert again.select("log_file", "line_no", *MEASURES).exceptAll(logged).isEmpty() and again.count() == logged.count() > 0
    assert again.where("not logged_co2_per_pax <=> co2_per_pax").isEmpty()
    assert [r.line for r in spark.read.parquet(emission_log_rejects_of(str(tmp_path / "a"))).collect()] == ["junk;line"]
    written = read_log_records(spark, str(tmp_path / "a" / "log"))
    assert written.exceptAll(scan_emission_log(lines).select(*LOG_COLUMN_NAMES)).isEmpty() and written.count() == again.count()


def test_a_corrected_lookup_changes_what_it_prices(spark, small_tables, tmp_path):
    airports, fuel = airport_lookup(spark, small_tables), fuel_lookup(spark, small_tables)
    lines = spark.read.parquet(f"{small_tables}/emission_log_lines.parquet")
    before = run_reestimation(spark, lines, airports, fuel, str(tmp_path / "a"))
    doubled = fuel.withColumn("fuel_kg_per_km", 2 * F.col("fuel_kg_per_km"))
    after = run_reestimation(spark, lines, airports, doubled, str(tmp_path / "b"))
    both = before.alias("x").join(after.alias("y"), ["log_file", "line_no"])
    ok = both.where("x.emission_status = 'ok'")
    assert ok.count() > 0 and ok.where("abs(y.co2_per_pax - 2 * x.co2_per_pax) > 1e-9").isEmpty()
    assert both.where("x.emission_status <> y.emission_status or x.logged_co2_per_pax <> y.logged_co2_per_pax").isEmpty()


def test_unreadable_snapshots_are_counted(spark, tmp_path):
    # Invented bodies: two aircraft, an empty list, a cut-off document and one without a list.
    bodies = [(1, '{"acList":[{"Id":1},{"Id":2}]}'), (2, '{"acList":[]}'), (3, '{"acList":[{"Id"'), (4, "{}")]
    run_snapshot_ingest(spark, spark.createDataFrame(bodies, "snapshot_id long, body string"), str(tmp_path / "out"))
    assert tuple(spark.read.parquet(str(tmp_path / "out" / "counts")).first()) == (4, 2, 2)
