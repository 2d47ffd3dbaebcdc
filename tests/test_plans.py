"""Physical plans: lookups are broadcast, no Python runs per row, filters reach the scan."""

import contextlib
import io
import re

from contrail.plans import telemetry
from contrail.plans.common import airport_lookup, fuel_lookup, log_records
from contrail.plans.reports import all_mean_reports
from contrail.schemas import MESSAGE_SCHEMA, OBSERVATION_SCHEMA, SNAPSHOT_TABLE_SCHEMA
from contrail.sources.emission_log import scan_emission_log
from contrail.sources.snapshots import explode_snapshots
from contrail.streaming.enrich import Lookups, message_records


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_near_point_prunes_columns_and_pushes_latitude_band(spark, small_tables):
    plan = _plan(telemetry.flights_near_point(spark, small_tables))
    assert "GreaterThanOrEqual(latitude," in plan and "LessThanOrEqual(latitude," in plan
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "from_raw" not in read_schema


def test_all_mean_reports_take_one_shuffle(spark, small_tables):
    plan = _plan(all_mean_reports(log_records(spark, small_tables)))
    exchanges = [line for line in plan.splitlines() if re.match(r"^\(\d+\) Exchange", line)]
    assert len(exchanges) == 1 and "hashpartitioning" in plan
    assert "EvalPython" not in plan


def test_declared_table_schemas_match_the_landed_tables(spark, small_tables):
    for name, schema in (("feed_messages", MESSAGE_SCHEMA), ("observations", OBSERVATION_SCHEMA), ("snapshots", SNAPSHOT_TABLE_SCHEMA)):
        landed = spark.read.parquet(f"{small_tables}/{name}.parquet").schema
        assert [(f.name, f.dataType) for f in landed.fields] == [(f.name, f.dataType) for f in schema.fields]


def test_each_message_body_and_line_is_parsed_once(spark, small_tables):
    lookups = Lookups.load(airport_lookup(spark, small_tables), fuel_lookup(spark, small_tables))
    messages = spark.read.parquet(f"{small_tables}/feed_messages.parquet")
    # Besides, texts that the first pass may have changed are read again, within a condition.
    once_more = "THEN transform(array(from_json("
    plan = _plan(message_records(messages, lookups))
    assert plan.count("from_json(") - plan.count(once_more) == 1 == plan.count(once_more)
    snapshots = spark.read.parquet(f"{small_tables}/snapshots.parquet")
    plan = _plan(explode_snapshots(snapshots))
    assert plan.count("from_json(") - plan.count("THEN transform(transform(array(from_json(") == 1
    lines = spark.read.parquet(f"{small_tables}/emission_log_lines.parquet")
    assert _plan(scan_emission_log(lines)).count("regexp_extract_all(") == 1
