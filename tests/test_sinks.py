"""Message framing, archives and topic folders."""

import json

from pyspark.sql import functions as F

from contrail.settings import FLIGHT_TOPIC
from contrail.sinks.archive import read_archive, write_archive
from contrail.sinks.messages import publish, read_published, to_messages


def _records(spark):
    # Invented aircraft records.
    rows = [(7, 0, '{"Id":1,"Icao":"ABC123"}'), (7, 1, '{"Id":2,"Icao":"DEF456"}'), (8, 0, '{"Id":1,"Icao":"ABC123"}')]
    return spark.createDataFrame(rows, "snapshot_id long, seq int, record string")


def test_constant_key_and_key_column(spark):
    records = _records(spark).withColumn("icao", F.get_json_object("record", "$.Icao"))
    constant = to_messages(records, FLIGHT_TOPIC, "record").collect()
    assert {(m.topic, m.key) for m in constant} == {(FLIGHT_TOPIC, "raw")}
    keyed = to_messages(records, FLIGHT_TOPIC, "record", key_col="icao").collect()
    assert sorted(m.key for m in keyed) == ["ABC123", "ABC123", "DEF456"]


def test_topic_folder_and_archive_round_trip(spark, tmp_path):
    records = _records(spark)
    publish(to_messages(records, FLIGHT_TOPIC, "record"), folder=str(tmp_path / "topic"))
    landed = read_published(spark, str(tmp_path / "topic")).collect()
    assert sorted(m.value for m in landed) == sorted(r.record for r in records.collect())
    write_archive(records, str(tmp_path / "archive"))
    back = read_archive(spark, str(tmp_path / "archive")).collect()
    assert sorted((r.snapshot_id, json.dumps(json.loads(r.record))) for r in back) == sorted(
        (r.snapshot_id, json.dumps(json.loads(r.record))) for r in records.collect()
    )
    assert {p.name for p in (tmp_path / "archive").iterdir() if p.is_dir()} == {"snapshot_id=7", "snapshot_id=8"}
