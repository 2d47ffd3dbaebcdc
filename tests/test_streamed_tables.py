"""Jobs that keep a table up to date over the position stream: late, repeated and reordered messages, and restarts."""

import json

from pyspark.sql import functions as F

from contrail.plans.common import airport_lookup, fuel_lookup
from contrail.schemas import LANDED_POSITION_SCHEMA, MESSAGE_SCHEMA
from contrail.streaming.enrich import Lookups, message_records
from contrail.streaming.hourly import HourlyEmissionJob, allowed_delay
from contrail.streaming.positions import PositionLandingJob

RUN_TO_END = {"availableNow": True}


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def _run(spark, start, parts, folder):
    """Feed the parts one after another, each after a restart, one file per batch."""
    for part in parts:
        part.repartition(2).write.mode("append").parquet(f"{folder}/landing")
        stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/landing")
        start(stream, f"{folder}/checkpoint", RUN_TO_END).awaitTermination()


def test_each_position_lands_once(spark, small_tables, tmp_path):
    messages = spark.read.parquet(f"{small_tables}/feed_messages.parquet")
    # Invented messages: a copy that differs in the last column only, and odd times.
    odd = ['{"Id":1,"Gnd":true,"PosTime":1777900000000}', '{"Id":1,"Gnd":false,"PosTime":1777900000000}', '{"Id":1,"PosTime":"1777900000000"}',
           '{"Id":1,"PosTime":1.5}', '{"Id":1,"PosTime":9000000000000000000}', '{"Id":2,"Gnd":1,"PosTime":-1}', "{}", "EOF", "junk"]
    more = spark.createDataFrame([(i, None, None, None, None, v, None) for i, v in enumerate(odd * 2)], MESSAGE_SCHEMA)
    out = str(tmp_path / "out")
    late = messages.where("msg_id % 3 = 0")
    _run(spark, lambda *a: PositionLandingJob(spark, out).start(*a), [messages.where("msg_id % 3 <> 0").union(more), late.union(more), messages], tmp_path)
    landed = PositionLandingJob(spark, out).positions()
    assert landed.schema == LANDED_POSITION_SCHEMA

    values = set()
    for row in messages.union(more).select("value").collect():
        try:
            m = json.loads(row.value)
        except (TypeError, ValueError):
            continue
        text = lambda k: None if m.get(k) is None else str(m[k])
        number = lambda k: m[k] if isinstance(m.get(k), (int, float)) and not isinstance(m[k], bool) else None
        time = m.get("PosTime") if isinstance(m.get("PosTime"), int) and m["PosTime"] < 1e15 else None
        values.add((number("Id"), *map(text, ("Icao", "Reg", "Call", "From", "To", "Type", "Mdl", "Man", "Op", "OpIcao", "Cou", "Engines", "Year")),
                    *map(number, ("Lat", "Long", "Alt", "Spd")), m.get("Gnd") if isinstance(m.get("Gnd"), bool) else None, time))
    found = landed.withColumn("position_time", F.unix_millis("position_time")).drop("position_date").collect()
    assert len(found) == len(values) and {tuple(r) for r in found} == values
    assert landed.where("position_date <> to_date(position_time) or isnull(position_date) <> isnull(position_time)").isEmpty()
    rejected = {r.value for r in spark.read.parquet(f"{out}/rejects").collect()}
    assert "junk" in rejected and "EOF" not in rejected


def test_hours_of_operators_whatever_the_order(spark, small_tables, tmp_path):
    messages = spark.read.parquet(f"{small_tables}/feed_messages.parquet")
    lookups = Lookups.load(airport_lookup(spark, small_tables), fuel_lookup(spark, small_tables))
    delay = allowed_delay(spark.read.parquet(f"{small_tables}/observations.parquet"))
    assert 0 < delay < 7 * 86400
    out = str(tmp_path / "out")
    start = lambda *a: HourlyEmissionJob(spark, lookups, out, delay).start(*a)
    # The newest messages come first, so that most hours are closed when the others arrive; some come twice.
    newest_first = [messages.where("msg_id > 200"), messages.where("msg_id between 100 and 200"), messages.where("msg_id < 100"), messages.where("msg_id > 240")]
    _run(spark, start, newest_first, tmp_path)
    got = {(r.hour_start, r.operated_by_icao): r for r in HourlyEmissionJob(spark, lookups, out, delay).totals().collect()}

    everything = newest_first[0].union(newest_first[1]).union(newest_first[2]).union(newest_first[3])
    expected, flights = {}, {}
    for r in message_records(everything, lookups, keep=("flight_id", "position_ms")).withColumn(
        "hour", F.expr("date_trunc('hour', timestamp_millis(position_ms))")
    ).collect():
        key = (r.hour, r.operated_by_icao)
        expected[key] = expected.get(key, 0) + 1
        if r.emission_status == "ok":
            own = flights.setdefault(key, {})
            flight = (r.flight_id, r.from_airport, r.to_airport)
            own[flight] = max(own.get(flight, 0), r.co2_flight_total)
    assert {k: r.records for k, r in got.items()} == expected
    for key, row in got.items():
        own = flights.get(key, {})
        assert row.flights == len(own) and abs(row.co2_flight_total - sum(own.values())) < 1e-6
    kept = [spark.read.parquet(f"{out}/state/slot={i}").select("hour_start").distinct().count() for i in range(2)]
    assert max(kept) < len({k[0] for k in expected}), "old hours leave the state"
