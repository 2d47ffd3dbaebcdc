"""The broadcast guard measures rows and bytes and falls back to a shuffled join beyond them."""

import contextlib
import io

from contrail.operators.lookup_join import bounded_broadcast, measure


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_measure(spark):
    df = spark.createDataFrame([("ab", 1.0), ("cdef", None), (None, 2.0)], "k string, v double")
    assert measure(df) == (3, 2 + 4 + 0 + 3 * 8)


def test_broadcast_only_within_bounds(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(1000).selectExpr("cast(id % 10 as string) as k")
        lookup = spark.createDataFrame([(str(i), i) for i in range(10)], "k string, n int")
        small = facts.join(bounded_broadcast(lookup), "k", "left")
        assert "BroadcastHashJoin" in _plan(small)
        too_many = facts.join(bounded_broadcast(lookup, max_rows=5), "k", "left")
        assert "BroadcastHashJoin" not in _plan(too_many)
        too_big = facts.join(bounded_broadcast(lookup, max_bytes=10), "k", "left")
        assert "BroadcastHashJoin" not in _plan(too_big)
        assert sorted(map(tuple, too_big.collect())) == sorted(map(tuple, small.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
