"""Great-circle distance: fixed cases and laws."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contrail.functions import whole_km

CASES = [
    ((0.0, 0.0), (0.0, 1.0), 111),           # one degree
    ((0.0, 0.0), (0.0, 90.0), 10000),        # 10000.8 truncated
    ((0.0, 179.5), (0.0, -179.5), 111),      # across the antimeridian
    ((40.4719, -3.5626), (41.2971, 2.0785), 482),
    ((51.4706, -0.4619), (40.6398, -73.7789), 5535),
    ((8.0, 0.0), (8.0, 0.0), 0),             # cosine rounds above 1
    ((8.0, 0.0), (-8.0, 180.0), 20001),      # antipodes
]


def _km(spark, pairs):
    rows = [(i, a[0], a[1], b[0], b[1]) for i, (a, b) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "i int, lat1 double, lon1 double, lat2 double, lon2 double")
    out = df.select("i", whole_km(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2")).alias("km"))
    return [r.km for r in out.orderBy("i").collect()]


def test_fixed_distances(spark):
    assert _km(spark, [(a, b) for a, b, _ in CASES]) == [km for _, _, km in CASES]


def test_null_coordinates_stay_null(spark):
    df = spark.createDataFrame([(None, 0.0, 1.0, 1.0)], "lat1 double, lon1 double, lat2 double, lon2 double")
    (km,) = df.select(whole_km(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"))).first()
    assert km is None


points = st.tuples(st.floats(-90, 90), st.floats(-180, 180))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(points, points), min_size=50, max_size=50))
def test_symmetric_and_bounded(spark, pairs):
    there = _km(spark, pairs)
    back = _km(spark, [(b, a) for a, b in pairs])
    assert there == back
    assert all(0 <= km <= 20001 for km in there)
    assert _km(spark, [(a, a) for a, _ in pairs]) == [0] * len(pairs)


@pytest.mark.parametrize("lat", [-89.5, -45.0, 0.0, 33.3, 89.9])
def test_identical_points_give_zero(spark, lat):
    assert _km(spark, [((lat, 12.5), (lat, 12.5))]) == [0]
