"""Aircraft near a point: the latitude band never drops a row that a full scan keeps."""

import math

import pytest

from contrail.plans.telemetry import within_radius


def _km(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    c = math.sin(p1) * math.sin(p2) + math.cos(p1) * math.cos(p2) * math.cos(math.radians(lon1) - math.radians(lon2))
    return 60 * 1.852 * math.degrees(math.acos(max(-1.0, min(1.0, c))))


@pytest.mark.parametrize(
    "lat, lon, min_km, max_km",
    [(40.416775, -3.703790, 0, 100), (-35.0, 179.9, 0, 2500), (88.0, 10.0, 0, 1500), (0.0, 0.0, 500, 3000)],
)
def test_matches_full_scan(spark, data_root, lat, lon, min_km, max_km):
    obs = spark.read.parquet(f"{data_root}/sf0.01/observations.parquet").select(
        "snapshot_id", "seq", "aircraft_id", "latitude", "longitude"
    )
    got = sorted((r.snapshot_id, r.seq, r.aircraft_id) for r in within_radius(obs, lat, lon, min_km, max_km).collect())
    expected = sorted(
        (r.snapshot_id, r.seq, r.aircraft_id)
        for r in obs.collect()
        if r.latitude is not None and r.longitude is not None
        and min_km - 1e-6 <= _km(r.latitude, r.longitude, lat, lon) <= max_km + 1e-6
    )
    assert len(got) == len(expected)
    assert got == expected
