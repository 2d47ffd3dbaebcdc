"""Reports: band edges, destination country, operator grouping, order and report files."""

import pytest
from pyspark.sql import functions as F

from contrail.plans.reports import (
    MEAN_REPORTS,
    all_mean_reports,
    average_co2,
    band_listing,
    band_summary,
    co2_by_airline,
    distance_band,
)
from contrail.schemas import LOG_SCHEMA
from contrail.sinks.reports import read_report, write_report
from contrail.plans.jobs import REPORT_SCHEMA, run_emission_reports
from contrail.sources.emission_log import emission_log_rejects


def _record(call, op, icao, frm, to, km, co2, from_country="A", to_country="B", ac_type="T1"):
    return (call, op, icao, "C", frm, to, km, ac_type, "M", "2", "2000", from_country, to_country, co2, co2 * 100,
            100.0 if co2 else 0.0)


def test_band_edges(spark):
    df = spark.createDataFrame([(0,), (700,), (701,), (3000,), (3001,), (None,)], "distance_km int")
    bands = [r.b for r in df.select(distance_band(F.col("distance_km")).alias("b")).collect()]
    assert bands == ["local", "local", "medium", "medium", "large", None]


def test_destination_country_report_uses_destination(spark):
    df = spark.createDataFrame([_record("X1", "Op", "OP", "EGLL", "KJFK", 5535, 0.3, "GB", "US")], LOG_SCHEMA)
    means = {(r.report, r.group_value) for r in all_mean_reports(df).collect()}
    assert ("FromCountry", "GB") in means and ("ToCountry", "US") in means
    assert ("ToCountry", "GB") not in means


def test_operator_name_is_the_key(spark):
    rows = [
        _record("a", "Air One", "AO1", "P", "Q", 100, 0.2),
        _record("b", "Air One", "AO2", "P", "Q", 100, 0.4),
        _record("c", "Air One ", "AO1", "P", "Q", 100, 0.6),
        _record("d", None, None, "P", "Q", 0, 0.0),
    ]
    df = spark.createDataFrame(rows, LOG_SCHEMA)
    out = average_co2(df, "operated_by").orderBy(F.col("operated_by").asc_nulls_first()).collect()
    assert [r.operated_by for r in out] == [None, "Air One", "Air One "]
    assert out[1].avg_co2_per_pax == pytest.approx(0.3)
    assert out[0].avg_co2_per_pax == 0.0
    only = {r.operated_by: r.avg_co2_per_pax for r in average_co2(df, "operated_by", only_estimated=True).collect()}
    assert None not in only


def test_bands_split_the_records(spark):
    rows = [_record(str(i), "Op", "OP", "P", "Q", km, 0.1 * (i % 4)) for i, km in enumerate([0, 5, 700, 701, 2999, 3000, 3001, 9000])]
    rows.append(_record("n", "Op", "OP", "P", "Q", None, 0.1))
    df = spark.createDataFrame(rows, LOG_SCHEMA)
    sizes = {b: band_listing(df, b).count() for b in ("local", "medium", "large")}
    assert sizes == {"local": 3, "medium": 3, "large": 2}
    summary = {r.band: r.records for r in band_summary(df).collect()}
    assert summary == sizes
    listing = band_listing(df, "local").collect()
    assert [r.co2_per_pax for r in listing] == sorted(r.co2_per_pax for r in listing)


def test_report_file_is_sorted_single_and_refuses_existing_path(spark, tmp_path):
    rows = [_record(str(i), "Op", "OP", "P", "Q", 10, 0.1 * i, ac_type=t) for i, t in enumerate(["B", None, "a,b", "A"])]
    df = spark.createDataFrame(rows, LOG_SCHEMA).repartition(4)
    path = str(tmp_path / "CO2PerPax_PerAircraft")
    write_report(average_co2(df, "aircraft_type"), path, [F.col("aircraft_type").asc_nulls_first()])
    parts = [p for p in (tmp_path / "CO2PerPax_PerAircraft").iterdir() if p.name.startswith("part-")]
    assert len(parts) == 1
    back = read_report(spark, path, REPORT_SCHEMA).collect()
    assert [r.aircraft_type for r in back] == [None, "A", "B", "a,b"]
    assert [r.line_no for r in back] == [1, 2, 3, 4]
    with pytest.raises(Exception):
        write_report(average_co2(df, "aircraft_type"), path, [F.col("aircraft_type").asc_nulls_first()])
    assert [r.aircraft_type for r in read_report(spark, path, REPORT_SCHEMA).collect()] == [None, "A", "B", "a,b"]


def test_report_job_writes_ten_reports(spark, data_root, tmp_path):
    lines = spark.read.parquet(f"{data_root}/sf0.01/emission_log_lines.parquet")
    out = str(tmp_path / "reports")
    means = run_emission_reports(spark, lines, out)
    names = {p.name for p in (tmp_path / "reports").iterdir()}
    for label, _ in MEAN_REPORTS:
        assert f"CO2PerPax_{label}" in names
    for label in ("DistanceLocal", "DistanceMedium", "DistanceLarge"):
        assert f"CO2PerPax_{label}" in names
    assert "_lines" in names
    expected_rejects = emission_log_rejects(lines).count()
    reject_dir = tmp_path / "reports" / "_lines" / "_kind=reject"
    landed = spark.read.parquet(str(reject_dir)).count() if reject_dir.exists() else 0
    assert landed == expected_rejects
    assert {r.report for r in means.select("report").distinct().collect()} == {l for l, _ in MEAN_REPORTS}
    with pytest.raises(Exception):
        run_emission_reports(spark, lines, out)


def test_report_text_survives_the_file(spark, tmp_path):
    # Invented group names that differ only in white space, or hold separators.
    names = ["W18H", "W18H ", " W18H", "a\nb", 'say "hi", twice', "c\td"]
    report = spark.createDataFrame([(n, 1.0) for n in names], REPORT_SCHEMA)
    write_report(report, str(tmp_path / "report"), [F.col("aircraft_type")])
    assert [r.aircraft_type for r in read_report(spark, str(tmp_path / "report"), REPORT_SCHEMA).collect()] == sorted(names)


def test_reports_read_and_build_only_their_columns(spark, small_tables, capsys):
    co2_by_airline(spark, small_tables).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<line:string>" in plan
    assert "Output [2]: [operated_by" in plan and "AS airline_country" not in plan
