"""The command line runner lists plans and runs one to a file."""

from contrail.__main__ import main
from contrail.catalog import plans


def test_run_writes_output(spark, small_tables, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "flight_emissions:" in capsys.readouterr().out
    out = str(tmp_path / "by_airline")
    assert main(["run", "co2_by_airline", small_tables, "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("operated_by").distinct().count()
