"""The command line runs jobs by name with parameters."""

from grantline.__main__ import jobs, main

from golden import write_raw


def test_run_writes_a_job(spark, tmp_path):
    raw = write_raw(spark, str(tmp_path / "raw"))
    out = str(tmp_path / "out")
    main(["run", "top_inventors", raw, "--param", "n=2", "--out", out])
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [("Ann Lee", "US", 3), ("Ken Ito", "JP", 2)]
    main(["load", raw, str(tmp_path / "warehouse")])
    main(["run", "summary_totals", str(tmp_path / "warehouse"), "--out", str(tmp_path / "totals")])
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "totals")).collect()] == [(5, 4, 3, 11)]
