from tidemark.__main__ import job_names, main


def test_job_list_covers_the_jobs():
    names = job_names()
    assert "economic_dashboard" in names and "stream_latest_values" in names
    assert all(not n.startswith("_") for n in names)


def test_cli_runs_a_job(spark, sf_dir, tmp_path):
    out = str(tmp_path / "stats")
    assert main(["series_stats", sf_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).columns == ["series_id", "n", "mean", "stddev"]
