"""The command-line runner finds every job and writes results."""

from footfall.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "rank_locations_by_day" in out and "full_refresh" in out
    assert len(available_jobs()) >= 85


def test_runs_a_job_to_parquet(spark, sf001, tmp_path):
    out = tmp_path / "o"
    assert main(["derive_day_type", sf001, "--output", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() > 0
