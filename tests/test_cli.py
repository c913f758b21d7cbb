"""The command-line runner passes typed parameters to a job and writes its result."""

from __future__ import annotations

from pagetally.__main__ import main


def test_runner_writes_a_job_result(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    assert main(["language_totals", sf001, "--days", "2024-01-08,2024-01-09", "--presence", "any", "--out", out]) == 0
    back = spark.read.parquet(out)
    assert back.columns == ["language", "total"]
    assert back.count() > 0
