"""Incremental roll-up and running language counts over files that land late."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from pagetally.plans import ingest
from pagetally.sources.files import read_hourly_dumps
from pagetally.streaming import incremental
from tests.dumps import HOURLY_FILES, write_gzip_lines

D1 = dt.date(2024, 1, 1)


def _land(root: str, name: str) -> None:
    write_gzip_lines(os.path.join(root, "2024", "2024-01", name), HOURLY_FILES[name])


def _day_total(df, day):
    return df.where(F.col("view_date") == day).agg(F.sum("view_count")).first()[0]


def test_late_hour_recomputes_its_whole_day(spark, tmp_path):
    landing, base = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)

    def run():
        q = incremental.incremental_rollup(
            spark, landing, f"{base}/table", f"{base}/staging", f"{base}/checkpoint"
        )
        q.awaitTermination()
        assert q.exception() is None
        return incremental.read_incremental_table(spark, f"{base}/table")

    _land(landing, "pageviews-20240101-000000.gz")
    _land(landing, "pageviews-20240102-000000.gz")
    assert _day_total(run(), D1) == 22
    # the second hour of day 1 lands after day 1 was already rolled up
    _land(landing, "pageviews-20240101-010000.gz")
    table = run()
    assert _day_total(table, D1) == 29
    assert _day_total(table, dt.date(2024, 1, 2)) == 22
    # a rerun with nothing new changes nothing
    assert _day_total(run(), D1) == 29

    batch = ingest.rollup_hourly_lines(read_hourly_dumps(spark, landing))
    got = sorted(tuple(r) for r in table.collect())
    assert got == sorted(tuple(r) for r in batch.collect())


def test_running_language_counts_resume_without_double_counting(spark, tmp_path):
    landing, base = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)

    def run():
        q = incremental.streaming_language_counts(
            spark, landing, f"{base}/counts", f"{base}/staging", f"{base}/checkpoint"
        )
        q.awaitTermination()
        assert q.exception() is None
        return incremental.read_language_counts(spark, f"{base}/counts")

    _land(landing, "pageviews-20240101-000000.gz")
    first = {(r.view_date, r.language): r.view_count for r in run().collect()}
    assert first[(D1, "en")] == 9
    _land(landing, "pageviews-20240101-010000.gz")
    _land(landing, "pageviews-20240103-000000.gz")
    second = {(r.view_date, r.language): r.view_count for r in run().collect()}
    assert second[(D1, "en")] == 10
    assert second[(D1, "fr")] == 6
    assert second[(dt.date(2024, 1, 3), "en")] == 9
    assert second[(D1, "co")] == 8


def test_any_arrival_order_gives_the_batch_table(spark, tmp_path):
    names = [n for n in HOURLY_FILES if n.startswith("pageviews-") and n.endswith(".gz")]
    landing, base = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    for name in reversed(sorted(names)):
        _land(landing, name)
        q = incremental.incremental_rollup(spark, landing, f"{base}/table", f"{base}/staging", f"{base}/checkpoint")
        q.awaitTermination()
        assert q.exception() is None
    table = incremental.read_incremental_table(spark, f"{base}/table")
    batch = ingest.rollup_hourly_lines(read_hourly_dumps(spark, landing))
    assert sorted(tuple(r) for r in table.collect()) == sorted(tuple(r) for r in batch.collect())


def test_a_replayed_batch_changes_nothing(spark, tmp_path):
    dumps = str(tmp_path / "dumps")
    for name in ("pageviews-20240101-000000.gz", "pageviews-20240101-010000.gz"):
        _land(dumps, name)
    lines = read_hourly_dumps(spark, dumps)
    first = lines.where(F.col("path").endswith("000000.gz"))
    second = lines.where(F.col("path").endswith("010000.gz"))
    table, staging = str(tmp_path / "table"), str(tmp_path / "staging")
    incremental.rollup_batch(spark, first, 0, table, staging)
    incremental.rollup_batch(spark, second, 1, table, staging)
    once = sorted(tuple(r) for r in incremental.read_incremental_table(spark, table).collect())
    # the last batch runs again, as after a stop between its writes and its commit
    incremental.rollup_batch(spark, second, 1, table, staging)
    again = sorted(tuple(r) for r in incremental.read_incremental_table(spark, table).collect())
    assert once == again
    assert _day_total(incremental.read_incremental_table(spark, table), D1) == 29
