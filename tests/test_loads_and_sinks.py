"""Daily-file loads, resumable loads, merges and the file sinks."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from pagetally import jobs
from pagetally.plans import daily_load, ingest
from pagetally.sinks import results
from tests.conftest import as_bag


def _bag(df, *cols):
    return as_bag(df.select(*cols).collect())


def test_loaded_plus_rejected_lines_account_for_every_line(spark, sf001):
    lines = jobs.daily_lines(spark, sf001)
    ledger = daily_load.load_ledger(lines).collect()
    daily = lines.where(F.col("path").rlike(r"aggregateviews-[0-9]{8}(\.gz)?$"))
    assert sum(r.n_loaded + r.n_rejected for r in ledger) == daily.count()
    assert sum(r.n_loaded for r in ledger) == daily_load.valid_daily_rows(lines).count()
    assert sum(r.n_rejected for r in ledger) == daily_load.quarantine_bad_rows(lines).count()
    assert {r.status for r in ledger} <= {"success", "failure"}
    assert not any(os.path.basename(r.path) == "rate_file.csv" for r in ledger)


def test_reloading_the_same_files_gives_the_same_table(spark, sf001, tmp_path):
    lines = jobs.daily_lines(spark, sf001)
    paths = [str(tmp_path / p) for p in ("t", "q", "l")]
    first = _bag(daily_load.load_daily_files(spark, lines, *paths), "*")
    second = _bag(daily_load.load_daily_files(spark, lines, *paths), "*")
    assert first == second
    assert daily_load.read_ledger(spark, paths[2]).count() == len(daily_load.daily_file_paths(lines))


def test_resumed_load_equals_one_uninterrupted_load(spark, sf001, tmp_path):
    lines = jobs.daily_lines(spark, sf001)
    whole = _bag(daily_load.load_daily_files(spark, lines, *[str(tmp_path / f"w{p}") for p in "tql"]), "*")
    table, quarantine, ledger = (str(tmp_path / f"r{p}") for p in "tql")
    # a first run that finishes two files
    daily_load.resume_daily_load(spark, lines, table, quarantine, ledger, files_per_run=2, max_runs=1)
    # a run stopped half way: some rows of the next file are written, no ledger entry
    pending = [p for p in daily_load.daily_file_paths(lines) if p not in daily_load.finished_files(spark, ledger)]
    partial = daily_load.classify_daily_lines(lines.where(F.col("path") == pending[0]).limit(50))
    partial.where("reason is null").select(
        "view_date", "language", "page_name", "view_count", F.lit("load-9").alias("load")
    ).write.mode("append").partitionBy("view_date", "load").parquet(table)
    resumed = daily_load.resume_daily_load(spark, lines, table, quarantine, ledger, files_per_run=3)
    assert _bag(resumed, "*") == whole
    assert daily_load.read_ledger(spark, ledger).count() == len(daily_load.daily_file_paths(lines))


def test_merging_the_same_updates_twice_changes_nothing(spark, sf001):
    pv = jobs.daily_views(spark, sf001)
    lines = jobs.daily_lines(spark, sf001)
    once = daily_load.upsert_daily_rows(pv, lines)
    twice = daily_load.upsert_daily_rows(once, lines)
    assert _bag(once, "*") == _bag(twice, "*")


def test_title_keyed_load_keeps_one_row_per_day_and_title(spark, sf001):
    rows = daily_load.title_keyed_rows(jobs.daily_lines(spark, sf001))
    assert rows.count() == rows.select("view_date", "page_name").distinct().count()
    valid = daily_load.valid_daily_rows(jobs.daily_lines(spark, sf001))
    assert rows.count() == valid.select("view_date", "page_name").distinct().count()


def test_results_expire_an_hour_after_writing(spark, tmp_path):
    now = dt.datetime(2024, 3, 1, 0, 0)
    df = spark.createDataFrame([("A", 3), ("B", 4)], "page_name string, total bigint")
    path = str(tmp_path / "ttl")
    results.write_with_ttl(df, path, now)
    assert results.read_live(spark, path, now + dt.timedelta(minutes=59)).count() == 2
    assert results.read_live(spark, path, now + dt.timedelta(hours=1)).count() == 0
    kept = results.purge_expired(spark, path, now + dt.timedelta(hours=2), str(tmp_path / "ttl2"))
    assert kept.count() == 0
    stamps = {r.expires_at for r in spark.read.parquet(path).collect()}
    assert stamps == {dt.datetime(2024, 3, 1, 1, 0)}


def test_replace_result_table_drops_earlier_rows(spark, tmp_path):
    a = spark.createDataFrame([("x", 1)], "page_name string, view_count bigint")
    b = spark.createDataFrame([("y", 2), ("z", 3)], "page_name string, view_count bigint")
    results.replace_result_table(a, "result_under_test", str(tmp_path / "r1"))
    back = results.replace_result_table(b, "result_under_test", str(tmp_path / "r2"))
    assert sorted(r.page_name for r in back.collect()) == ["y", "z"]
    assert sorted(r.page_name for r in spark.table("result_under_test").collect()) == ["y", "z"]


def test_typed_rows_append_under_the_declared_schema(spark, tmp_path):
    # made-up records in the shape of the typed-row examples
    when = dt.datetime(2024, 1, 1, 12, 0)
    rows = [
        ("x", when, 1.5, ["a", "b", "c"], {"k": "v"}),
        ("y", when, 5.9722e24, [], {}),
        ("z", None, None, None, None),
    ]
    path = str(tmp_path / "typed")
    results.append_typed_rows(spark, rows, jobs.TYPED_ROW, path)
    back = results.append_typed_rows(spark, rows[:1], jobs.TYPED_ROW, path)
    assert back.schema == jobs.TYPED_ROW
    assert back.count() == 4
    assert {r.key for r in back.collect()} == {"x", "y", "z"}
