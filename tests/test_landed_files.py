"""Complete days, scheduled updates and running totals over files that land in any order."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pagetally.__main__ import main
from pagetally.plans import ingest, landed_files, running_totals
from pagetally.schemas import DAILY_VIEWS
from tests.dumps import write_gzip_lines

DAY = dt.date(2024, 1, 1)


def land(root, hour: int, lines: list[str], day: int = 1, minute: int = 0) -> None:
    name = os.path.join(str(root), f"pageviews-202401{day:02d}-{hour:02d}{minute:02d}00.gz")
    write_gzip_lines(name, lines)
    landed = dt.datetime(2024, 1, day, hour, 30, tzinfo=dt.timezone.utc).timestamp()
    os.utime(name, (landed, landed))


def test_days_are_published_when_complete_and_again_after_a_late_file(spark, tmp_path):
    dumps, out = tmp_path / "dumps", str(tmp_path / "published")
    args = ["publish_complete_days", str(dumps), "--published", out, "--state", str(tmp_path / "state"),
            "--checkpoint", str(tmp_path / "checkpoint"), "--k", "2"]

    def run() -> list[tuple]:
        assert main(args) == 0
        return sorted(tuple(r) for r in landed_files.read_published(spark, out).collect())

    for hour in range(23):
        # hour 5 has no line at all and hour 6 no valid one; both count as landed
        land(dumps, hour, {5: [], 6: ["en Broken n/a 0"]}.get(hour, ["en A 2 0", "de B 1 0", "en.m C 1 0"]))
    land(dumps, 3, ["en A 100 0"], day=2)
    assert run() == []
    land(dumps, 23, ["en A 2 0", "fr D 22 0"])
    at = dt.datetime(2024, 1, 1, 23, 30)
    assert run() == [(DAY, 1, "en", "A", 44, at), (DAY, 2, "fr", "D", 22, at)]
    assert run() == run()
    land(dumps, 7, ["de B 30 0"], minute=10)
    assert run() == [(DAY, 1, "de", "B", 51, at), (DAY, 2, "en", "A", 44, at)]


def test_publishing_keeps_each_line_once_however_many_batches_touch_its_day(spark, tmp_path):
    dumps, out, state = tmp_path / "dumps", str(tmp_path / "published"), tmp_path / "state"

    def take(batch: int, hours: range) -> None:
        names = [f"pageviews-20240101-{hour:02d}0000.gz" for hour in hours]
        files = landed_files.listed_dumps(spark, str(dumps)).where(F.substring_index("path", "/", -1).isin(names))
        landed_files.publish_batch(spark, files, batch, landed_files.lines_of_files(spark), out, str(state), k=1)

    def kept() -> int:
        parts = [p for p in state.rglob("*.parquet") if "files" not in p.relative_to(state).parts]
        return sum(pq.read_metadata(p).num_rows for p in parts)

    for hour in range(24):
        land(dumps, hour, [f"en Page_{hour} 1 0", "en A 2 0"])
    take(0, range(8))
    take(1, range(8, 16))
    assert kept() == 32 and landed_files.read_published(spark, out).isEmpty()
    take(2, range(16, 24))
    take(2, range(16, 24))  # the last batch runs again, as after a stop
    assert kept() == 48
    assert [tuple(r)[:5] for r in landed_files.read_published(spark, out).collect()] == [(DAY, 1, "en", "A", 48)]


def test_scheduled_updates_log_each_day_once(spark, tmp_path):
    dumps, table, log = tmp_path / "dumps", str(tmp_path / "table"), str(tmp_path / "log")

    def run(hour: int) -> list[tuple]:
        args = ["nightly_update", str(dumps), "--table", table, "--log", log, "--state", str(tmp_path / "state")]
        assert main([*args, "--run_at", f"2024-01-02T{hour:02d}:00:00+00:00"]) == 0
        return sorted(tuple(r)[1:] for r in landed_files.read_update_log(spark, log).collect())

    land(dumps, 0, ["en A 2 0", "en B 1 0"])
    land(dumps, 1, ["en A 3 0"])
    first = [(DAY, 2, 2, 0, 6)]
    assert run(1) == first == run(1)
    land(dumps, 1, ["en A 4 0"], day=2)
    land(dumps, 2, ["en C 5 0"])
    land(dumps, 20, ["en C 5 0"], day=2)  # lands after the run
    second = [*first, (DAY, 1, 3, 6, 11), (dt.date(2024, 1, 2), 1, 1, 0, 4)]
    assert run(5) == sorted(second)
    rows = ingest.read_daily_table(spark, table).collect()
    assert sorted(tuple(r)[1:] for r in rows if r.view_date == DAY) == [("en", "A", 5), ("en", "B", 1), ("en", "C", 5)]


def test_many_batches_leave_a_fixed_number_of_copies(spark, tmp_path):
    path = str(tmp_path / "state")
    sums = lambda n: spark.createDataFrame([(DAY, "en", f"T{n % 3}", 1), (DAY, "de", "X", n)], DAILY_VIEWS)
    for n in range(24):
        running_totals.add_batch(spark, sums(n), n, path)
    # the last batch runs again after a stop
    running_totals.add_batch(spark, sums(23), 23, path)
    found = running_totals.day_totals(spark, path, DAILY_VIEWS, [DAY], 23).collect()
    assert sorted(tuple(r)[1:] for r in found) == [("de", "X", 276), *(("en", f"T{k}", 8) for k in range(3))]
    assert spark.read.parquet(f"{path}/totals").count() == 8 and spark.read.parquet(f"{path}/batch").count() == 2
    before = running_totals.day_totals(spark, path, DAILY_VIEWS, [DAY], 22).where(F.col("language") == "de").first()
    assert before.view_count == 253


def test_a_job_without_its_places_names_them(capsys):
    with pytest.raises(SystemExit):
        main(["nightly_update", "somewhere"])
    assert "--table, --log, --state" in capsys.readouterr().err


def test_a_batch_may_repeat_keys_and_hold_rows_without_a_count(spark, tmp_path):
    path, other = str(tmp_path / "state"), dt.date(2024, 1, 2)
    rows = [(DAY, "en", "A", 2), (DAY, "en", "A", 3), (DAY, "en", "B", None), (other, "en", "C", None)]
    assert running_totals.add_batch(spark, spark.createDataFrame(rows, DAILY_VIEWS), 1, path) == [DAY]
    found = running_totals.day_totals(spark, path, DAILY_VIEWS, [DAY, other], 1).collect()
    assert [tuple(r) for r in found] == [(DAY, "en", "A", 5)]
