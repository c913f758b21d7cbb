"""The plans the reports get: pruned scans, partial aggregation, bounded top-k,
and no Python evaluation anywhere."""

from __future__ import annotations

import datetime as dt

import pytest

from pagetally import jobs
from pagetally.operators.aggregates import presence_totals
from pagetally.plans import ingest, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def pv(spark, sf001):
    return jobs.daily_views(spark, sf001)


def test_day_filter_and_columns_reach_the_scan(pv):
    plan = plan_of(reports.language_totals(pv, jobs.WEEK))
    assert "PushedFilters: [In(view_date, [2024-01-08," in plan
    assert "ReadSchema: struct<view_date:date,language:string,view_count:bigint>" in plan
    assert "partial_sum" in plan and "partial_bit_or" in plan


def test_day_partitioned_table_prunes_partitions(spark, pv, tmp_path):
    path = str(tmp_path / "table")
    ingest.write_daily_table(pv, path)
    table = ingest.read_daily_table(spark, path)
    plan = plan_of(reports.language_totals(table, jobs.WEEK))
    scan = plan[plan.index("FileScan") :]
    assert "PartitionFilters: [view_date#" in scan and " IN (2024-01-08," in scan
    assert "ReadSchema: struct<language:string,view_count:bigint>" in scan


def test_top_pages_is_a_bounded_take_ordered(pv):
    plan = plan_of(reports.top_pages(pv, jobs.REPORT_DAY, 50))
    assert "TakeOrderedAndProject(limit=50" in plan


def test_top_pages_per_language_limits_each_group_before_the_shuffle(pv):
    df = reports.top_pages_per_language(pv, jobs.REPORT_DAY, 5)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_many_days_presence_falls_back_to_two_stage_aggregate(pv):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(70)]
    plan = plan_of(presence_totals(pv, "language", days))
    assert "bit_or" not in plan


@pytest.mark.parametrize(
    "build",
    [
        lambda pv: reports.language_totals(pv, jobs.WEEK),
        lambda pv: reports.keyword_leaderboard(pv, jobs.FIRST_WEEK, "ou"),
        lambda pv: reports.keyword_series(pv, jobs.SERIES_DAYS, "Main_Page"),
        lambda pv: reports.top_pages_per_language(pv, jobs.REPORT_DAY),
        lambda pv: reports.page_total(pv, jobs.WEEK, "Main_Page"),
    ],
)
def test_no_python_evaluation(pv, build):
    plan = plan_of(build(pv))
    assert not any(node in plan for node in PYTHON_NODES)


def test_hourly_rollup_parses_without_python_and_pre_aggregates(spark, sf001):
    plan = plan_of(ingest.rollup_hourly_lines(jobs.hourly_lines(spark, sf001)))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "partial_sum" in plan


def test_each_dump_line_is_taken_apart_once(spark):
    lines = spark.createDataFrame([("pageviews-20240101-000000.gz", "en A 1 0")], "path string, line string")
    rows = ingest.countable_lines(lines)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    # one split for lines with single spaces and one for all others
    assert plan.count("split(") == 2
    assert plan.count("gettimestamp(") == 1
