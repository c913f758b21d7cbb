"""Hand-sized cases: dump files to the daily table to every report."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pagetally.functions.days import date_spine
from pagetally.operators import aggregates, joins, ordering
from pagetally.plans import daily_load, ingest, reports
from pagetally.sources.files import read_hourly_dumps
from pagetally.sources.tables import read_days
from tests.dumps import write_dump_folder

D1, D2, D3, D4 = (dt.date(2024, 1, d) for d in (1, 2, 3, 4))


@pytest.fixture(scope="module")
def lines(spark, tmp_path_factory):
    root = write_dump_folder(str(tmp_path_factory.mktemp("dumps")))
    return read_hourly_dumps(spark, root).cache()


@pytest.fixture(scope="module")
def pv(spark, lines, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("table") / "daily")
    return ingest.ingest_hourly_dumps(spark, lines, path).cache()


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_only_hourly_dumps_are_read_and_bad_lines_dropped(lines):
    classified = ingest.classify_hourly_lines(lines)
    assert classified.count() == 15
    assert classified.where("is_valid").count() == 12
    names = {os.path.basename(r[0]) for r in lines.select("path").distinct().collect()}
    assert all(n.startswith("pageviews-") and n.endswith(".gz") for n in names)


def test_rollup_folds_domain_codes_into_languages(pv):
    assert pv.count() == 9
    assert pv.agg(F.sum("view_count")).first()[0] == 60
    day1 = {(r.language, r.page_name): r.view_count for r in pv.where(F.col("view_date") == D1).collect()}
    assert day1[("en", "Red_Fox")] == 8
    assert day1[("co", "Main_Page")] == 8
    assert day1[("fr", '"Café",_Paris')] == 6


def test_language_totals_presence(pv):
    assert rows(reports.language_totals(pv, [D1, D2]), "language", "total") == [
        ("co", 10),
        ("de", 15),
        ("en", 20),
    ]
    any_rows = rows(reports.language_totals(pv, [D1, D2], presence="any"), "language", "total")
    assert ("fr", 6) in any_rows and len(any_rows) == 4


def test_language_totals_equal_a_chain_of_joins(pv):
    days = [D1, D2]
    chain = None
    for day in days:
        one = pv.where(F.col("view_date") == day).groupBy("language").agg(F.sum("view_count").alias("total"))
        chain = one if chain is None else joins.join_add_totals(chain, one, "language")
    assert rows(chain, "language", "total") == rows(reports.language_totals(pv, days), "language", "total")


def test_prefix_totals(pv):
    assert rows(reports.prefix_page_totals(pv, [D1, D2], "Red"), "page_name", "total") == [("Red_Fox", 23)]
    assert rows(reports.prefix_page_totals(pv, [D1, D2], "Red", "any"), "page_name", "total") == [
        ("Red-Fox", 2),
        ("Red_Fox", 23),
    ]


def test_top_pages_breaks_ties_by_title_then_language(pv):
    top = reports.top_pages(pv, D1, k=2).orderBy("rank").collect()
    assert [(r.page_name, r.language, r.view_count, r.rank) for r in top] == [
        ("Main_Page", "co", 8, 1),
        ("Red_Fox", "en", 8, 2),
    ]


def test_keyword_series_like_and_literal(pv):
    like = reports.keyword_series(pv, [D1, D2, D3], "Red_Fox").orderBy("view_date").collect()
    assert [r.total for r in like] == [15, 10, None]
    lit = reports.keyword_series(pv, [D1, D2, D3], "Red_Fox", literal=True).orderBy("view_date").collect()
    assert [r.total for r in lit] == [13, 10, None]


def test_page_rows_by_day(pv):
    exact = reports.page_rows_by_day(pv, [D1], "Red_Fox", literal=True)
    assert rows(exact, "language", "view_count") == [("de", 5), ("en", 8)]
    assert reports.page_rows_by_day(pv, [D1], "Red[_]Fox").count() == 0


def test_keyword_leaderboard_sums_days_and_languages(pv):
    board = reports.keyword_leaderboard(pv, [D1, D2], "Fox").collect()
    assert [(r.page_name, r.total) for r in board] == [("Red_Fox", 23), ("Red-Fox", 2)]


def test_count_matching_pages(pv):
    assert aggregates.count_matching_pages(pv, D1, "en", "Fox").first().n_pages == 2
    assert aggregates.count_matching_pages(pv, D1, "en", "Wolf").first().n_pages == 0


def test_read_days_dedupes_and_fails_on_missing_day(pv):
    assert read_days(pv, [D1, D1, D2]).count() == read_days(pv, [D1, D2]).count()
    with pytest.raises(LookupError):
        read_days(pv, [D4])
    with pytest.raises(ValueError):
        read_days(pv, [])


def test_scan_cap_applies_before_the_filter(pv):
    capped = reports.capped_keyword_scan(pv, D1, "Fox", n=3).collect()
    assert [r.page_name for r in capped] == ["Red-Fox"]


def test_date_spine_is_half_open(spark):
    up = [r.view_date for r in date_spine(spark, D1, D3).orderBy("seq").collect()]
    down = [r.view_date for r in date_spine(spark, D1, D3, ascending=False).orderBy("seq").collect()]
    assert up == [D1, D2]
    assert down == [D3, D2]


def test_fused_daily_line_is_rejected(spark):
    # made up for the test: a fused line as a writer that lost its line breaks left it
    lines = spark.createDataFrame(
        [("processed/2024/aggregateviews-20240101", "en A 3de B 4"), ("processed/2024/aggregateviews-20240101", "en B 4")],
        "path string, line string",
    )
    bad = daily_load.quarantine_bad_rows(lines).collect()
    assert [(r.line, r.reason) for r in bad] == [("en A 3de B 4", "field_count")]


def test_rerunning_ingest_leaves_the_table_unchanged(spark, lines, pv, tmp_path):
    path = str(tmp_path / "again")
    first = rows(ingest.ingest_hourly_dumps(spark, lines, path), "view_date", "language", "page_name", "view_count")
    second = rows(ingest.ingest_hourly_dumps(spark, lines, path), "view_date", "language", "page_name", "view_count")
    assert first == second == rows(pv, "view_date", "language", "page_name", "view_count")


def test_number_rows_is_a_total_order_across_partitions(spark):
    data = [(i % 7, f"t{i % 13:02d}") for i in range(500)]
    df = spark.createDataFrame(data, "a int, b string").repartition(5)
    numbered = ordering.number_rows(df, [F.desc("b"), F.asc("a")]).collect()
    assert sorted(r.position for r in numbered) == list(range(1, 501))
    by_pos = [(r.b, r.a) for r in sorted(numbered, key=lambda r: r.position)]
    expected = sorted([(b, a) for a, b in data], key=lambda t: t[1])
    expected = sorted(expected, key=lambda t: t[0], reverse=True)
    assert by_pos == expected


def test_number_rows_spreads_many_copies_of_one_row(spark):
    data = [(1, "hot")] * 3000 + [(i, f"t{i:04d}") for i in range(1000)]
    df = spark.createDataFrame(data, "a int, b string").repartition(6)
    # keep the range partitions as planned, so their sizes can be seen
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = ordering.number_rows(df, [F.asc("b"), F.asc("a")]).cache()
        per_task = numbered.groupBy(F.spark_partition_id()).count().collect()
        positions = sorted(r.position for r in numbered.collect())
        numbered.unpersist()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert positions == list(range(1, 4001))
    assert len(per_task) > 1 and max(r[1] for r in per_task) < 3000


def test_filtered_and_folded_rollups_agree(spark, sf001):
    from pagetally import jobs

    lines = jobs.hourly_lines(spark, sf001)
    filtered = aggregates.rollup_daily(ingest.parse_hourly_lines(lines))
    folded = ingest.rollup_hourly_lines(lines)
    cols = ["view_date", "language", "page_name", "view_count"]
    assert rows(filtered, *cols) == rows(folded, *cols)
    total = ingest.classify_hourly_lines(lines).where("usable").agg(F.sum("view_count")).first()[0]
    assert folded.agg(F.sum("view_count")).first()[0] == total


def test_views_by_language_is_most_viewed_first(pv):
    got = [(r.language, r.total) for r in aggregates.views_by_language(pv, D1).collect()]
    assert got == [("en", 10), ("co", 8), ("fr", 6), ("de", 5)]
