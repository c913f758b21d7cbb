"""Values and files that are easy to get wrong, each with its expected rows.

All lines, pages and file names here are made up for the tests, broken ones included.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pagetally.functions.parsing import parse_count
from pagetally.operators.filters import filter_page_like
from pagetally.plans import approx, daily_load, manifest
from pagetally.streaming import incremental

DAY = dt.date(2024, 1, 1)


def test_a_count_has_nothing_after_its_digits(spark):
    rows = spark.createDataFrame([("5",), ("-5",), ("5\r",), ("5\n",), ("",), ("9" * 19,), (None,)], "t string")
    assert [r[0] for r in rows.select(parse_count(F.col("t"))).collect()] == [5, -5, None, None, None, None, None]


@pytest.mark.parametrize(
    ("pattern", "found"),
    [(r"a\b", {"ab"}), (r"a\%", {"a%"}), (r"a\\b", {r"a\b"}), ("a\\", {"a\\"}), ("a_", {"ab", "a%", "a\\"})],
)
def test_a_backslash_escapes_whatever_follows(spark, pattern, found):
    titles = spark.createDataFrame([("ab",), ("a%",), (r"a\b",), ("a\\",)], "page_name string")
    assert {r[0] for r in filter_page_like(titles, pattern).collect()} == found


def test_links_in_any_quotes_and_no_lookalikes(spark):
    html = (
        '<a href="1.gz">x</a><A class=b HREF = \'2.gz\'>y</A><a\nhref=3.gz>z</a><a data-href="4.gz">n</a>'
        '<abbr href="5.gz"><a title="href=6.gz" href="7.gz"><a name="q">'
    )
    pages = spark.createDataFrame([("u", html)], "url string, html string")
    links = [r.link for r in manifest.extract_dump_links(pages).collect()]
    assert links == ["u/1.gz", "u/2.gz", "u/3.gz", "u/7.gz"]


def test_a_load_replaces_its_days_whole(spark, tmp_path):
    paths = [str(tmp_path / p) for p in ("table", "quarantine", "ledger")]
    other = ("d/aggregateviews-20240102", "en Other 1")

    def load(*lines):
        frame = spark.createDataFrame(list(lines), "path string, line string")
        rows = daily_load.load_daily_files(spark, frame, *paths).collect()
        bad = daily_load.read_quarantine(spark, *paths[1:]).collect()
        return sorted((r.view_date.day, r.page_name, r.view_count) for r in rows), [r.line for r in bad]

    first = "d/aggregateviews-20240101"
    stray = ("d/view_date=2024-01-01/rate_file.csv", "en Stray 1")
    assert load((first, "en A 1"), (first, "en B x"), other, stray) == ([(1, "A", 1), (2, "Other", 1)], ["en B x"])
    # the corrected file, then the same day under another name, then no valid line at all
    assert load((first, "en A 1"), (first, "en B 2")) == ([(1, "A", 1), (1, "B", 2), (2, "Other", 1)], [])
    assert load((first + ".gz", "en A 1")) == ([(1, "A", 1), (2, "Other", 1)], [])
    assert load((first, "broken")) == ([(2, "Other", 1)], ["broken"])


def test_a_title_exactly_on_the_share_is_found(spark):
    rows = [(DAY, "en", "rare", 7), (DAY, "en", "common", 93)]
    pv = spark.createDataFrame(rows, "view_date date, language string, page_name string, view_count long")
    found = {r.page_name: r.est_total for r in approx.approx_top_pages(pv, [DAY], share=0.07).collect()}
    assert found == {"rare": 7, "common": 93}


def test_the_last_written_row_of_a_title_wins(spark):
    lines = [("aggregateviews-20240101", "en A 1", 2), ("aggregateviews-20240101", "de A 2", 1)]
    frame = spark.createDataFrame(lines, "path string, line string, written int")
    assert [r.language for r in daily_load.title_keyed_rows(frame, order="written").collect()] == ["en"]


def test_files_stamped_long_before_the_newest_still_count(spark, tmp_path):
    landing = tmp_path / "landing"
    for name, year in (("pageviews-20240102-000000", 2027), ("pageviews-20240101-000000", 2015)):
        frame = spark.createDataFrame([(f"{name}.gz", "en A 5 0")], "path string, line string")
        before = set(landing.glob("*.parquet"))
        frame.coalesce(1).write.mode("append").parquet(str(landing))
        for file in set(landing.glob("*.parquet")) - before:
            stamp = dt.datetime(year, 5, 1, tzinfo=dt.timezone.utc).timestamp()
            os.utime(file, (stamp, stamp))
        for job in (incremental.incremental_rollup, incremental.streaming_language_counts):
            stream = (
                spark.readStream.schema("path string, line string")
                .option("maxFileAge", incremental.MAX_FILE_AGE).parquet(str(landing))
            )
            base = tmp_path / job.__name__
            job(spark, stream, *(str(base / p) for p in ("table", "staging", "checkpoint"))).awaitTermination()
    for read, job in (
        (incremental.read_incremental_table, "incremental_rollup"),
        (incremental.read_language_counts, "streaming_language_counts"),
    ):
        rows = read(spark, str(tmp_path / job / "table")).collect()
        assert sorted((r.view_date.day, r.view_count) for r in rows) == [(1, 5), (2, 5)]
