"""Title search through the index, and days compared bucket by bucket."""

from __future__ import annotations

import datetime as dt
import random
from urllib.parse import unquote, urlparse

import pytest

from pagetally.operators import joins
from pagetally.operators.filters import filter_page_like
from pagetally.plans import ingest, title_buckets, title_search
from pagetally.schemas import DAILY_VIEWS
from tests.conftest import as_bag

D = dt.date


def made_up_rows(day: D, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    titles = ["", "a", "ab", "100%_sure", "a\\b_c", "x😀yz", "Zürich" if seed == 0 else "Bern"]
    titles += ["".join(rng.choices("abcdefgh_", k=rng.randrange(1, 9))) for _ in range(600)]
    return [(day, rng.choice(["en", "de", None]), title, rng.choice([None, 1, 7])) for title in titles]


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "daily table")
    for seed, day in enumerate([D(2024, 1, 1), D(2024, 1, 2)]):
        ingest.write_daily_table(spark.createDataFrame(made_up_rows(day, seed), DAILY_VIEWS), path)
    return path


def test_search_gives_the_rows_of_a_full_scan(spark, table, tmp_path):
    index = str(tmp_path / "index")
    rows = made_up_rows(D(2024, 1, 1), 0) + made_up_rows(D(2024, 1, 2), 1)
    check = lambda text: as_bag(title_search.titles_containing(spark, table, index, text).collect()) == as_bag(
        [r for r in rows if text in r[2]]
    )
    assert check("abc")  # nothing is indexed yet
    assert title_search.index_titles(spark, table, index) > 0
    assert title_search.index_titles(spark, table, index) == 0
    for text in ("", "a", "ab", "abc", "üri", "%_s", "\\b_", "😀yz", "nowhere", "abcdef"):
        assert check(text), text
    # a late file replaces a day; its rows are found before they are indexed and after
    ingest.write_daily_table(spark.createDataFrame(made_up_rows(D(2024, 1, 2), 9), DAILY_VIEWS), table)
    rows = made_up_rows(D(2024, 1, 1), 0) + made_up_rows(D(2024, 1, 2), 9)
    assert check("abc")
    assert title_search.index_titles(spark, table, index) > 0
    assert check("abc") and check("gh_")


@pytest.mark.parametrize("pattern", ["%abc%", "abc%", "%a_c%", r"100\%\_sure", r"%\_s%", "%", "", "a\\\\b%", "%ab%gh%"])
def test_patterns_give_the_rows_of_a_full_scan(spark, table, tmp_path, pattern):
    index = str(tmp_path / "index")
    title_search.index_titles(spark, table, index)
    want = filter_page_like(spark.read.schema(DAILY_VIEWS).parquet(table), pattern).select(*DAILY_VIEWS.fieldNames())
    found = title_search.titles_like(spark, table, index, pattern)
    assert as_bag(found.collect()) == as_bag(want.collect())


def test_search_opens_only_files_that_hold_the_text(spark, table, tmp_path):
    index = str(tmp_path / "index")
    title_search.index_titles(spark, table, index)
    files = title_search.candidate_files(spark, table, index, [""])
    holding = title_search.candidate_files(spark, table, index, ["Zürich"])
    assert 0 < len(holding) < len(files)
    for file in set(files) - set(holding):
        with open(unquote(urlparse(file).path), "wb") as f:
            f.write(b"unreadable on purpose: opening this file fails the search")
    assert title_search.titles_containing(spark, table, index, "Zürich").count() == 1


def test_days_are_compared_without_a_shuffle(spark, tmp_path):
    rows = [r for day in (1, 2, 3, 5) for r in made_up_rows(D(2024, 1, day), day)]
    plain = spark.createDataFrame(rows, DAILY_VIEWS)
    stored = title_buckets.write_title_buckets(plain, "titles_in_buckets", str(tmp_path / "buckets"), 4)
    assert as_bag(stored.collect()) == as_bag(rows)
    days = (D(2024, 1, 1), D(2024, 1, 2))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        both = joins.join_lookup_days(*(stored.where(stored.view_date == day) for day in days))
        plan = both._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        wide = joins.page_days_wide(stored, days)
        assert "Exchange" not in wide._jdf.queryExecution().executedPlan().toString()
        assert as_bag(both.collect()) == as_bag(joins.compare_two_days(plain, *days).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_turnover_by_hand(spark):
    rows = [
        (D(2024, 1, 1), "en", "A", 1), (D(2024, 1, 1), "en", "A", 1), (D(2024, 1, 1), "en", "B", 1),
        (D(2024, 1, 1), "de", "A", 1), (D(2024, 1, 2), "en", "B", None), (D(2024, 1, 2), "en", "C", 1),
        (D(2024, 1, 2), None, "A", 1), (D(2024, 1, 4), "en", "B", 1),
    ]
    found = title_buckets.title_turnover(spark.createDataFrame(rows, DAILY_VIEWS)).collect()
    assert sorted(tuple(r) for r in found) == [
        (D(2024, 1, 1), "de", 1, 1, 0), (D(2024, 1, 1), "en", 2, 2, 0), (D(2024, 1, 2), "de", 0, 0, 1),
        (D(2024, 1, 2), "en", 2, 1, 1), (D(2024, 1, 4), "en", 1, 1, 0),
    ]
