"""Stored summaries against exact counts, and reports called inside SQL."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from pagetally import jobs
from pagetally.plans import day_summaries, reports, sql_reports
from pagetally.schemas import DAILY_VIEWS

D = dt.date


def exact_reach(rows: list[tuple], span: int) -> dict:
    found = defaultdict(lambda: [None, set()])
    for day in {r[0] for r in rows}:
        for seen, language, page, views in rows:
            if language is not None and 0 <= (day - seen).days < span:
                cell = found[day, language]
                cell[1].add(page)
                cell[0] = cell[0] if views is None else (cell[0] or 0) + views
    return {key: (total, len(pages)) for key, (total, pages) in found.items()}


def test_reach_over_days_with_gaps_and_after_a_day_is_replaced(spark, tmp_path):
    path = str(tmp_path / "summaries")
    rows = [(D(2024, 1, 1), "en", f"T{k}", k) for k in range(3000)]
    rows += [(D(2024, 1, 2), "en", f"T{k}", None) for k in range(1500, 4000)]
    rows += [(D(2024, 1, 2), "de", "A", None), (D(2024, 1, 2), None, "A", 5), (D(2024, 1, 9), "fr", "B", 7), (D(2024, 1, 9), "fr", "B", 7)]

    def check(rows: list[tuple]) -> None:
        summaries = day_summaries.read_summaries(spark, path)
        got = {(r.view_date, r.language): (r.total, r.n_pages) for r in day_summaries.rolling_language_reach(summaries, 8).collect()}
        want = exact_reach(rows, 8)
        assert got.keys() == want.keys()
        for key, (total, n) in want.items():
            assert got[key][0] == total and abs(got[key][1] - n) <= max(2, 0.05 * n)
        pv = spark.createDataFrame(rows, DAILY_VIEWS)
        days = [D(2024, 1, 1), D(2024, 1, 2)]
        for presence in ("all", "any"):
            both = (day_summaries.language_totals(summaries, days, presence), reports.language_totals(pv, days, presence))
            assert sorted(map(repr, both[0].collect())) == sorted(map(repr, both[1].collect()))

    day_summaries.renew_summaries(spark.createDataFrame(rows, DAILY_VIEWS), path)
    check(rows)
    rows = [r for r in rows if r[0] != D(2024, 1, 2)] + [(D(2024, 1, 2), "en", "late", 9)]
    # the renewed day alone is given; the others must stay as stored
    day_summaries.renew_summaries(spark.createDataFrame(rows, DAILY_VIEWS), path, [D(2024, 1, 2)])
    check(rows)


def test_reach_of_the_stored_table_stays_within_its_error(spark, sf001):
    exact = exact_reach([tuple(r) for r in jobs.daily_views(spark, sf001).where(F.col("view_date") < "2024-01-12").collect()], 28)
    found = jobs.rolling_language_reach(spark, sf001).where(F.col("view_date") < "2024-01-12").collect()
    assert len(found) == len(exact)
    for r in found:
        total, n = exact[r.view_date, r.language]
        assert r.total == total and abs(r.n_pages - n) <= max(2, 0.05 * n)


def test_reports_called_in_sql(spark):
    day = D(2024, 1, 1)
    rows = [(day, "en", "A", 5), (day, "en", "A", 5), (day, None, "B", 9), (day, "de", "C", None), (D(2024, 1, 2), "en", "A", 1)]
    sql_reports.register_reports(spark.createDataFrame(rows, DAILY_VIEWS), "pages_a_day")
    top = spark.sql("SELECT * FROM top_pages(DATE '2024-01-01', 2)").collect()
    assert [tuple(r) for r in sorted(top)] == [(1, "B", None, 9), (2, "A", "en", 5)]
    board = spark.sql("SELECT * FROM keyword_leaderboard(DATE '2024-01-01', DATE '2024-01-02', 'A')").collect()
    assert [tuple(r) for r in board] == [("A", 11)]
    joined = "SELECT p.page_name, l.total FROM top_pages(DATE '2024-01-01') p JOIN views_by_language(DATE '2024-01-01') l USING (language)"
    assert sorted(tuple(r) for r in spark.sql(joined).collect()) == [("A", 10), ("A", 10)]
