"""Approximate summaries stay within their stated error against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pagetally import jobs
from pagetally.plans import approx


@pytest.fixture(scope="module")
def pv(spark, sf001):
    cached = jobs.daily_views(spark, sf001).cache()
    yield cached
    cached.unpersist()


def test_distinct_pages_within_five_percent(pv):
    est = {r.language: r.n_pages for r in approx.approx_distinct_pages(pv, jobs.JANUARY).collect()}
    exact = {
        r.language: r.n
        for r in pv.where(F.col("view_date").isin(jobs.JANUARY))
        .where("language is not null")
        .groupBy("language")
        .agg(F.count_distinct("page_name").alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    for lang, n in exact.items():
        assert abs(est[lang] - n) <= 0.05 * n, lang


def test_top_pages_meet_the_share_bounds(pv):
    share = 0.001
    rows = pv.where(F.col("view_date").isin(jobs.JANUARY))
    total = rows.agg(F.sum("view_count")).first()[0]
    true = {r.page_name: r.t for r in rows.groupBy("page_name").agg(F.sum("view_count").alias("t")).collect()}
    got = {r.page_name: r.est_total for r in approx.approx_top_pages(pv, jobs.JANUARY, share).collect()}
    for page, t in true.items():
        if t is not None and t >= share * total:
            assert page in got
    for page, est in got.items():
        assert true[page] >= 0.9 * share * total
        assert abs(est - true[page]) <= 0.1 * share * total


def test_quantiles_are_observed_values_near_the_exact_rank(pv):
    got = {r.language: r for r in approx.approx_view_quantiles(pv, jobs.JANUARY).collect()}
    rows = (
        pv.where(F.col("view_date").isin(jobs.JANUARY))
        .where("language is not null and view_count is not null")
        .select("language", "view_count")
        .collect()
    )
    by_lang: dict[str, list[int]] = {}
    for r in rows:
        by_lang.setdefault(r.language, []).append(r.view_count)
    assert set(got) == set(by_lang)
    for lang, values in by_lang.items():
        values.sort()
        n = len(values)
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[lang][field]
            assert v in values
            exact_rank = q * n
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            assert lo - 0.01 * n - 1 <= exact_rank <= hi + 0.01 * n + 1, (lang, field)
