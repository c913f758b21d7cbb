"""Jobs without reference SQL against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from pagetally import jobs
from pagetally.operators.aggregates import presence_totals
from pagetally.plans import daily_load

DAILY_NAME = re.compile(r"aggregateviews-([0-9]{8})(\.gz)?$")


def test_title_keyed_load_keeps_the_last_line_written(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "daily_lines.parquet")).to_pylist()
    last: dict = {}
    for row in table:
        m = DAILY_NAME.fullmatch(row["path"].rsplit("/", 1)[-1])
        fields = row["line"].split(" ")
        if not m or len(fields) != 3 or not re.fullmatch(r"-?[0-9]+", fields[2]):
            continue
        day = dt.datetime.strptime(m.group(1), "%Y%m%d").date()
        last[(day, fields[1])] = (fields[0], int(fields[2]))
    got = {
        (r.view_date, r.page_name): (r.language, r.view_count)
        for r in daily_load.title_keyed_rows(jobs.daily_lines(spark, sf001)).collect()
    }
    assert got == last


DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(70)]
ROW = st.tuples(
    st.sampled_from(DAYS[:66]),
    st.sampled_from(["en", "de", None]),
    st.sampled_from(["A", "B"]),
    st.one_of(st.none(), st.integers(-5, 10**12)),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(ROW, min_size=0, max_size=60), st.integers(1, 70))
def test_presence_all_matches_python_for_short_and_long_day_lists(spark, rows, n_days):
    pv = spark.createDataFrame(rows, "view_date date, language string, page_name string, view_count bigint")
    wanted = DAYS[:n_days]
    got = {r.language: r.total for r in presence_totals(pv, "language", wanted).collect()}
    want = {}
    for lang in {r[1] for r in rows}:
        mine = [r for r in rows if r[1] == lang and r[0] in wanted]
        if {r[0] for r in mine} == set(wanted):
            counts = [r[3] for r in mine if r[3] is not None]
            want[lang] = sum(counts) if counts else None
    assert got == want


DAY = dt.date(2024, 1, 20)
STORED = st.tuples(
    st.just(DAY),
    st.sampled_from(["en", "de", None]),
    st.sampled_from(["A", "B", "C", "Main_Page"]),
    st.one_of(st.none(), st.integers(0, 5)),
)


def _key(value):
    """Ascending order with NULL first, as the reports sort."""
    return (value is not None, value)


@settings(max_examples=15, deadline=None)
@given(st.lists(STORED, min_size=0, max_size=40), st.integers(1, 4))
def test_ranked_reports_match_python(spark, rows, k):
    from pagetally.plans import reports

    pv = spark.createDataFrame(rows, "view_date date, language string, page_name string, view_count bigint")

    ranked = sorted(
        [r for r in rows if r[3] is not None],
        key=lambda r: (-r[3], r[2], _key(r[1])),
    )[:k]
    got = [(r.page_name, r.language, r.view_count) for r in reports.top_pages(pv, DAY, k).orderBy("rank").collect()]
    assert got == [(r[2], r[1], r[3]) for r in ranked]

    per_language = {}
    for r in sorted([r for r in rows if r[1] is not None and r[3] is not None], key=lambda r: (-r[3], r[2])):
        per_language.setdefault(r[1], []).append((r[2], r[3]))
    want = sorted((lang, i + 1, p, v) for lang, items in per_language.items() for i, (p, v) in enumerate(items[:k]))
    got = sorted(
        (r.language, r.rank, r.page_name, r.view_count)
        for r in reports.top_pages_per_language(pv, DAY, k).collect()
    )
    assert got == want

    ordered = sorted(rows, key=lambda r: (r[2], _key(r[1]), _key(r[3])))[: 2 * k]
    got = sorted(map(tuple, reports.capped_keyword_scan(pv, DAY, "a", n=2 * k).collect()), key=repr)
    assert got == sorted([r for r in ordered if "a" in r[2]], key=repr)
