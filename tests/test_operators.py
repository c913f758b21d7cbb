"""Small operators on rows the tests build, with odd rows among them."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from pyspark.sql import functions as F

from pagetally.operators import filters, joins, ordering, sets
from pagetally.plans import manifest

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
SCHEMA = "view_date date, language string, page_name string, view_count bigint"


def test_union_days_keeps_duplicates(spark):
    a = spark.createDataFrame([(D1, "en", "A", 1), (D1, "en", "A", 1)], SCHEMA)
    b = spark.createDataFrame([(D2, None, "A", None)], SCHEMA)
    assert sets.union_days(a, b).count() == 3


def test_lookup_days_sums_each_side_before_joining(spark):
    left = spark.createDataFrame([(D1, "en", "A", 1), (D1, "de", "A", 2), (D1, "en", "B", 5)], SCHEMA)
    right = spark.createDataFrame([(D2, "fr", "A", 7), (D2, "en", "C", 1)], SCHEMA)
    rows = joins.join_lookup_days(left, right).collect()
    assert [(r.page_name, r.left_views, r.right_views) for r in rows] == [("A", 3, 7)]


def test_compare_two_days_on_the_same_day(spark):
    pv = spark.createDataFrame([(D1, "en", "A", 1), (D1, "de", "A", None), (D1, "en", "B", None)], SCHEMA)
    rows = {r.page_name: (r.left_views, r.right_views) for r in joins.compare_two_days(pv, D1, D1).collect()}
    assert rows == {"A": (1, 1), "B": (None, None)}


def test_sorts_break_ties_by_key(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3)], "k string, n bigint")
    assert [r.k for r in ordering.sort_by_views(df, "n", ["k"]).collect()] == ["c", "a", "b"]
    pv = spark.createDataFrame([(D1, "en", "A", 1), (D1, "de", "B", 1), (D2, "de", "B", 1)], SCHEMA)
    assert [(r.page_name, r.view_date) for r in ordering.sort_by_page(pv).collect()] == [("B", D1), ("B", D2), ("A", D1)]


def test_project_alias_and_exact_filters(spark):
    pv = spark.createDataFrame([(D1, "en", "Red_Fox", 1), (D1, "en", "RedXFox", 2), (D1, None, "Red_Fox", 3)], SCHEMA)
    assert filters.project_alias(pv, {"page_name": "title", "view_count": "n"}).columns == ["title", "n"]
    assert filters.filter_page_like(pv, "Red_Fox").count() == 3
    assert filters.filter_page_like(pv, r"Red\_Fox").count() == 2
    assert filters.filter_page_prefix(pv, "Red_").count() == 2
    assert filters.filter_language(pv, "en").count() == 2
    assert filters.filter_page_exact(pv, "Red_Fox").count() == 2


def test_late_arrivals_match_a_brute_force_count(spark):
    base = dt.datetime(2024, 3, 1)
    # made-up listing: hours landing in order, with two landing days late
    landed = {(1, 0): 1, (1, 1): 2, (1, 2): 50, (1, 3): 4, (2, 0): 5, (2, 1): 80, (2, 2): 7, (3, 0): 8}
    rows = [
        (f"2024/2024-03/pageviews-202403{d:02d}-{h:02d}0000.gz", 1, base + dt.timedelta(hours=m))
        for (d, h), m in landed.items()
    ]
    rows += [("2024/2024-03/projectviews-20240301-000000.gz", 1, base), ("2024/2024-03/md5sums.txt", 1, base)]
    files = spark.createDataFrame(rows, "path string, size_bytes bigint, modified_at timestamp")
    got = {r.view_hour + 24 * r.view_date.day: r.n_overtaken for r in manifest.late_arrivals(files).collect()}
    want = {}
    for (fa, ma), (ga, mb) in itertools.product(landed.items(), landed.items()):
        if (ga[0], ga[1]) > (fa[0], fa[1]) and mb < ma:
            key = fa[1] + 24 * fa[0]
            want[key] = want.get(key, 0) + 1
    assert got == want


def test_late_arrivals_of_a_shuffled_listing(spark):
    # made-up landing times, many of them equal, over the turn of the epoch and a year
    rng = random.Random(5)
    hours = [dt.datetime(1969, 12, 30) + dt.timedelta(hours=k) for k in range(60)]
    hours += [dt.datetime(2023, 12, 30) + dt.timedelta(hours=k) for k in range(60)]
    rows = [
        (f"pageviews-{h:%Y%m%d-%H}{again}000.gz", h, dt.datetime(2024, 3, 1) + dt.timedelta(minutes=20 * rng.randrange(90)))
        for h in hours for again in range(2)
    ]
    files = spark.createDataFrame([(path, 1, landed) for path, _, landed in rows], "path string, size_bytes bigint, modified_at timestamp")
    want = {path: sum(g > h and early < landed for _, g, early in rows) for path, h, landed in rows}
    late = manifest.late_arrivals(files)
    assert {r.path: r.n_overtaken for r in late.collect()} == {path: n for path, n in want.items() if n}
    assert "NestedLoop" not in late._jdf.queryExecution().toString()


def test_dump_links_and_manifest_directions(spark):
    # made-up listing page in the dump site's format
    html = (
        '<html>\r\n<a href="../">../</a>\r\n'
        '<a href="pageviews-20240101-000000.gz">x</a>\r\n'
        '<a href="pageviews-20240101-000000.gz">again</a>\r\n'
        '<a href="projectviews-20240101-000000.gz">y</a>\r\n'
        '<A HREF="pageviews-20240102-050000.gz">z</A>\r\n<a href="md5sums.txt">m</a>\r\n'
    )
    url = "https://dumps.example.net/other/pageviews/2024/2024-01"
    pages = spark.createDataFrame([(url, html)], "url string, html string")
    links = [r.link for r in manifest.extract_dump_links(pages, ".gz").collect()]
    assert len(links) == 4 and links.count(f"{url}/pageviews-20240101-000000.gz") == 2
    held = spark.createDataFrame(
        [("2024/2024-01/pageviews-20240101-000000.gz_proc", 1, dt.datetime(2024, 1, 2))],
        "path string, size_bytes bigint, modified_at timestamp",
    )
    base = "https://dumps.example.net/other/pageviews"
    for newest_first in (True, False):
        got = manifest.fetch_manifest(spark, pages, held, "2024-01-01", "2024-01-05", newest_first, base)
        assert sorted((r.file_name, r.view_hour) for r in got.collect()) == [
            ("pageviews-20240101-000000.gz", 0),
            ("pageviews-20240102-050000.gz", 5),
        ]
    none = manifest.fetch_manifest(spark, pages, held, "2024-02-01", "2024-02-03", True, base)
    assert none.count() == 0
