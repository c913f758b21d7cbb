"""Recovered lines, rebuilt history, table versions and linked titles on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re

import numpy as np
import pytest

from pagetally import jobs
from pagetally.plans import history, title_links, versions
from tests.conftest import as_bag

D1, D2, D3, D4, D5 = (dt.date(2024, 1, d) for d in range(1, 6))
DAILY = "view_date date, language string, page_name string, view_count long"
LINES = "path string, line string"


def daily_file(day: dt.date, *lines: str) -> list[tuple[str, str]]:
    return [(f"/in/aggregateviews-{day:%Y%m%d}.gz", line) for line in lines]


def records(line: str) -> list[tuple] | None:
    """A line's records read by one pattern from left to right."""
    found, rest = [], line
    while m := re.match(r"([^ ]*) ([^ ]*) (-?[0-9]+)(?=\Z|[^0-9 ]{2} )", rest):
        found.append((m[1], m[2], int(m[3])))
        rest = rest[m.end():]
    return None if rest or not found or any(not -(2**63) <= r[2] < 2**63 for r in found) else found


def test_fused_lines_are_split_and_others_set_aside(spark, tmp_path):
    good = ["en A 1", "en A 3de B 4", "x  -2日本 C 5fr D 6", "english B 7"]
    bad = ["", "en A", "en A x", "en A 3d B 4", "en A 3d1 B 4", "en A 3deu B 4", "en A 3 de B 4", "en A 99999999999999999999", "en A de B 4"]
    lines = spark.createDataFrame([*daily_file(D1, *good, *bad), ("/in/other", "en A 1")], LINES)
    found = history.recover_fused_lines(spark, lines, str(tmp_path / "t"), str(tmp_path / "bad")).collect()
    assert as_bag(found) == as_bag([
        (D1, "en", "A", 1, False), (D1, "en", "A", 3, True), (D1, "de", "B", 4, True), (D1, "x", "", -2, True),
        (D1, "日本", "C", 5, True), (D1, "fr", "D", 6, True), (D1, "english", "B", 7, False),
    ])
    assert sorted(r.line for r in spark.read.parquet(str(tmp_path / "bad")).collect()) == sorted(bad)


def test_recovered_rows_of_the_tables_match_a_plain_reader(spark, odd_dir):
    want = []
    for path, line in jobs.daily_lines(spark, odd_dir).collect():
        if m := re.search(r"(?:^|/)aggregateviews-([0-9]{8})(\.gz)?\Z", path):
            found = records(line) or []
            want += [(dt.datetime.strptime(m[1], "%Y%m%d").date(), *r, len(found) > 1) for r in found]
    assert as_bag(jobs.recover_fused_lines(spark, odd_dir).collect()) == as_bag(want)


def test_each_day_comes_whole_from_its_best_source(spark, tmp_path):
    def dump(day, hours):
        return [(f"/in/pageviews-{day:%Y%m%d}-{h:02}0000.gz", "en.m A 1 0") for h in range(hours)]

    hourly = spark.createDataFrame(dump(D1, 24) + dump(D2, 23) + dump(D3, 5) + dump(D4, 1), LINES)
    daily = spark.createDataFrame(daily_file(D1, "en B 1") + daily_file(D2, "en B 2de C 3") + daily_file(D3, "bad"), LINES)
    old = [(D1, "en", "S", 1), (D3, "en", "S", 2), (D3, "en", "S", 2), (D5, None, None, None), (None, "en", "S", 3)]
    found = history.rebuild_history(spark, hourly, daily, spark.createDataFrame(old, DAILY), str(tmp_path / "t")).collect()
    assert as_bag(found) == as_bag([
        (D1, "en", "A", 24, "dumps"), (D2, "en", "B", 2, "files"), (D2, "de", "C", 3, "files"), (D4, "en", "A", 1, "partial"),
        *((*row, "stored") for row in old[1:]),
    ])


def test_versions_can_be_read_again_and_undone(spark, tmp_path):
    path = str(tmp_path / "t")
    old = [(D1, "en", "A", 1), (D2, "en", "A", 2), (None, "en", "N", None)]
    versions.create_versioned_table(spark.createDataFrame(old, DAILY), path)
    assert versions.load_versions(spark, spark.createDataFrame(daily_file(D1, "bad"), LINES), path) == 0
    lines = daily_file(D3, "en C 3", "en C 3") + daily_file(D1, "en B 9") + daily_file(D2, "x")
    assert versions.load_versions(spark, spark.createDataFrame(lines, LINES), path) == 2
    one = [(D1, "en", "B", 9), *old[1:]]
    two = [*one, (D3, "en", "C", 3), (D3, "en", "C", 3)]

    def read(version=None):
        return as_bag(versions.read_version(spark, path, version).collect())

    assert [read(0), read(1), read(2), read()] == [as_bag(old), as_bag(one), as_bag(two), as_bag(two)]
    assert versions.undo_last_load(spark, path) == 1 and read() == as_bag(one)
    with pytest.raises(LookupError):
        read(2)
    # The next load takes the number of the one undone; what that one stored stays hidden.
    assert versions.load_versions(spark, spark.createDataFrame(daily_file(D1, "en E 5"), LINES), path) == 2
    assert read() == as_bag([(D1, "en", "E", 5), *old[1:]]) and read(1) == as_bag(one)
    rows = versions.version_totals(spark, path).where("view_date = '2024-01-01'").collect()
    assert as_bag(rows) == as_bag([(0, D1, 1, 1), (1, D1, 1, 9), (2, D1, 1, 5)])
    assert versions.version_totals(spark, path).count() == 9
    versions.undo_last_load(spark, path)
    assert versions.undo_last_load(spark, path) == 0 and read() == as_bag(old)
    with pytest.raises(LookupError):
        versions.undo_last_load(spark, path)


def one_edit(a: str, b: str) -> bool:
    """Whether one edit that touches no digit turns a into b."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    if len(a) != len(b):
        long, short = (a, b) if len(a) > len(b) else (b, a)
        return long[:k] + long[k + 1 :] == short and not long[k].isdigit()
    if a[k + 1 :] == b[k + 1 :]:
        return not (a[k] + b[k]).isdecimal() and not a[k].isdigit() and not b[k].isdigit()
    swapped = a[:k] + a[k + 1 : k + 2] + a[k] + a[k + 2 :]
    return swapped == b and not any(c.isdigit() for c in a[k : k + 2])


def test_misspellings_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    titles = {"".join(rng.choices("ab1é", k=rng.randint(0, 5))) for _ in range(300)}
    views = {(lang, t): rng.choice([0, 1, 5, 10, 50, 100, 1000]) for lang in ("en", "de") for t in sorted(titles)}
    rows = [(D1, *key, n) for key, n in views.items()] + [(D2, "en", t, None) for t in titles]
    rows += [(D1, None, "ab", 10**6), (D1, "en", None, 10**6)]
    want = []
    for (lang, a), n in views.items():
        fits = [(-m, b) for (other, b), m in views.items() if other == lang and m > n and m >= 10 * n and one_edit(a, b)]
        if fits:
            want.append((lang, a, n, min(fits)[1], -min(fits)[0]))
    assert len(want) > 100
    assert as_bag(title_links.likely_misspellings(spark.createDataFrame(rows, DAILY)).collect()) == as_bag(want)


def test_misspellings_of_long_titles(spark):
    rng = random.Random(6)
    views = {}
    for size in range(1, 40):
        title = "".join(rng.choices("abcdéфx_", k=size))
        views[title] = 1000
        for k in range(size):
            cut, swapped = title[:k] + title[k + 1 :], title[:k] + title[k : k + 2][::-1] + title[k + 2 :]
            for changed in (cut, swapped, title[:k] + "z" + title[k + 1 :], title[:k] + "z" + title[k:]):
                views.setdefault(changed, rng.randint(1, 100))
    want = []
    for a, n in views.items():
        fits = [(-m, b) for b, m in views.items() if m > n and m >= 10 * n and one_edit(a, b)]
        if fits:
            want.append(("en", a, n, min(fits)[1], -min(fits)[0]))
    assert len(want) > 2000
    pv = spark.createDataFrame([(D1, "en", t, n) for t, n in views.items()], DAILY)
    assert as_bag(title_links.likely_misspellings(pv).collect()) == as_bag(want)


def test_titles_that_share_only_a_half_are_not_compared(spark):
    rows = [("en", "Northern_Harbour", 1000), ("en", "Northern_Gardens", 1), ("en", "Red_Fox", 1000), ("en", "Red_Fix", 1), ("de", "Red_Fax", 1)]
    totals = spark.createDataFrame(rows, "language string, page_name string, views long")
    kept = title_links._with_a_likeness(totals, lambda most, least: most >= 10 * least)
    assert {r.page_name for r in kept.collect()} == {"Red_Fox", "Red_Fix"}


def test_pages_that_move_together(spark):
    days = [D1, D2, D3, D4]
    series = {"P": [1, 2, 4, 3], "Twice": [2, 4, 8, 6], "Also": [11, 12, 14, 13], "Against": [9, 8, 6, 7], "Some": [5, 0, 2, 9], "Flat": [4] * 4}
    rows = [(d, "en", t, n) for t, ns in series.items() for d, n in zip(days, ns, strict=True)]
    rows += [(D1, "en", "Gap", 1), (D2, "en", "Gap", 5), (D5, "en", "Some", 100), (D1, "de", "Some", None), (D1, "de", None, 3)]
    pv = spark.createDataFrame(rows, DAILY)
    found = title_links.pages_moving_together(pv, "P", [D4, *days]).collect()
    assert [(r.page_name, r.total) for r in found] == [("Also", 50), ("Twice", 20), ("Some", 16), ("Against", 30)]
    assert [r.correlation for r in found] == pytest.approx([np.corrcoef(series["P"], series[r.page_name])[0, 1] for r in found])
    for page in ("Flat", "Gap", "None of them"):
        assert title_links.pages_moving_together(pv, page, days).count() == 0
