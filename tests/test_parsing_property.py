"""Line parsing agrees with a plain Python reading of the same rules on random lines."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from pagetally.plans import daily_load, ingest

FIELD = st.text(alphabet=st.sampled_from(list("ab_-:é9+.0 \t")), min_size=0, max_size=8)
LINE = st.lists(FIELD, min_size=0, max_size=5).map(lambda parts: " ".join(parts))
COUNT = re.compile(r"-?[0-9]+")


def expected_hourly(line: str):
    fields = [f for f in re.split(r"[ \t]+", line.strip(" \t"))]
    if len(fields) < 3 or not COUNT.fullmatch(fields[2]):
        return None
    n = int(fields[2])
    if not -(2**63) <= n < 2**63:
        return None
    return (fields[0][:2], fields[1], n)


def expected_daily(line: str):
    fields = line.split(" ")
    if len(fields) != 3:
        return "field_count"
    if not COUNT.fullmatch(fields[2]) or not -(2**63) <= int(fields[2]) < 2**63:
        return "bad_count"
    return None


@settings(max_examples=25, deadline=None)
@given(st.lists(LINE, min_size=1, max_size=40))
def test_hourly_and_daily_parsing_match_python(spark, lines):
    rows = [("2024/2024-01/pageviews-20240101-000000.gz", line) for line in lines]
    df = spark.createDataFrame(rows, "path string, line string")
    got = [
        (r.language, r.page_name, r.view_count) if r.usable else None
        for r in ingest.classify_hourly_lines(df).collect()
    ]
    assert sorted(map(repr, got)) == sorted(repr(expected_hourly(line)) for line in lines)

    daily = [("processed/2024/aggregateviews-20240101", line) for line in lines]
    reasons = [r.reason for r in daily_load.classify_daily_lines(spark.createDataFrame(daily, "path string, line string")).collect()]
    assert sorted(map(repr, reasons)) == sorted(repr(expected_daily(line)) for line in lines)
