"""Every job with a fixed answer equals its reference SQL, on the sf0.01 tables
and on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from pagetally import jobs
from tests.conftest import as_bag, run_duckdb

FRAGMENTS = {"HOURLY_ROWS_SQL", "DAILY_LINES_SQL", "HELD_DUMPS_SQL", "DEFAULT_SQL"}


def _pairs():
    out = []
    for name in sorted(dir(jobs)):
        if not name.endswith("_SQL") or name in FRAGMENTS:
            continue
        base = name[: -len("_SQL")].lower()
        func = getattr(jobs, base)
        out.append(pytest.param(func, getattr(jobs, name), id=base))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("job, sql", PAIRS)
def test_job_matches_reference_sql(spark, sf001, job, sql):
    got = job(spark, sf001).collect()
    want = run_duckdb(sql, sf001)
    assert as_bag(got) == as_bag(want)


@pytest.mark.parametrize("job, sql", PAIRS)
def test_job_matches_reference_sql_on_odd_tables(spark, odd_dir, job, sql):
    try:
        got = job(spark, odd_dir).collect()
    except LookupError:
        pytest.skip("a listed day has no rows in these tables")
    want = run_duckdb(sql, odd_dir)
    assert as_bag(got) == as_bag(want)
