"""Nested days and map searches on the small examples of the original notes."""

from __future__ import annotations

import datetime as dt

from pagetally.operators import filters, nested


def _pv(spark, rows):
    return spark.createDataFrame(rows, "view_date date, language string, page_name string, view_count bigint")


def test_nested_days_append_and_search(spark):
    d1, d2 = dt.date(2015, 5, 1), dt.date(2015, 5, 2)
    first = _pv(spark, [(d1, "en", "test_page_1", 3), (d2, "en", "test_page_2", 2)])
    later = _pv(spark, [(d1, "en", "test_page_2", 4), (d2, "en", "test_page_4", 10)])
    a = nested.nest_entries_by_day(first, [d1, d2], "test_page")
    b = nested.nest_entries_by_day(later, [d1, d2], "test_page")
    days = {r.view_date: [tuple(e) for e in r.entry_list] for r in nested.append_entries(a, b).collect()}
    assert days[d1] == [("en", "test_page_1", 3), ("en", "test_page_2", 4)]
    assert days[d2] == [("en", "test_page_2", 2), ("en", "test_page_4", 10)]
    found = nested.days_mentioning_page(nested.append_entries(a, b), "test_page_2")
    assert sorted(r.view_date for r in found.collect()) == [d1, d2]


def test_nested_entries_sort_nulls_first_and_keep_repeats(spark):
    d = dt.date(2024, 1, 1)
    pv = _pv(
        spark,
        [(d, "en", "B", 2), (d, None, "B", 1), (d, "en", "A", None), (d, "en", "A", 5), (d, "en", "A", 5)],
    )
    (row,) = nested.nest_entries_by_day(pv, [d], "").collect()
    assert [tuple(e) for e in row.entry_list] == [
        (None, "B", 1),
        ("en", "A", None),
        ("en", "A", 5),
        ("en", "A", 5),
        ("en", "B", 2),
    ]


def test_map_value_search_matches_any_key(spark):
    # made-up records in the shape of the map-column example
    df = spark.createDataFrame(
        [
            ("1", {"fruit": "apple", "band": "Beatles"}),
            ("2", {"fruit": "cherry", "band": "Beatles"}),
            ("3", {"fruit": "Beatles"}),
            ("4", {"band": "beatles"}),
            ("5", None),
        ],
        "id string, properties map<string,string>",
    )
    assert sorted(r.id for r in filters.filter_map_value(df, "properties", "Beatles").collect()) == ["1", "2", "3"]


def test_long_title_lists_become_a_semi_join(spark):
    d = dt.date(2024, 1, 1)
    pv = _pv(spark, [(d, "en", f"T{i}", i) for i in range(50)])
    wanted = [f"T{i}" for i in range(0, 5000, 2)]
    got = filters.filter_page_in(pv, wanted)
    assert "Join" in got._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.view_count for r in got.collect()) == list(range(0, 50, 2))
