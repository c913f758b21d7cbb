"""Joined spellings, dump folders to reports, bursts and forecasts on small made-up rows."""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote_to_bytes

import pytest

from pagetally import jobs
from pagetally.plans import upkeep
from tests.dumps import write_dump_folder

DAY = dt.date(2024, 1, 1)
DAILY = "view_date date, language string, page_name string, view_count long"


def test_spellings_of_a_title_become_one_row(spark, tmp_path):
    rows = [
        ("en", "Caf%C3%A9", 1), ("en", "Caf%c3%a9", 2), ("en", "Café", None), ("en", "%2541", 4), ("en", "a%20b c", 5),
        ("en", "%C3%A9%FF", 6), ("en", "%41 %ff", 7), ("en", "100%", 8), (None, "Caf%C3%A9", None), ("en", "%zz+%41%42", 9),
        ("en", "", 1),
    ]
    pv = spark.createDataFrame([(DAY, *row) for row in rows], DAILY)
    found = upkeep.join_title_spellings(spark, pv, str(tmp_path / "joined")).collect()
    assert {(r.language, r.page_name): (r.view_count, r.n_spellings) for r in found} == {
        ("en", "Café"): (3, 3), ("en", "%41"): (4, 1), ("en", "a_b_c"): (5, 1), ("en", "%C3%A9%FF"): (6, 1),
        ("en", "%41_%ff"): (7, 1), ("en", "100%"): (8, 1), (None, "Café"): (None, 1), ("en", "%zz+AB"): (9, 1),
        ("en", ""): (1, 1),
    }
    assert unquote_to_bytes("Caf%C3%A9").decode() == "Café"


def test_dump_folder_to_a_table_and_daily_reports(spark, tmp_path):
    root = write_dump_folder(str(tmp_path / "dumps"))
    places = {"table": str(tmp_path / "table"), "reports_to": str(tmp_path / "reports")}
    first = sorted(map(repr, jobs.dump_folder_to_reports(spark, root, k=2, **places).collect()))
    again = jobs.dump_folder_to_reports(spark, root, k=2, **places).collect()
    assert sorted(map(repr, again)) == first
    assert [tuple(r)[2:] for r in sorted(r for r in again if r.view_date == DAY and r.report == "pages")] == [
        (1, "co", "Main_Page", 8), (2, "en", "Red_Fox", 8),
    ]
    languages = {r.language: (r["rank"], r.total) for r in again if r.view_date == DAY and r.report == "languages"}
    assert languages == {"en": (1, 10), "co": (2, 8), "fr": (3, 6), "de": (4, 5)}
