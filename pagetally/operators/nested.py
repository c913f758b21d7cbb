"""Days packed into lists of entries, and searches over list and map columns.

A list holds one day's *matching* rows, so apply these to filtered or top-k rows:
a whole day of titles does not belong in one row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.operators.filters import filter_nested_entries
from pagetally.schemas import day_list


def nest_entries_by_day(pv: DataFrame, days: Iterable, text: str) -> DataFrame:
    """Per day, the rows whose title contains ``text`` as one sorted list of entries.

    Entries are ``(language, page_name, view_count)``; repeated rows give
    repeated entries and NULL fields are kept. ``sort_array`` orders the structs
    field by field, ascending with NULLs first.
    """
    rows = pv.where(F.col("view_date").isin(day_list(days))).where(
        F.col("page_name").contains(F.lit(text))
    )
    return rows.groupBy("view_date").agg(
        F.sort_array(F.collect_list(F.struct("language", "page_name", "view_count"))).alias(
            "entry_list"
        )
    )


def append_entries(nested: DataFrame, additions: DataFrame) -> DataFrame:
    """Append each day's additional entries after its existing ones.

    Both lists keep their order and duplicates; a day on one side only gets an
    empty list from the other.
    """
    a, b = nested.alias("a"), additions.alias("b")
    empty = F.array().cast(nested.schema["entry_list"].dataType)
    return a.join(b, "view_date", "full_outer").select(
        "view_date",
        F.concat(
            F.coalesce(F.col("a.entry_list"), empty), F.coalesce(F.col("b.entry_list"), empty)
        ).alias("entry_list"),
    )


def days_mentioning_page(nested: DataFrame, page: str) -> DataFrame:
    """The nested days whose list has an entry titled exactly ``page``."""
    return filter_nested_entries(nested, page)
