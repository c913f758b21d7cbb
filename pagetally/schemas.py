"""Schemas of the tables the jobs read and write, and day-list validation."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw text files as (file path, one line without its line break).
LINES = StructType(
    [
        StructField("path", StringType(), False),
        StructField("line", StringType(), False),
    ]
)

# One valid line of an hourly dump, with the day and hour from its file name.
HOURLY = StructType(
    [
        StructField("view_date", DateType()),
        StructField("view_hour", IntegerType()),
        StructField("domain_code", StringType()),
        StructField("page_name", StringType()),
        StructField("view_count", LongType()),
    ]
)

# The daily table: one row per day, language and title.
DAILY_VIEWS = StructType(
    [
        StructField("view_date", DateType()),
        StructField("language", StringType()),
        StructField("page_name", StringType()),
        StructField("view_count", LongType()),
    ]
)

ENTRY = StructType(
    [
        StructField("language", StringType()),
        StructField("page_name", StringType()),
        StructField("view_count", LongType()),
    ]
)

# A day with its matching rows packed into one list.
NESTED_DAY = StructType(
    [
        StructField("view_date", DateType()),
        StructField("entry_list", ArrayType(ENTRY)),
    ]
)

LEDGER = StructType(
    [
        StructField("path", StringType()),
        StructField("n_loaded", LongType()),
        StructField("n_rejected", LongType()),
        StructField("status", StringType()),
    ]
)

QUARANTINE = StructType(
    [
        StructField("path", StringType()),
        StructField("line", StringType()),
        StructField("reason", StringType()),
    ]
)

DUMP_FILES = StructType(
    [
        StructField("path", StringType()),
        StructField("size_bytes", LongType()),
        StructField("modified_at", TimestampType()),
    ]
)

HOUR_COMPLETENESS = StructType(
    [
        StructField("view_date", DateType()),
        StructField("n_hours", IntegerType()),
        StructField("is_complete", BooleanType()),
    ]
)


def as_date(value) -> dt.date:
    """Accept a ``date``, a ``datetime`` or an ISO ``YYYY-MM-DD`` / ``YYYYMMDD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    if len(text) == 8 and text.isdigit():
        return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    return dt.date.fromisoformat(text)


def day_list(days: Iterable) -> list[dt.date]:
    """Distinct days in first-seen order; an empty list is an error.

    A day listed twice counts once, so reports never double count a day.
    """
    seen: dict[dt.date, None] = {}
    for day in days:
        seen.setdefault(as_date(day), None)
    if not seen:
        raise ValueError("the day list is empty")
    return list(seen)


def day_range(first, last) -> list[dt.date]:
    """Every day from ``first`` to ``last`` inclusive."""
    first, last = as_date(first), as_date(last)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
