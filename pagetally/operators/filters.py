"""Row filters and projections over the daily table.

Equality, ``IN`` and prefix filters reach the Parquet scan as pushed filters and
can skip row groups; a substring or ``LIKE`` filter is still pushed but must read
the title column. All matching is case-sensitive on the raw title.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Above this many titles an IN list becomes a semi join; the list's size is known
# on the driver, so the broadcast of it is bounded by the caller's input.
IN_LIST_LIMIT = 1000
BROADCAST_LIST_BYTES = 64 * 1024 * 1024


def project_alias(df: DataFrame, columns: Mapping[str, str] | Iterable[str]) -> DataFrame:
    """Select, reorder and rename columns: ``{"source": "alias", ...}`` or names."""
    if isinstance(columns, Mapping):
        return df.select([F.col(c).alias(a) for c, a in columns.items()])
    return df.select(*columns)


def filter_language(df: DataFrame, language: str) -> DataFrame:
    """Rows of one language, compared exactly."""
    return df.where(F.col("language") == F.lit(language))


def filter_page_exact(df: DataFrame, page: str) -> DataFrame:
    """Rows whose title equals ``page`` exactly."""
    return df.where(F.col("page_name") == F.lit(page))


def filter_page_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Rows whose title starts with ``prefix``; '_' and '%' are ordinary characters."""
    return df.where(F.col("page_name").startswith(F.lit(prefix)))


def filter_page_like(df: DataFrame, pattern: str) -> DataFrame:
    """Rows whose whole title fits an SQL LIKE pattern ('_' one character, '%' any run,
    backslash escapes). Brackets are ordinary characters."""
    return df.where(like(F.col("page_name"), pattern))


def filter_page_contains(df: DataFrame, text: str) -> DataFrame:
    """Rows whose title contains ``text`` as a plain substring (no wildcards)."""
    return df.where(F.col("page_name").contains(F.lit(text)))


def filter_page_in(df: DataFrame, pages: Iterable[str]) -> DataFrame:
    """Rows whose title is one of ``pages`` (repeats in the list count once).

    A short list becomes an ``IN`` that reaches the scan. A long one becomes a
    left-semi join; it is broadcast only when the list's own byte size, known
    here, is under a fixed bound, and otherwise shuffled.
    """
    wanted = list(dict.fromkeys(pages))
    if len(wanted) <= IN_LIST_LIMIT:
        return df.where(F.col("page_name").isin(wanted))
    spark = df.sparkSession
    titles = spark.createDataFrame([(p,) for p in wanted], "page_name string")
    size = sum(len(p.encode("utf-8")) + 16 for p in wanted)
    if size <= BROADCAST_LIST_BYTES:
        titles = F.broadcast(titles)
    return df.join(titles, "page_name", "left_semi")


def filter_nested_entries(nested: DataFrame, page: str, column: str = "entry_list") -> DataFrame:
    """Rows whose list of entries holds an entry with ``page_name`` equal to ``page``."""
    return nested.where(F.exists(column, lambda e: e["page_name"] == F.lit(page)))


def filter_map_value(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose map column holds ``value`` under any key."""
    return df.where(F.array_contains(F.map_values(column), F.lit(value)))


def like(column: Column, pattern: str) -> Column:
    """SQL LIKE with backslash escaping the next character, whichever it is; a backslash
    at the end stands for itself. The pattern is bound, never spliced."""
    plain = re.sub(r"\\(.?)", lambda m: m[0] if m[1] in tuple("%_\\") else m[1] or "\\\\", pattern, flags=re.S)
    return column.like(plain)


def contains(column: Column, text: str) -> Column:
    """Plain, case-sensitive substring test."""
    return column.contains(F.lit(text))
