"""Keyed merges: upserts into the daily table and last-write-wins collapses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAILY_KEY = ("view_date", "language", "page_name")


def upsert_by_key(
    target: DataFrame,
    updates: DataFrame,
    key: Sequence[str] = DAILY_KEY,
    order: str | None = None,
) -> DataFrame:
    """Rows of ``target`` whose key matches no update, plus each update once.

    Every stored row whose key matches an update is replaced, however many there
    were; a stored row with a NULL key part matches nothing and stays. If the
    updates repeat a key, the one with the largest ``order`` is kept (any one if
    ``order`` is None). The result is a new DataFrame: write it to a new
    location, never over the table it reads.
    """
    keys = list(key)
    columns = target.columns
    if order is None:
        latest = updates.dropDuplicates(keys)
    else:
        latest = last_write_wins(updates.select(*columns), keys, order, keep_order=True)
    kept = target.join(latest.select(*keys), keys, "left_anti")
    return kept.unionByName(latest.select(*columns))


def last_write_wins(rows: DataFrame, key: Sequence[str], order: str, keep_order: bool = False) -> DataFrame:
    """One row per key: the one with the largest ``order`` (the last written when
    ``order`` is a write sequence). ``keep_order`` keeps the order column itself
    in the result."""
    keys = list(key)
    rest = [c for c in rows.columns if c not in keys and (keep_order or c != order)]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col(order)).alias("_v")).select(
        *keys, *[F.col(f"_v.{c}").alias(c) for c in rest]
    )
