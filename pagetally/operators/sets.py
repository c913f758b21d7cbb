"""Set operations over per-day results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_days(*frames: DataFrame) -> DataFrame:
    """Bag union of per-day results by column name; duplicates stay.

    Rows of several days of one table need no union: select the days instead
    (``select_days``), which is one pruned scan.
    """
    if not frames:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b), frames)
