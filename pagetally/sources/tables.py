"""Day-selective reads of the daily table and ad hoc SQL over chosen days."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.schemas import day_list


def select_days(pv: DataFrame, days: Iterable) -> DataFrame:
    """Rows of the listed days.

    An ``IN`` on ``view_date`` prunes partitions of a day-partitioned table and
    skips Parquet row groups of an unpartitioned one.
    """
    return pv.where(F.col("view_date").isin(day_list(days)))


def read_days(pv: DataFrame, days: Iterable) -> DataFrame:
    """Rows of the listed days, failing if the list is empty or a day has no rows.

    A day listed twice is read once. The check reads only the ``view_date``
    column of the listed days and brings back at most one row per listed day.
    """
    wanted = day_list(days)
    rows = pv.where(F.col("view_date").isin(wanted))
    present = {r[0] for r in rows.select("view_date").distinct().collect()}
    missing = [d.isoformat() for d in wanted if d not in present]
    if missing:
        raise LookupError(f"no rows stored for day(s): {', '.join(missing)}")
    return rows


def sql_over_days(
    spark: SparkSession,
    pv: DataFrame,
    days: Iterable,
    sql: str,
    view_name: str = "days",
    args: dict | None = None,
) -> DataFrame:
    """Register the listed days' rows as a temporary view and run SQL over it.

    Values go in through ``args`` as named parameters (``:name``), never spliced
    into the text.
    """
    select_days(pv, days).createOrReplaceTempView(view_name)
    return spark.sql(sql, args=args or {})
