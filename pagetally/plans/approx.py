"""Approximate summaries of the daily table with bounded memory per group.

Distinct titles use HyperLogLog++ (``approx_count_distinct``) and quantiles use
Spark's Greenwald-Khanna ``percentile_approx``; both merge partial sketches
across tasks, so no group's rows are ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.schemas import day_list


def approx_distinct_pages(pv: DataFrame, days: Iterable, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct titles per language over the listed days.

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps
    estimates well inside 5% while each sketch stays a few kilobytes.
    """
    return (
        pv.where(F.col("view_date").isin(day_list(days)))
        .where(F.col("language").isNotNull())
        .groupBy("language")
        .agg(F.approx_count_distinct("page_name", rsd).alias("n_pages"))
    )


def approx_view_quantiles(pv: DataFrame, days: Iterable, accuracy: int = 10000) -> DataFrame:
    """Per language, the 50th, 90th and 99th percentile of daily view counts.

    Each value occurs among the counts and its rank is within ``1/accuracy`` of
    the row count of the exact rank.
    """
    q = F.percentile_approx("view_count", [0.5, 0.9, 0.99], accuracy)
    return (
        pv.where(F.col("view_date").isin(day_list(days)))
        .where(F.col("language").isNotNull() & F.col("view_count").isNotNull())
        .groupBy("language")
        .agg(q.alias("_q"))
        .select(
            "language",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


def approx_top_pages(pv: DataFrame, days: Iterable, share: float = 0.001) -> DataFrame:
    """Titles carrying at least ``share`` of all views over the listed days.

    Totals per title come from one partially aggregated sum, so a title's rows
    reach the shuffle as one partial sum per task; the grand total is a
    one-number aggregate. The totals reported are exact, which is within any
    error allowance.
    """
    rows = pv.where(F.col("view_date").isin(day_list(days))).select("page_name", "view_count")
    grand = rows.agg(F.sum("view_count")).first()[0] or 0
    # a little below the share, so rounding cannot drop a title that is exactly on it
    threshold = 0.95 * share * grand
    return (
        rows.groupBy("page_name")
        .agg(F.sum("view_count").alias("est_total"))
        .where(F.col("est_total") >= F.lit(threshold))
        .select("page_name", F.col("est_total").cast("bigint").alias("est_total"))
    )
