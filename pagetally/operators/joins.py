"""Joins between days, running totals and file listings.

Each side is summed to one row per key before it is joined, so a title stored
under many languages never fans out a join. Adaptive execution picks broadcast
or sort-merge from the sizes it measures at run time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.functions.days import day_label
from pagetally.operators.aggregates import day_bit
from pagetally.schemas import day_list


def join_add_totals(totals: DataFrame, day_totals: DataFrame, key: str, measure: str = "total") -> DataFrame:
    """Inner join of a running total with one more day's total, adding the two.

    Keys missing on either side drop out, so a chain of these keeps only keys
    present every day; ``presence_totals`` computes the same in one pass.
    """
    a, b = totals.alias("a"), day_totals.alias("b")
    return a.join(b, key, "inner").select(
        key, (F.col(f"a.{measure}") + F.col(f"b.{measure}")).alias(measure)
    )


def compare_two_days(pv: DataFrame, left_day, right_day) -> DataFrame:
    """Titles with rows on both days, with each day's views side by side.

    One scan reads both days; a title's per-day sums come from one aggregation
    with conditional sums, so there is a single shuffle and no self-join.
    """
    left, right = day_list([left_day])[0], day_list([right_day])[0]
    rows = pv.where(F.col("view_date").isin(list({left, right})))
    on_left = F.col("view_date") == F.lit(left)
    on_right = F.col("view_date") == F.lit(right)
    return (
        rows.groupBy("page_name")
        .agg(
            F.sum(F.when(on_left, F.col("view_count"))).alias("left_views"),
            F.sum(F.when(on_right, F.col("view_count"))).alias("right_views"),
            F.max(on_left.cast("int")).alias("_l"),
            F.max(on_right.cast("int")).alias("_r"),
        )
        .where((F.col("_l") == 1) & (F.col("_r") == 1))
        .drop("_l", "_r")
    )


def join_lookup_days(left: DataFrame, right: DataFrame) -> DataFrame:
    """Look up each title of one day's totals in another's; misses drop out."""
    lt = left.groupBy("page_name").agg(F.sum("view_count").alias("left_views"))
    rt = right.groupBy("page_name").agg(F.sum("view_count").alias("right_views"))
    return lt.join(rt, "page_name", "inner")


def page_days_wide(pv: DataFrame, days: Iterable) -> DataFrame:
    """One row per title seen on every listed day, one column of views per day.

    The columns are ``tYYYYMMDD`` in date order. The day list is known up front,
    so this is a single aggregation with one conditional sum per day rather than
    a pivot that first scans for its values, and presence is one bit per day.
    """
    wanted = sorted(day_list(days))
    rows = pv.where(F.col("view_date").isin(wanted))
    labels = [f"t{d:%Y%m%d}" for d in wanted]
    sums = [
        F.sum(F.when(F.col("view_date") == F.lit(d), F.col("view_count"))).alias(label)
        for d, label in zip(wanted, labels)
    ]
    if len(wanted) <= 62:
        present = F.bit_or(day_bit(wanted)).alias("_days")
        full = (1 << len(wanted)) - 1
    else:
        present = F.count_distinct("view_date").alias("_days")
        full = len(wanted)
    return (
        rows.groupBy("page_name")
        .agg(*sums, present)
        .where(F.col("_days") == F.lit(full))
        .select("page_name", *labels)
    )


def anti_join_pending_files(listed: DataFrame, held: DataFrame, key: str = "file_name") -> DataFrame:
    """Listed files that are not held."""
    return listed.join(held.select(key).distinct(), key, "left_anti")


def with_day_label(df: DataFrame) -> DataFrame:
    """Add the ``tYYYYMMDD`` label of each row's day."""
    return df.withColumn("day_label", day_label("view_date"))
