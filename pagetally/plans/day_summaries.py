"""Small summaries per day and language that answer questions over any span of days.

A summary holds the exact views and a HyperLogLog sketch of the titles. Sketches merge, so a
title seen on several days counts once, and a report reads kilobytes per day in place of the
daily table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetally.operators.aggregates import presence_totals
from pagetally.schemas import day_list

SCHEMA = "language string, total long, titles binary, view_date date"
# Registers of a sketch as a power of two; the usual error is below one percent.
SKETCH_SIZE = 14


def renew_summaries(pv: DataFrame, path: str, days: Iterable | None = None) -> None:
    """Write the summaries of the listed days of a daily table, or of all its days, in place of
    those stored before. Summaries of other days stay. A null language is one of its own."""
    rows = pv if days is None else pv.where(F.col("view_date").isin(day_list(days)))
    summed = rows.groupBy("view_date", "language").agg(
        F.sum("view_count").alias("total"), F.hll_sketch_agg("page_name", SKETCH_SIZE).alias("titles")
    )
    summed.select("language", "total", "titles", "view_date").repartition("view_date").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("view_date").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path).select("view_date", "language", "total", "titles")


def rolling_language_reach(summaries: DataFrame, span: int = 28) -> DataFrame:
    """For each stored day and language, the views and the estimated number of different titles
    over the ``span`` days up to it: ``view_date, language, total, n_pages``.

    A language with views in the span has a row even for a day without any. Days that are not
    stored have no rows and add nothing. Rows without a language are left out.
    """
    known = summaries.where(F.col("language").isNotNull())
    covered = F.explode(F.sequence("view_date", F.date_add("view_date", span - 1))).alias("view_date")
    # Only dates are repeated; a sketch stays on its own day and is read through the window.
    due = known.select("language", covered).distinct().join(summaries.select("view_date").distinct(), "view_date", "left_semi")
    window = Window.partitionBy("language").orderBy(F.unix_date("view_date")).rangeBetween(1 - span, 0)
    return due.join(known, ["view_date", "language"], "left").select(
        "view_date", "language", F.sum("total").over(window).alias("total"),
        F.hll_sketch_estimate(F.hll_union_agg("titles").over(window)).alias("n_pages"),
    )


def language_totals(summaries: DataFrame, days: Iterable, presence: str = "all") -> DataFrame:
    """Views per language over the days, as ``reports.language_totals`` gives them from the
    daily table."""
    return presence_totals(summaries.select("view_date", "language", F.col("total").alias("view_count")), "language", days, presence)
