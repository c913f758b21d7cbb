"""The reports over the daily table.

Each report is one pruned scan of the listed days and at most one aggregation,
with the same plan depth for any number of days. Days listed twice count once.
Text matching is case-sensitive on the raw title: ``contains`` is a plain
substring, ``like`` an SQL pattern with backslash escapes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetally.functions.days import days_frame, tag_day
from pagetally.operators.aggregates import presence_totals
from pagetally.operators.filters import like
from pagetally.operators.ordering import limit_then_filter, number_rows, top_k, top_k_per_group
from pagetally.schemas import DAILY_VIEWS, day_list


def language_totals(pv: DataFrame, days: Iterable, presence: str = "all") -> DataFrame:
    """Views per language over the listed days; with ``presence="all"`` only
    languages with a row on every listed day. NULL language is its own group."""
    return presence_totals(pv, "language", days, presence)


def prefix_page_totals(pv: DataFrame, days: Iterable, prefix: str, presence: str = "all") -> DataFrame:
    """Views per title starting with ``prefix`` over the listed days, across
    languages; '_' and '%' in the prefix are ordinary characters."""
    rows = pv.where(F.col("page_name").startswith(F.lit(prefix)))
    return presence_totals(rows, "page_name", days, presence)


def top_pages(pv: DataFrame, day, k: int = 50) -> DataFrame:
    """A day's k most viewed stored rows, not regrouped: by views descending,
    then title and language ascending (NULL language first)."""
    rows = pv.where(F.col("view_date") == F.lit(day_list([day])[0])).where(
        F.col("view_count").isNotNull()
    )
    order = [F.desc("view_count"), F.asc("page_name"), F.asc_nulls_first("language")]
    return top_k(rows, order, k).select("rank", "page_name", "language", "view_count")


def top_pages_in_language(pv: DataFrame, day, language: str = "en", k: int = 50) -> DataFrame:
    """A day's k most viewed stored rows of one language."""
    rows = (
        pv.where(F.col("view_date") == F.lit(day_list([day])[0]))
        .where(F.col("language") == F.lit(language))
        .where(F.col("view_count").isNotNull())
    )
    order = [F.desc("view_count"), F.asc("page_name")]
    return top_k(rows, order, k).select("rank", "page_name", "language", "view_count")


def top_pages_per_language(pv: DataFrame, day, k: int = 50) -> DataFrame:
    """A day's k most viewed stored rows within every language at once."""
    rows = (
        pv.where(F.col("view_date") == F.lit(day_list([day])[0]))
        .where(F.col("language").isNotNull() & F.col("view_count").isNotNull())
        .select("language", "page_name", "view_count")
    )
    order = [F.desc("view_count"), F.asc("page_name")]
    return top_k_per_group(rows, ["language"], order, k).select(
        "language", F.col("rank").cast("int").alias("rank"), "page_name", "view_count"
    )


def keyword_series(pv: DataFrame, days: Iterable, keyword: str, literal: bool = False) -> DataFrame:
    """For each requested day, the views of every title matching ``keyword``.

    With ``literal=False`` a title matches ``LIKE '%keyword%'``; with
    ``literal=True`` it must contain the keyword as a plain substring. A day
    with no match still gets a row, with a NULL total. Both sides of the final
    join hold at most one row per requested day, so it is a small broadcast.
    """
    wanted = day_list(days)
    if literal:
        match = F.col("page_name").contains(F.lit(keyword))
    else:
        match = like(F.col("page_name"), f"%{keyword}%")
    sums = (
        pv.where(F.col("view_date").isin(wanted))
        .where(match)
        .groupBy("view_date")
        .agg(F.sum("view_count").alias("total"))
    )
    requested = days_frame(pv.sparkSession, wanted)
    return requested.join(sums, "view_date", "left").select("view_date", "total")


def page_rows_by_day(pv: DataFrame, days: Iterable, pattern: str, literal: bool = False) -> DataFrame:
    """Stored rows of the listed days whose whole title fits an SQL LIKE pattern
    (or equals ``pattern`` when ``literal``), unaggregated."""
    match = F.col("page_name") == F.lit(pattern) if literal else like(F.col("page_name"), pattern)
    return pv.where(F.col("view_date").isin(day_list(days))).where(match).select(
        *DAILY_VIEWS.fieldNames()
    )


def page_total(pv: DataFrame, days: Iterable, page: str, presence: str = "all") -> DataFrame:
    """One exact title's views over the listed days and all languages, with the
    first day of the caller's list; no row if the title misses the presence rule."""
    wanted = day_list(days)
    rows = pv.where(F.col("page_name") == F.lit(page))
    return presence_totals(rows, "page_name", wanted, presence).select(
        "page_name", F.lit(wanted[0]).alias("first_date"), "total"
    )


def keyword_leaderboard(pv: DataFrame, days: Iterable, text: str) -> DataFrame:
    """Views per title containing ``text`` over any of the listed days, most viewed first."""
    rows = pv.where(F.col("page_name").contains(F.lit(text)))
    return presence_totals(rows, "page_name", days, presence="any").orderBy(
        F.desc("total"), F.asc("page_name")
    )


def keyword_pages(pv: DataFrame, days: Iterable, text: str) -> DataFrame:
    """Per day, the views of each title containing ``text``, across languages."""
    return (
        pv.where(F.col("view_date").isin(day_list(days)))
        .where(F.col("page_name").contains(F.lit(text)))
        .groupBy("view_date", "page_name")
        .agg(F.sum("view_count").alias("view_count"))
    )


def keyword_common_pages(
    pv: DataFrame, days: Iterable, text: str, language: str | None = None
) -> DataFrame:
    """Views per title containing ``text`` for titles seen on every listed day,
    optionally within one language; most viewed first."""
    rows = pv.where(F.col("page_name").contains(F.lit(text)))
    if language is not None:
        rows = rows.where(F.col("language") == F.lit(language))
    return presence_totals(rows, "page_name", days, presence="all").orderBy(
        F.desc("total"), F.asc("page_name")
    )


def union_days_by_title(pv: DataFrame, days: Iterable, text: str) -> DataFrame:
    """Rows of the listed days whose title contains ``text``, numbered by title
    descending, then day, language and count ascending (NULLs first)."""
    rows = (
        pv.where(F.col("view_date").isin(day_list(days)))
        .where(F.col("page_name").contains(F.lit(text)))
        .select(*DAILY_VIEWS.fieldNames())
    )
    order = [
        F.desc("page_name"),
        F.asc("view_date"),
        F.asc_nulls_first("language"),
        F.asc_nulls_first("view_count"),
    ]
    return number_rows(rows, order, "position")


def capped_keyword_scan(pv: DataFrame, day, text: str, n: int = 10000) -> DataFrame:
    """The first ``n`` rows of a day in title order, then those containing ``text``."""
    rows = pv.where(F.col("view_date") == F.lit(day_list([day])[0])).select(*DAILY_VIEWS.fieldNames())
    order = [F.asc("page_name"), F.asc_nulls_first("language"), F.asc_nulls_first("view_count")]
    return limit_then_filter(rows, order, n, F.col("page_name").contains(F.lit(text)))


def tag_days(pv: DataFrame) -> DataFrame:
    """Each distinct day with its ``tYYYYMMDD`` label and integer ``YYYYMMDD`` key."""
    return tag_day(pv.select("view_date").distinct())


def language_share(pv: DataFrame, days: Iterable) -> DataFrame:
    """Per listed day, each language's views and its share of that day's views.

    The day totals come from a window over the per-language sums, partitioned by
    day, so it sees one row per language and day.
    """
    per_language = (
        pv.where(F.col("view_date").isin(day_list(days)))
        .groupBy("view_date", "language")
        .agg(F.sum("view_count").alias("total"))
    )
    day_total = F.sum("total").over(Window.partitionBy("view_date"))
    return per_language.withColumn("share", F.col("total").cast("double") / day_total.cast("double"))


def trending_pages(pv: DataFrame, before, after, k: int = 20) -> DataFrame:
    """The k titles whose views grew most from one day to another, across
    languages; a title missing on a day counts zero views there. Ties are
    broken by title."""
    first, second = day_list([before])[0], day_list([after])[0]
    rows = pv.where(F.col("view_date").isin(list({first, second})))
    totals = rows.groupBy("page_name").agg(
        F.coalesce(F.sum(F.when(F.col("view_date") == F.lit(first), F.col("view_count"))), F.lit(0)).alias(
            "before_views"
        ),
        F.coalesce(F.sum(F.when(F.col("view_date") == F.lit(second), F.col("view_count"))), F.lit(0)).alias(
            "after_views"
        ),
    )
    growth = totals.withColumn("growth", F.col("after_views") - F.col("before_views"))
    return top_k(growth, [F.desc("growth"), F.asc("page_name")], k).select(
        "rank", "page_name", "before_views", "after_views", "growth"
    )


def weekday_profile(pv: DataFrame, days: Iterable) -> DataFrame:
    """Per language and day of the week (1 = Sunday ... 7 = Saturday), the number
    of listed days seen and the average of those days' total views."""
    per_day = (
        pv.where(F.col("view_date").isin(day_list(days)))
        .groupBy("view_date", "language")
        .agg(F.sum("view_count").alias("total"))
    )
    return per_day.groupBy(F.dayofweek("view_date").alias("weekday"), "language").agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("total").alias("avg_total")
    )
