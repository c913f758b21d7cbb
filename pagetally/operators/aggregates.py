"""Aggregations over hourly rows and the daily table.

Every sum here is a plain ``sum`` on BIGINT: Spark plans it as a partial
aggregate before the shuffle and a final one after, so a hot title or language
reaches the shuffle as one row per map task, not one per input row. Null counts
add nothing and a sum over only nulls stays NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.operators.filters import like
from pagetally.schemas import day_list

# Up to this many days, "present on every day" is one bit per day in a BIGINT,
# aggregated with bit_or in the same pass as the sum.
MAX_MASK_DAYS = 62


def rollup_daily(hourly: DataFrame) -> DataFrame:
    """Sum hourly counts into one row per day, two-letter language and title."""
    return hourly.groupBy("view_date", "language", "page_name").agg(
        F.sum("view_count").alias("view_count")
    )


def presence_totals(
    rows: DataFrame,
    key: str | list[str],
    days: Iterable,
    presence: str = "all",
    measure: str = "view_count",
    out: str = "total",
) -> DataFrame:
    """Sum ``measure`` per key over the listed days.

    ``presence="all"`` keeps only keys with at least one row on every listed day
    (a row with a NULL count still counts as present); ``"any"`` keeps every key
    seen on some listed day. This replaces a chain of per-day inner joins with
    one aggregation whose plan has the same depth for any number of days.
    """
    wanted = day_list(days)
    keys = [key] if isinstance(key, str) else list(key)
    rows = rows.where(F.col("view_date").isin(wanted))
    if presence == "any":
        return rows.groupBy(*keys).agg(F.sum(measure).alias(out))
    if presence != "all":
        raise ValueError(f"presence must be 'all' or 'any', not {presence!r}")
    n = len(wanted)
    if n <= MAX_MASK_DAYS:
        mask = day_bit(wanted)
        full = (1 << n) - 1
        return (
            rows.groupBy(*keys)
            .agg(F.sum(measure).alias(out), F.bit_or(mask).alias("_days"))
            .where(F.col("_days") == F.lit(full))
            .drop("_days")
        )
    per_day = rows.groupBy(*keys, "view_date").agg(F.sum(measure).alias(out))
    return (
        per_day.groupBy(*keys)
        .agg(F.sum(out).alias(out), F.count(F.lit(1)).alias("_days"))
        .where(F.col("_days") == F.lit(n))
        .drop("_days")
    )


def day_bit(days: list, column: str = "view_date") -> Column:
    """``1 << i`` for the row whose day is ``days[i]``; NULL for other days."""
    index = F.array_position(F.array(*[F.lit(d) for d in days]), F.col(column))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (index - 1).cast("int"))
    return F.when(index > 0, bit)


def views_by_language(pv: DataFrame, day) -> DataFrame:
    """One day's total views per language, most viewed first, ties by language.

    The result has one row per language, so it is sorted in one partition
    rather than range-partitioned (which would first sample it).
    """
    return (
        pv.where(F.col("view_date") == F.lit(day_list([day])[0]))
        .groupBy("language")
        .agg(F.sum("view_count").alias("total"))
        .repartition(1)
        .sortWithinPartitions(F.desc("total"), F.asc("language"))
    )


def views_by_page(pv: DataFrame, days: Iterable) -> DataFrame:
    """Views per title over the listed days, summed across languages."""
    return presence_totals(pv, "page_name", days, presence="any")


def total_views_matching(pv: DataFrame, days: Iterable, pattern: str) -> DataFrame:
    """One row: the views of every title fitting a LIKE pattern; NULL if none match."""
    return (
        pv.where(F.col("view_date").isin(day_list(days)))
        .where(like(F.col("page_name"), pattern))
        .agg(F.sum("view_count").alias("total"))
    )


def count_by_key(df: DataFrame, predicate: Column, key: str | list[str], out: str = "n") -> DataFrame:
    """Count the rows satisfying ``predicate`` per key."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.where(predicate).groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def count_matching_rows(pv: DataFrame, days: Iterable, text: str) -> DataFrame:
    """Per language (NULL its own group), the rows of the listed days whose title contains ``text``."""
    rows = pv.where(F.col("view_date").isin(day_list(days)))
    return count_by_key(rows, F.col("page_name").contains(F.lit(text)), "language")


def count_matching_pages(pv: DataFrame, day, language: str, text: str) -> DataFrame:
    """One row: distinct titles of one day and language that contain ``text`` (0 if none)."""
    return (
        pv.where(F.col("view_date") == F.lit(day_list([day])[0]))
        .where(F.col("language") == F.lit(language))
        .where(F.col("page_name").contains(F.lit(text)))
        .agg(F.count_distinct("page_name").alias("n_pages"))
    )


def rows_per_day(pv: DataFrame) -> DataFrame:
    """Stored rows per day, every row counted."""
    return pv.groupBy("view_date").agg(F.count(F.lit(1)).alias("n_rows"))


def language_daily_series(pv: DataFrame, days: Iterable) -> DataFrame:
    """Total views per day and language over the listed days."""
    return (
        pv.where(F.col("view_date").isin(day_list(days)))
        .groupBy("view_date", "language")
        .agg(F.sum("view_count").alias("total"))
    )


def title_language_spread(pv: DataFrame, days: Iterable) -> DataFrame:
    """Per day and title, the languages, rows and views; only titles stored under
    two or more languages that day (the rows a title-only key would collapse).

    A title's set of languages is bounded by the number of languages, so it is
    gathered as a set, combined map-side, in the same single shuffle as the
    counts; a distinct count would first shuffle by day, title and language.
    """
    return (
        pv.where(F.col("view_date").isin(day_list(days)))
        .groupBy("view_date", "page_name")
        .agg(
            F.size(F.collect_set("language")).cast("bigint").alias("n_languages"),
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("view_count").alias("total"),
        )
        .where(F.col("n_languages") >= 2)
    )
