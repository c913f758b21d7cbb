"""From hourly dump lines to the daily table.

The roll-up is one aggregation: parse every line with built-in expressions, sum
by day, language and title (partial sums before the shuffle), then write the
table partitioned by day, replacing only the days present in the input.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetally.functions.parsing import (
    base_name,
    is_hourly_dump,
    language_of,
    name_day_digits,
    name_hour,
    parse_count,
    parse_yyyymmdd,
    whitespace_fields,
)
from pagetally.operators.aggregates import presence_totals
from pagetally.schemas import DAILY_VIEWS


def hourly_lines_of_dumps(lines: DataFrame) -> DataFrame:
    """Keep the lines of files named like hourly dumps: 'pageviews' in the base
    name and ending '.gz' (no projectviews, '_proc' copies or partial downloads)."""
    return lines.where(is_hourly_dump(base_name("path")))


def classify_hourly_lines(lines: DataFrame) -> DataFrame:
    """Every line of the hourly dumps with its parsed fields and a validity flag.

    A line is valid when, split on runs of spaces and tabs, it has at least three
    fields and the third is a decimal integer that fits 64 bits; later fields are
    ignored. ``usable`` adds that the file name gives a day.
    """
    # Each step uses columns of the step before, not their expressions, so that a name or
    # a line is taken apart once however many columns need its parts.
    fields = F.col("fields")
    parts = hourly_lines_of_dumps(lines).select("path", base_name("path").alias("name"), whitespace_fields("line").alias("fields"))
    texts = parts.select("*", name_day_digits("name").alias("digits"), F.get(fields, 2).alias("third"))
    parsed = texts.select("*", parse_yyyymmdd(F.col("digits")).alias("view_date"), parse_count(F.col("third")).alias("view_count"))
    valid = (F.size(fields) >= 3) & F.col("view_count").isNotNull()
    return parsed.select(
        "path",
        "view_date",
        name_hour("name").alias("view_hour"),
        F.get(fields, 0).alias("domain_code"),
        language_of(F.get(fields, 0)).alias("language"),
        F.get(fields, 1).alias("page_name"),
        "view_count",
        valid.alias("is_valid"),
        (valid & F.col("view_date").isNotNull()).alias("usable"),
    )


def parse_hourly_lines(lines: DataFrame) -> DataFrame:
    """Valid hourly rows ``(view_date, view_hour, domain_code, language, page_name,
    view_count)``; malformed lines are dropped whole."""
    return classify_hourly_lines(lines).where(F.col("usable")).select(
        "view_date", "view_hour", "domain_code", "language", "page_name", "view_count"
    )


def sum_usable_lines(classified: DataFrame, keys: list[str], out: str = "view_count") -> DataFrame:
    """Sum the counts of usable lines per key; keys seen only on bad lines vanish.

    Validity is applied inside the aggregate rather than as a filter before it:
    Catalyst would copy the parsing expressions into such a filter, so every
    line would be split twice. This way each line is parsed once, in one
    generated projection, and feeds the partial aggregate directly.
    """
    usable = F.col("usable")
    return (
        classified.groupBy(*keys)
        .agg(
            F.sum(F.when(usable, F.col("view_count"))).alias(out),
            F.count_if(usable).alias("_usable"),
        )
        .where(F.col("_usable") > 0)
        .drop("_usable")
    )


def rollup_hourly_lines(lines: DataFrame) -> DataFrame:
    """The daily table computed from hourly dump lines, one row per day,
    language and title."""
    rows = sum_usable_lines(classify_hourly_lines(lines), ["view_date", "language", "page_name"])
    return rows.select(*DAILY_VIEWS.fieldNames())


def countable_lines(lines: DataFrame) -> DataFrame:
    """Hourly dump lines as rows of the daily table that are still to be summed; a line that
    is not usable has no count. Like ``sum_usable_lines`` this parses each line once."""
    counted = F.when(F.col("usable"), F.col("view_count")).alias("view_count")
    return classify_hourly_lines(lines).select("view_date", "language", "page_name", counted)


def hourly_language_views(lines: DataFrame) -> DataFrame:
    """Views per day, hour and language, before the daily roll-up drops the hour."""
    return sum_usable_lines(classify_hourly_lines(lines), ["view_date", "view_hour", "language"])


def peak_hours(lines: DataFrame) -> DataFrame:
    """For each day and language, the hour with the most views (the earliest hour
    on a tie), with its views and the day's total for that language.

    The ranking is per day and language over at most 24 hourly sums, which a
    ``row_number() = 1`` filter keeps to one row per group before the shuffle.
    """
    hourly = hourly_language_views(lines)
    by_hour = Window.partitionBy("view_date", "language").orderBy(F.desc("view_count"), F.asc("view_hour"))
    day = Window.partitionBy("view_date", "language")
    return (
        hourly.withColumn("day_total", F.sum("view_count").over(day))
        .withColumn("_rank", F.row_number().over(by_hour))
        .where(F.col("_rank") == 1)
        .select(
            "view_date",
            "language",
            F.col("view_hour").alias("peak_hour"),
            F.col("view_count").alias("peak_views"),
            "day_total",
        )
    )


def dump_line_audit(lines: DataFrame) -> DataFrame:
    """Per hourly dump file: lines read, valid and dropped, and the views carried."""
    rows = classify_hourly_lines(lines)
    valid = F.col("is_valid")
    return rows.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(valid).alias("n_valid"),
        F.count_if(~valid).alias("n_dropped"),
        F.coalesce(F.sum(F.when(valid, F.col("view_count"))), F.lit(0)).cast("bigint").alias(
            "total_views"
        ),
    )


def write_daily_table(pv: DataFrame, path: str, extra: Sequence[str] = ()) -> None:
    """Write the daily table partitioned by ``view_date``, replacing only the days
    present in ``pv``. Columns named in ``extra`` are stored too.

    Rows are range-partitioned and sorted on day, language and title before the
    write. Each task then holds one contiguous key range, so a day is written as
    a few files rather than one per task, and each file's Parquet statistics
    cover a narrow span of languages and titles for filters to skip on.
    """
    write_ranges(
        pv.select(*DAILY_VIEWS.fieldNames(), *extra)
        # repeated rows of one key, from different input partitions, may go to
        # different files: many copies of one row never pile up in one task
        .withColumn("_from", F.spark_partition_id())
        .repartitionByRange("view_date", "language", "page_name", "_from")
        .drop("_from"),
        path,
    )


def write_ranges(pv: DataFrame, path: str) -> None:
    """Write the daily table as ``write_daily_table`` does, from rows whose partitions are
    ranges of day, language and title already: none moves to another task."""
    (
        pv.sortWithinPartitions("view_date", "language", "page_name")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("view_date")
        .parquet(path)
    )


def read_daily_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_daily_table`` with its declared types."""
    return spark.read.schema(DAILY_VIEWS).parquet(path).select(*DAILY_VIEWS.fieldNames())


def ingest_hourly_dumps(spark: SparkSession, lines: DataFrame, table_path: str) -> DataFrame:
    """Roll hourly dump lines up into the daily table at ``table_path``.

    Running it again over the same lines leaves the table unchanged, since each
    day present in the input is replaced whole.
    """
    write_daily_table(rollup_hourly_lines(lines), table_path)
    return read_daily_table(spark, table_path)


def dump_language_totals(
    spark: SparkSession,
    lines: DataFrame,
    table_path: str,
    days: Iterable,
    presence: str = "all",
) -> DataFrame:
    """Roll the dumps up into the daily table, then total views per language over
    the listed days (``presence`` as in ``language_totals``)."""
    table = ingest_hourly_dumps(spark, lines, table_path)
    return presence_totals(table, "language", days, presence)

