"""Day labels, day keys, day lists and monthly listing locations as columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from pagetally.schemas import as_date


def day_key(view_date: Column | str = "view_date") -> Column:
    """The integer YYYYMMDD of a date (20240105)."""
    return F.date_format(_col(view_date), "yyyyMMdd").cast("int")


def day_label(view_date: Column | str = "view_date") -> Column:
    """The table-name label of a date: 't' and YYYYMMDD ('t20240105')."""
    return F.concat(F.lit("t"), F.date_format(_col(view_date), "yyyyMMdd"))


def tag_day(df: DataFrame, column: str = "view_date") -> DataFrame:
    """Add ``day_label`` and ``day_key`` for a date column."""
    return df.withColumn("day_label", day_label(column)).withColumn("day_key", day_key(column))


def days_frame(spark: SparkSession, days: list[dt.date]) -> DataFrame:
    """A one-column DataFrame of the given days; its size is the list's length."""
    return spark.createDataFrame([(d,) for d in days], StructType([StructField("view_date", DateType())]))


def date_spine(spark: SparkSession, start, end, ascending: bool = True) -> DataFrame:
    """The half-open list of days between two dates, as the dump download used it.

    Ascending gives ``start`` up to the day before ``end``; descending gives
    ``end`` down to the day after ``start``. Built with ``range``, so it never
    collects anything.
    """
    start, end = as_date(start), as_date(end)
    n = max((end - start).days, 0)
    ids = spark.range(n)
    if ascending:
        day = F.date_add(F.lit(start), F.col("id").cast("int"))
    else:
        day = F.date_sub(F.lit(end), F.col("id").cast("int"))
    return ids.select(day.alias("view_date"), F.col("id").alias("seq"))


def month_locations(days: DataFrame, base: str) -> DataFrame:
    """Distinct zero-padded ``base/YYYY/YYYY-MM`` listing locations for a set of days."""
    return days.select(
        F.year("view_date").alias("year"),
        F.month("view_date").alias("month"),
        F.concat_ws(
            "/",
            F.lit(base.rstrip("/")),
            F.date_format("view_date", "yyyy"),
            F.date_format("view_date", "yyyy-MM"),
        ).alias("url"),
    ).distinct()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
