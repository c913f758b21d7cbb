"""Care of the stored daily table: checks against its source files and joined spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions.parsing import daily_file_day
from pagetally.plans.daily_load import valid_daily_rows

KEY = ["view_date", "language", "page_name"]
# Percent-encoded bytes standing together.
ENCODED_BYTES = "(?:%[0-9A-Fa-f]{2})+"


def reconcile_daily_load(lines: DataFrame, pv: DataFrame) -> DataFrame:
    """Keys whose rows or views differ between the daily files and the stored table, on the
    days that have a file. Both sides are summed in one aggregation, where a null language
    is a key like any other."""
    days = lines.select(daily_file_day("path").alias("view_date")).where("view_date is not null").distinct()
    stored = pv.join(F.broadcast(days), "view_date", "left_semi")  # one row per day
    side = lambda rows, in_file: rows.select(*KEY, "view_count", F.lit(in_file).alias("_in_file"))
    in_file = F.col("_in_file")
    views = F.col("view_count")
    compared = (
        side(valid_daily_rows(lines), True)
        .unionByName(side(stored, False))
        .groupBy(*KEY)
        .agg(
            F.count_if(in_file).alias("file_rows"),
            F.count_if(~in_file).alias("stored_rows"),
            F.sum(F.when(in_file, views)).alias("file_views"),
            F.sum(F.when(~in_file, views)).alias("stored_views"),
        )
    )
    same = (F.col("file_rows") == F.col("stored_rows")) & F.col("file_views").eqNullSafe(F.col("stored_views"))
    status = (
        F.when(F.col("stored_rows") == 0, "missing").when(F.col("file_rows") == 0, "extra").otherwise("changed")
    )
    return compared.where(~same).select(
        *KEY, status.alias("status"), "file_rows", "stored_rows", "file_views", "stored_views"
    )


def plain_title(title: Column) -> Column:
    """A title with its percent-encoded characters decoded once and spaces as underscores.
    If any run of encoded bytes is not UTF-8, nothing in the title is decoded."""
    runs = F.regexp_extract_all(title, F.lit(ENCODED_BYTES), 0)
    text = F.transform(
        runs, lambda run: F.try_validate_utf8(F.unhex(F.replace(run, F.lit("%"), F.lit(""))).cast("string"))
    )
    between = F.split(title, ENCODED_BYTES, -1)
    joined = F.array_join(F.transform(between, lambda part, k: F.concat(part, F.coalesce(F.get(text, k), F.lit("")))), "")
    decoded = F.when(title.contains("%") & ~F.exists(text, F.isnull), joined).otherwise(title)
    return F.translate(decoded, " ", "_")


def join_title_spellings(spark: SparkSession, pv: DataFrame, table_path: str) -> DataFrame:
    """Write a copy of the daily table to the new folder ``table_path``, partitioned by day,
    in which all spellings of a title are one row, and return it."""
    stored = pv.groupBy(*KEY).agg(F.sum("view_count").alias("view_count"))
    joined = (
        stored.withColumn("page_name", plain_title(F.col("page_name")))
        .groupBy(*KEY)
        .agg(F.sum("view_count").alias("view_count"), F.count("*").alias("n_spellings"))
    )
    joined.repartitionByRange(*KEY).write.partitionBy("view_date").parquet(table_path)
    schema = "language string, page_name string, view_count long, n_spellings long, view_date date"
    return spark.read.schema(schema).parquet(table_path).select(*KEY, "view_count", "n_spellings")
