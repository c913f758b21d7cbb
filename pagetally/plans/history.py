"""One continuous daily table from every source held, and daily files read without loss.

Some daily files have lines in which several records ran together: the count of one and the
language of the next share a field. Such lines are split here instead of being set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions.parsing import base_name, daily_file_day, name_day, name_hour, parse_count, space_fields
from pagetally.plans.daily_load import BAD_COUNT, FIELD_COUNT
from pagetally.plans.ingest import hourly_lines_of_dumps, rollup_hourly_lines, write_daily_table
from pagetally.schemas import DAILY_VIEWS, QUARANTINE
from pagetally.session import fresh_dir

# Where a day is taken from, best first.
SOURCES = ("dumps", "files", "stored", "partial")


def split_fused_lines(lines: DataFrame) -> DataFrame:
    """Lines of daily files with the records they hold, or the reason why they hold none.

    A line of ``2n + 1`` fields holds ``n`` records; every count but the last is followed, in
    its field, by the next record's language of two characters that are not digits.
    """
    fields = F.col("_f")
    last = F.floor((F.size(fields) - 3) / 2).cast("int")

    def record(i: Column) -> Column:
        before, count = F.get(fields, 2 * i), F.get(fields, 2 * i + 2)
        fused = count.substr(F.length(count) - 1, F.lit(2)).rlike(r"^[^0-9]{2}\z")
        number = F.when(i == last, count).when(fused, count.substr(F.lit(1), F.length(count) - 2))
        return F.struct(
            F.when(i == 0, before).otherwise(before.substr(F.length(before) - 1, F.lit(2))).alias("language"),
            F.get(fields, 2 * i + 1).alias("page_name"),
            parse_count(number).alias("view_count"),
        )

    odd = (F.size(fields) >= 3) & (F.size(fields) % 2 == 1)
    return (
        lines.select("path", "line", daily_file_day("path").alias("view_date"), space_fields("line").alias("_f"))
        .where(F.col("view_date").isNotNull())
        .select("path", "line", "view_date", F.when(odd, F.transform(F.sequence(F.lit(0), last), record)).alias("records"))
        .withColumn(
            "reason",
            F.when(F.col("records").isNull(), FIELD_COUNT)
            .when(F.exists("records", lambda r: r["view_count"].isNull()), BAD_COUNT),
        )
    )


def recovered_rows(lines: DataFrame) -> DataFrame:
    """One row per record of the daily files, with ``is_recovered`` for those of fused lines."""
    return (
        split_fused_lines(lines)
        .where(F.col("reason").isNull())
        .select("view_date", (F.size("records") > 1).alias("is_recovered"), F.inline("records"))
        .select(*DAILY_VIEWS.fieldNames(), "is_recovered")
    )


def recover_fused_lines(spark: SparkSession, lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Load the daily files, fused lines included, into the table at ``table_path``.

    Only days with a readable line are replaced. Unreadable lines go to ``quarantine_path``, a
    new folder for each load. Returns the loaded table.
    """
    unreadable = split_fused_lines(lines).where(F.col("reason").isNotNull())
    unreadable.select(*QUARANTINE.fieldNames()).write.parquet(quarantine_path)
    write_daily_table(recovered_rows(lines), table_path, ["is_recovered"])
    return _read(spark, table_path, "is_recovered boolean")


def rebuild_history(
    spark: SparkSession, hourly_lines: DataFrame, daily_lines: DataFrame, stored: DataFrame, table_path: str
) -> DataFrame:
    """Build a daily table at ``table_path`` that takes each day whole from its best source.

    That is the first of these with a row for the day: hourly dumps of all 24 hours
    (``dumps``), daily files (``files``), the ``stored`` table, hourly dumps of fewer hours
    (``partial``). Stored rows stay unchanged; those without a day count as one more day.
    """
    staged = fresh_dir(spark, "history")
    rollup_hourly_lines(hourly_lines).write.parquet(f"{staged}/dumps")
    recovered_rows(daily_lines).write.parquet(f"{staged}/files")
    name = base_name("path")
    hours = (
        hourly_lines_of_dumps(hourly_lines).select("path").distinct()
        .groupBy(name_day(name).alias("view_date")).agg(F.count_distinct(name_hour(name)).alias("_hours"))
    )
    columns = DAILY_VIEWS.fieldNames()
    dumps = spark.read.schema(DAILY_VIEWS).parquet(f"{staged}/dumps").join(F.broadcast(hours), "view_date")
    held = (
        dumps.select(*columns, F.when(F.col("_hours") == 24, "dumps").otherwise("partial").alias("source"))
        .unionByName(spark.read.parquet(f"{staged}/files").select(*columns, F.lit("files").alias("source")))
        .unionByName(stored.select(*columns, F.lit("stored").alias("source")))
    )
    rank = F.array_position(F.array(*map(F.lit, SOURCES)), F.col("source"))
    best = held.groupBy(F.col("view_date").alias("_day")).agg(F.min_by("source", rank).alias("_best"))
    # One row per day.
    chosen = held.join(F.broadcast(best), F.col("view_date").eqNullSafe(F.col("_day")) & (F.col("source") == F.col("_best")))
    write_daily_table(chosen, table_path, ["source"])
    return _read(spark, table_path, "source string")


def _read(spark: SparkSession, path: str, extra: str) -> DataFrame:
    schema = f"language string, page_name string, view_count long, {extra}, view_date date"
    return spark.read.schema(schema).parquet(path).select(*DAILY_VIEWS.fieldNames(), extra.split()[0])
