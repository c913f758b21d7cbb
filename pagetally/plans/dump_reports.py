"""From a folder of hourly dumps to a daily table, and from the table to daily CSV reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetally.plans.ingest import ingest_hourly_dumps
from pagetally.sinks.files import read_report_csv, write_daily_csv
from pagetally.sources.files import read_hourly_dumps

COLUMNS = ["report", "view_date", "rank", "language", "page_name", "total"]


def daily_reports(spark: SparkSession, pv: DataFrame, report_folder: str, k: int = 50) -> None:
    """Write two reports for every day of a daily table: ``languages`` ranks all languages,
    ``pages`` the ``k`` most viewed rows. Each is a CSV file in the folder of its day;
    a day written before is replaced."""
    order = [F.desc("total"), F.asc("page_name"), F.asc("language")]
    day = Window.partitionBy("view_date")
    languages = pv.groupBy("view_date", "language").agg(F.sum("view_count").alias("total"))
    ranked = languages.withColumn("rank", F.row_number().over(day.orderBy(F.desc("total"), F.asc("language"))))
    write_daily_csv(ranked.select("view_date", "rank", "language", "total"), f"{report_folder}/languages", "rank")
    pages = pv.withColumnRenamed("view_count", "total")
    ranked = pages.withColumn("rank", F.row_number().over(day.orderBy(*order))).where(F.col("rank") <= k)
    write_daily_csv(ranked.select("view_date", "rank", "language", "page_name", "total"), f"{report_folder}/pages", "rank")


def read_daily_reports(spark: SparkSession, report_folder: str) -> DataFrame:
    """All lines of the reports in a folder; ``page_name`` is null in ``languages``."""
    languages = read_report_csv(
        spark, f"{report_folder}/languages", "rank int, language string, total long, view_date date"
    ).withColumns({"report": F.lit("languages"), "page_name": F.lit(None).cast("string")})
    pages = read_report_csv(
        spark, f"{report_folder}/pages", "rank int, language string, page_name string, total long, view_date date"
    ).withColumn("report", F.lit("pages"))
    return languages.select(*COLUMNS).unionByName(pages.select(*COLUMNS))


def dump_folder_to_reports(
    spark: SparkSession, dump_folder: str, table_path: str, report_folder: str, k: int = 50
) -> DataFrame:
    """Roll the gzip dumps under ``dump_folder`` up into the daily table ``table_path``,
    replacing only their days, write the table's daily reports and return their lines."""
    table = ingest_hourly_dumps(spark, read_hourly_dumps(spark, dump_folder), table_path)
    daily_reports(spark, table, report_folder, k)
    return read_daily_reports(spark, report_folder)
