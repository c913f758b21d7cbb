"""Which dump files were taken by which batch, and the jobs that follow from it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetally.plans.ingest import countable_lines, write_ranges
from pagetally.plans.manifest import held_dump_files
from pagetally.plans.running_totals import add_batch, day_totals
from pagetally.schemas import DAILY_VIEWS
from pagetally.session import path_exists

TAKEN = "path string, view_date date, view_hour int, modified_at timestamp, batch long"
KEPT_VIEWS = "language string, page_name string, view_count long, view_date date, batch long"
UPDATE_LOG = "view_date date, n_new_files long, n_hours int, views_before long, views_after long, run_at timestamp"

# Gives the lines, as (path, line), of a list of files.
ReadLines = Callable[[list[str]], DataFrame]


def lines_of_files(spark: SparkSession) -> ReadLines:
    """Read text files, gzip ones included, by their paths."""
    return lambda paths: spark.read.text(paths).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def listed_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly dump files under a folder, ``path, modified_at``, without reading them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*pageviews*.gz")
    return files.load(folder).select("path", F.col("modificationTime").alias("modified_at"))


def take_files(spark: SparkSession, files: DataFrame, batch: int, state_path: str) -> tuple[list[str], list[dt.date]]:
    """Record newly landed files under ``state_path``. Returns their paths and their days, also
    those of files without a valid line.

    Files that are no hourly dumps, or name no day, are passed over. Taking a batch again
    changes nothing.
    """
    named = held_dump_files(files).where(F.col("view_date").isNotNull()).select("path", "view_date", "view_hour", "modified_at")
    taken = named.distinct().withColumn("batch", F.lit(batch).cast("long"))
    taken.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(
        f"{state_path}/files"
    )
    if not path_exists(spark, f"{state_path}/files"):
        return [], []
    own = taken_files(spark, state_path).where(F.col("batch") == batch).select("path", "view_date").collect()  # a row per file
    return [r.path for r in own], sorted({r.view_date for r in own})


def taken_files(spark: SparkSession, state_path: str) -> DataFrame:
    return spark.read.schema(TAKEN).parquet(f"{state_path}/files")


def publish_batch(
    spark: SparkSession, files: DataFrame, batch: int, read_lines: ReadLines, published_path: str, state_path: str, k: int = 50
) -> None:
    """Take a batch of landed files, then write the ``k`` most viewed rows of every day that it
    touches and that has all 24 hours by now, in place of what was published before.

    The parsed lines are kept under ``state_path``, each once, by day and batch. They are summed
    only when their day is published, so a day that still lacks hours costs no more than that.
    """
    paths, days = take_files(spark, files, batch, state_path)
    if not days:
        return
    (
        countable_lines(read_lines(paths)).withColumn("batch", F.lit(batch).cast("long"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("view_date", "batch")
        .parquet(f"{state_path}/views")
    )
    hours = (
        taken_files(spark, state_path)
        .where(F.col("view_date").isin(days) & (F.col("batch") <= batch) & F.col("view_hour").isNotNull())
        .groupBy("view_date", "view_hour").agg(F.min("modified_at").alias("landed"))
    )
    complete = hours.groupBy("view_date").agg(F.count("*").alias("n"), F.max("landed").alias("complete_at")).where("n = 24")
    ready = [r.view_date for r in complete.collect()]  # a row per day of the batch
    # only the folders of these days are listed, however many days are held
    folders = [folder for day in ready if path_exists(spark, folder := f"{state_path}/views/view_date={day}")]
    if not folders:
        return
    views = spark.read.schema(KEPT_VIEWS).option("basePath", f"{state_path}/views").parquet(*folders)
    order = Window.partitionBy("view_date").orderBy(F.desc("view_count"), "page_name", "language")
    (
        views.where((F.col("batch") <= batch) & F.col("view_count").isNotNull())
        .groupBy("view_date", "language", "page_name").agg(F.sum("view_count").alias("view_count"))
        .join(F.broadcast(complete.drop("n")), "view_date")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("rank", "language", "page_name", "view_count", "complete_at", "view_date")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("view_date").parquet(published_path)
    )


def read_published(spark: SparkSession, published_path: str) -> DataFrame:
    """Each complete day's most viewed rows, as last published."""
    schema = "rank int, language string, page_name string, view_count long, complete_at timestamp, view_date date"
    if not path_exists(spark, published_path):
        return spark.createDataFrame([], schema).select("view_date", *[c.split()[0] for c in schema.split(", ")[:-1]])
    return spark.read.schema(schema).parquet(published_path).select(
        "view_date", "rank", "language", "page_name", "view_count", "complete_at"
    )


def nightly_update(
    spark: SparkSession, files: DataFrame, run_at: dt.datetime, read_lines: ReadLines, table_path: str, log_path: str, state_path: str
) -> DataFrame:
    """Bring the daily table up to date with the files that landed before ``run_at`` and that no
    earlier run took, and return the log of all runs.

    ``files`` lists the dump files, ``path, modified_at``. Only the days of new files are
    rewritten. The log has a row per run and day, written last: a run that was stopped is done
    again, and one that is in the log changes nothing. Runs must come in the order of their times.
    """
    batch = int(run_at.replace(tzinfo=run_at.tzinfo or dt.timezone.utc).timestamp() * 1_000_000)
    done = read_update_log(spark, log_path)
    if done.where(F.col("run_at") >= F.timestamp_micros(F.lit(batch))).isEmpty():
        new = files.where(F.col("modified_at") < F.timestamp_micros(F.lit(batch)))
        if path_exists(spark, f"{state_path}/files"):
            earlier = taken_files(spark, state_path).where(F.col("batch") < batch).select("path")
            new = new.join(earlier, "path", "left_anti")
        paths, days = take_files(spark, new, batch, state_path)
        if days:
            add_batch(spark, countable_lines(read_lines(paths)), batch, state_path)
            before, after = (day_totals(spark, state_path, DAILY_VIEWS, days, b) for b in (batch - 1, batch))
            write_ranges(after, table_path)
            views = lambda totals, name: totals.groupBy("view_date").agg(F.sum("view_count").alias(name))
            taken = taken_files(spark, state_path).where(F.col("view_date").isin(days) & (F.col("batch") <= batch))
            (
                taken.groupBy("view_date").agg(
                    F.count_if(F.col("batch") == batch).alias("n_new_files"),
                    F.size(F.collect_set("view_hour")).alias("n_hours"),
                )
                .join(views(before, "views_before"), "view_date", "left").join(views(after, "views_after"), "view_date", "left")
                .fillna(0, ["views_before", "views_after"])
                .withColumn("run_at", F.timestamp_micros(F.lit(batch)))
                .select("view_date", "n_new_files", "n_hours", "views_before", "views_after", "run_at")
                .coalesce(1).write.mode("append").parquet(log_path)
            )
    return read_update_log(spark, log_path)


def read_update_log(spark: SparkSession, log_path: str) -> DataFrame:
    """What each run changed: ``run_at, view_date, n_new_files, n_hours, views_before, views_after``."""
    log = spark.read.schema(UPDATE_LOG).parquet(log_path) if path_exists(spark, log_path) else spark.createDataFrame([], UPDATE_LOG)
    return log.select("run_at", "view_date", "n_new_files", "n_hours", "views_before", "views_after")
