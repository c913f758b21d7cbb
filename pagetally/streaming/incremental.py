"""Keeping the daily table current while hourly dump files land.

Both jobs read the landing folder with Structured Streaming's file source, whose
checkpoint records which files were processed, so a restart resumes without
counting a file twice. No watermark is used: dump files can land days after
their hour and must still count in full.

``incremental_rollup`` keeps no aggregation state. Each micro-batch adds the views
of its new files, per day, language and title, to the running totals of the
days they touch (see ``running_totals``) and overwrites just those days of the
daily table. Replaying a batch writes the same rows to the same places, so a
crash between the writes is harmless.

``streaming_language_counts`` does the same per day and language.
``publish_complete_days`` follows the files themselves, so that even an empty one
counts for its hour, and publishes a day once all its hours are there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from pagetally.plans.ingest import (
    classify_hourly_lines,
    countable_lines,
    read_daily_table,
    sum_usable_lines,
    write_ranges,
)
from pagetally.plans.landed_files import ReadLines, lines_of_files, publish_batch
from pagetally.plans.running_totals import add_batch, day_totals
from pagetally.schemas import DAILY_VIEWS

# The file source ignores files older than this relative to the newest one. A hundred
# years reaches back before any file's time stamp, so no late file is ignored.
MAX_FILE_AGE = "36500d"

LANGUAGE_COUNTS = StructType(
    [
        StructField("view_date", DateType()),
        StructField("language", StringType()),
        StructField("view_count", LongType()),
    ]
)


def dump_file_stream(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of hourly dumps as they land under ``landing_root``, as ``(path, line)``."""
    reader = (
        spark.readStream.format("text")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*pageviews*.gz")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_root).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")
    )


def _start(stream_writer, checkpoint_path: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = stream_writer.option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def incremental_rollup(
    spark: SparkSession,
    landing: str | DataFrame,
    table_path: str,
    staging_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "10 minutes",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start keeping the daily table at ``table_path`` current with the landing folder.

    With ``available_now`` the query processes every file not yet seen and stops
    (the scheduled-job form); otherwise it keeps running every ``interval``.
    Input files are left in place. ``landing`` is the folder where dump files land,
    or any streaming frame of ``(path, line)``.

    ``staging_path`` holds the running totals of each day. The work per batch
    follows what landed and the days it touches.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        rollup_batch(spark, batch, batch_id, table_path, staging_path)

    stream = landing if isinstance(landing, DataFrame) else dump_file_stream(spark, landing, max_files_per_trigger)
    return _start(stream.writeStream.foreachBatch(process), checkpoint_path, available_now, interval)


def rollup_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, table_path: str, staging_path: str
) -> None:
    """Fold one micro-batch of dump lines into the daily table (see
    ``incremental_rollup``); running it again for the same batch changes nothing."""
    days = add_batch(spark, countable_lines(batch), batch_id, staging_path)
    if days:
        write_ranges(day_totals(spark, staging_path, DAILY_VIEWS, days, batch_id), table_path)


def language_counts_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, table_path: str, staging_path: str
) -> None:
    """Fold one micro-batch of dump lines into the running views per day and
    language, rewriting the touched days of the table."""
    sums = sum_usable_lines(classify_hourly_lines(batch), ["view_date", "language"])
    days = add_batch(spark, sums, batch_id, staging_path)
    if days:
        (
            day_totals(spark, staging_path, LANGUAGE_COUNTS, days, batch_id)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("view_date")
            .parquet(table_path)
        )


def dump_file_arrivals(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly dump files as they land under ``landing_root``, as ``(path, modified_at)``."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*pageviews*.gz")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_root).select("path", F.col("modificationTime").alias("modified_at"))


def publish_complete_days(
    spark: SparkSession,
    landing: str | DataFrame,
    published_path: str,
    state_path: str,
    checkpoint_path: str,
    read_lines: ReadLines | None = None,
    k: int = 50,
    available_now: bool = True,
    interval: str = "10 minutes",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start publishing each day's ``k`` most viewed rows once files of all 24 hours landed.

    A day with missing hours is held back. A file that lands after its day was published
    has the day published again, from all its files. ``landing`` is the folder where dump
    files land, or a streaming frame of ``(path, modified_at)`` with ``read_lines`` to get the
    lines of such paths. Read the result with ``landed_files.read_published``.
    """
    lines = read_lines or lines_of_files(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        publish_batch(spark, batch, batch_id, lines, published_path, state_path, k)

    stream = landing if isinstance(landing, DataFrame) else dump_file_arrivals(spark, landing, max_files_per_trigger)
    return _start(stream.writeStream.foreachBatch(process), checkpoint_path, available_now, interval)


def streaming_language_counts(
    spark: SparkSession,
    landing: str | DataFrame,
    table_path: str,
    staging_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "10 minutes",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start keeping running views per day and language as dump files land.

    Each micro-batch sums its lines per day and language and adds them to the
    running day totals (see ``running_totals``), then rewrites the touched days
    of ``table_path``. The totals live in written tables, not in the stream's
    state, so a restart resumes from the checkpoint's file log without
    re-reading anything. Read them with ``read_language_counts``.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        language_counts_batch(spark, batch, batch_id, table_path, staging_path)

    stream = landing if isinstance(landing, DataFrame) else dump_file_stream(spark, landing, max_files_per_trigger)
    return _start(stream.writeStream.foreachBatch(process), checkpoint_path, available_now, interval)


def read_language_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The current running total per day and language."""
    return spark.read.schema(LANGUAGE_COUNTS).parquet(table_path).select(*LANGUAGE_COUNTS.fieldNames())


def read_incremental_table(spark: SparkSession, table_path: str) -> DataFrame:
    return read_daily_table(spark, table_path)
