"""Loading daily aggregate files into the daily table.

Only files named ``aggregateviews-YYYYMMDD`` (optionally ``.gz``) are daily
files; the date in the name is the day of every row. A line loads when it splits
on single spaces into exactly three fields with an integer count; every other
line is set aside with a reason. Nothing is summed or de-duplicated on load.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pagetally.functions.parsing import daily_file_day, parse_count, space_fields
from pagetally.operators.merge import last_write_wins, upsert_by_key
from pagetally.schemas import DAILY_VIEWS, LEDGER, QUARANTINE
from pagetally.session import fresh_dir, path_exists

FIELD_COUNT = "field_count"
BAD_COUNT = "bad_count"


def classify_daily_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines of daily files with their day, fields and, for bad lines, a reason.

    ``reason`` is 'field_count' when a line does not have exactly three
    single-space fields (an empty line has one empty field; a fused line has
    five or more), else 'bad_count' when the third is not a 64-bit integer, else
    NULL. Columns named in ``keep`` are carried through.
    """
    fields = space_fields("line")
    return (
        lines.select("path", "line", *keep, daily_file_day("path").alias("view_date"), fields.alias("_f"))
        .where(F.col("view_date").isNotNull())
        .withColumn("view_count", parse_count(F.get("_f", 2)))
        .select(
            "path",
            "line",
            *keep,
            "view_date",
            F.get("_f", 0).alias("language"),
            F.get("_f", 1).alias("page_name"),
            "view_count",
            F.when(F.size("_f") != 3, F.lit(FIELD_COUNT))
            .when(F.col("view_count").isNull(), F.lit(BAD_COUNT))
            .alias("reason"),
        )
    )


def valid_daily_rows(lines: DataFrame) -> DataFrame:
    """The rows the daily files load: one per valid line, unchanged."""
    return (
        classify_daily_lines(lines)
        .where(F.col("reason").isNull())
        .select(*DAILY_VIEWS.fieldNames())
    )


def quarantine_bad_rows(lines: DataFrame) -> DataFrame:
    """Every line of a daily file that cannot be loaded, with its file and reason."""
    return (
        classify_daily_lines(lines)
        .where(F.col("reason").isNotNull())
        .select(*QUARANTINE.fieldNames())
    )


def load_ledger(lines: DataFrame) -> DataFrame:
    """Per daily file: lines loaded and rejected; 'success' when any line loaded."""
    return ledger_from_classified(classify_daily_lines(lines))


def ledger_from_classified(classified: DataFrame) -> DataFrame:
    ok = F.col("reason").isNull()
    return (
        classified.groupBy("path")
        .agg(F.count_if(ok).alias("n_loaded"), F.count_if(~ok).alias("n_rejected"))
        .withColumn(
            "status", F.when(F.col("n_loaded") > 0, F.lit("success")).otherwise(F.lit("failure"))
        )
        .select(*LEDGER.fieldNames())
    )


def write_loaded_files(
    spark: SparkSession, lines: DataFrame, table_path: str, quarantine_path: str, ledger_path: str
) -> None:
    """Write the lines of some daily files: rows to the table, bad lines to the
    quarantine, then one ledger entry per file.

    Everything is stamped with a new load id. The ledger is written last and tells which
    load of a day counts, so a load replaces the whole day, whatever its file was called
    before and even if no line of it is valid now, and what a stopped run left behind is
    never read. The lines are parsed once and staged in the shared folder.
    """
    staged = fresh_dir(spark, "daily_lines")
    classify_daily_lines(lines).write.parquet(staged)
    load = F.lit(f"load-{time.time_ns():020d}")
    classified = spark.read.parquet(staged).withColumn("load", load)
    (
        classified.where(F.col("reason").isNull())
        .select(*DAILY_VIEWS.fieldNames(), "load")
        .repartitionByRange("view_date", "language", "page_name")
        .sortWithinPartitions("view_date", "language", "page_name")
        .write.mode("append")
        .partitionBy("view_date", "load")
        .parquet(table_path)
    )
    bad = classified.where(F.col("reason").isNotNull())
    bad.select(*QUARANTINE.fieldNames(), "view_date", "load").write.mode("append").parquet(quarantine_path)
    entries = ledger_from_classified(classified).withColumn("view_date", daily_file_day("path"))
    entries.withColumn("load", load).write.mode("append").parquet(ledger_path)


def current_loads(spark: SparkSession, ledger_path: str) -> DataFrame:
    """``view_date, load``: the load that counts for each day (one small row per day)."""
    return spark.read.parquet(ledger_path).groupBy("view_date").agg(F.max("load").alias("load"))


def _current(rows: DataFrame, ledger_path: str) -> DataFrame:
    """The stored rows of each day's current load."""
    return rows.join(F.broadcast(current_loads(rows.sparkSession, ledger_path)), ["view_date", "load"])


def read_loaded_table(spark: SparkSession, table_path: str, ledger_path: str) -> DataFrame:
    """The daily table written by the daily-file loads."""
    schema = StructType([*DAILY_VIEWS.fields, StructField("load", StringType())])
    return _current(spark.read.schema(schema).parquet(table_path), ledger_path).select(*DAILY_VIEWS.fieldNames())


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """One entry per file of each day's current load."""
    return _current(spark.read.parquet(ledger_path), ledger_path).select(*LEDGER.fieldNames())


def read_quarantine(spark: SparkSession, quarantine_path: str, ledger_path: str) -> DataFrame:
    """The rejected lines of each day's current load."""
    return _current(spark.read.parquet(quarantine_path), ledger_path).select(*QUARANTINE.fieldNames())


def load_daily_files(
    spark: SparkSession,
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    ledger_path: str,
) -> DataFrame:
    """Load daily files into the day-partitioned table, quarantine the bad lines
    and record each file's outcome; returns the loaded table. Days that the files
    do not name stay as they are; reloading the same files gives the same table."""
    write_loaded_files(spark, lines, table_path, quarantine_path, ledger_path)
    return read_loaded_table(spark, table_path, ledger_path)


def daily_file_paths(lines: DataFrame) -> list[str]:
    """Paths of the daily files among the lines; one short string per file."""
    rows = lines.where(daily_file_day("path").isNotNull()).select("path").distinct().collect()
    return sorted(r[0] for r in rows)


def finished_files(spark: SparkSession, ledger_path: str) -> set[str]:
    """Paths the ledger records as done (one short string per file); empty
    before the first run."""
    if not path_exists(spark, ledger_path):
        return set()
    return {r[0] for r in read_ledger(spark, ledger_path).select("path").collect()}


def resume_daily_load(
    spark: SparkSession,
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    ledger_path: str,
    files_per_run: int | None = None,
    max_runs: int | None = None,
) -> DataFrame:
    """Load the daily files not yet recorded as done, about ``files_per_run`` at a time.

    A run may be stopped anywhere: files whose ledger entry was written are
    skipped next time, and a file stopped half way is loaded again. The files of a
    day are loaded together, since a load replaces its days. ``max_runs`` bounds how
    many runs this call makes, so a caller can spread the load over several calls.
    Returns the table.
    """
    done = finished_files(spark, ledger_path)
    days: dict[str, list[str]] = {}
    for path in daily_file_paths(lines):
        days.setdefault(path.rpartition("/")[2].removesuffix(".gz"), []).append(path)
    pending = [paths for _, paths in sorted(days.items()) if not done.issuperset(paths)]
    runs: list[list[str]] = []
    for paths in pending:
        if not runs or (files_per_run and len(runs[-1]) + len(paths) > files_per_run):
            runs.append([])
        runs[-1].extend(paths)
    for batch in runs[:max_runs]:
        # a filter on the path reaches the scan, so a run reads its own files only
        write_loaded_files(spark, lines.where(F.col("path").isin(batch)), table_path, quarantine_path, ledger_path)
    return read_loaded_table(spark, table_path, ledger_path)


def upsert_daily_rows(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """The stored table with rows parsed from daily files merged in by
    ``(view_date, language, page_name)``: an update replaces every stored row
    with its key. Where the files repeat a key with different counts, the
    largest count is kept, so the merge gives the same rows however the input
    is split. Write the result to a new location.

    Only the days the updates touch take part in the join; rows of every other
    day pass straight through, so merging one day into years of history
    shuffles one day, not the table. The touched days are collected first (one
    date per day).
    """
    stored = stored.select(*DAILY_VIEWS.fieldNames())
    updates = valid_daily_rows(lines)
    days = [r[0] for r in updates.select("view_date").distinct().collect()]
    in_days = F.col("view_date").isin(days)
    merged = upsert_by_key(stored.where(in_days), updates, order="view_count")
    untouched = ~in_days | F.col("view_date").isNull()
    return stored.where(untouched).unionByName(merged)


def title_keyed_rows(lines: DataFrame, order: str | None = None) -> DataFrame:
    """The daily files as a store keyed by day and title alone would hold them:
    for each title, only the row written last survives, whatever its language.

    ``order`` names a column that tells when a line was written; a file's time, path and
    row index together do. Without it, lines count in the order the scan gives them.
    """
    ordered = lines.withColumn("_seq", F.col(order) if order else F.monotonically_increasing_id())
    rows = classify_daily_lines(ordered, keep=("_seq",)).where(F.col("reason").isNull())
    return last_write_wins(
        rows.select(*DAILY_VIEWS.fieldNames(), "_seq"), ["view_date", "page_name"], "_seq"
    ).select(*DAILY_VIEWS.fieldNames())
