"""A daily table kept in versions: readers see each load whole or not at all, any version can
be read again, and the last load can be undone.

Rows are stored once, in a folder per load and day. A small log says which load gives a day
from which version on; it is written after the rows, so rows of a stopped load are never
read. One writer at a time may change a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pagetally.plans.daily_load import valid_daily_rows
from pagetally.schemas import DAILY_VIEWS

ROWS = "language string, page_name string, view_count long, load string, view_date date"
LOG = "entry long, version int, view_date date, load string"
FIRST = "first"


def create_versioned_table(rows: DataFrame, path: str) -> None:
    """Store ``rows`` as version 0 of a new table at ``path``."""
    _write(rows.withColumn("load", F.lit(FIRST)), path)
    _log(rows.sparkSession, path, [(0, 0, None, FIRST)])


def load_versions(spark: SparkSession, lines: DataFrame, path: str) -> int:
    """Load daily files day by day, earliest first; returns the newest version.

    Each day with a valid line makes one version, in which its rows replace the day's. The
    versions of one call appear together.
    """
    entries, kept = _entries(spark, path)
    load = uuid.uuid4().hex
    _write(valid_daily_rows(lines).withColumn("load", F.concat_ws("_", F.lit(load), "view_date")), path)
    loaded = _rows(spark, path).where(F.col("load").startswith(load)).select("view_date", "load").distinct()
    days = sorted((r.view_date, r.load) for r in loaded.collect())  # one per day
    newest = kept[-1].version
    if days:
        _log(spark, path, [(entries + k, newest + 1 + k, *day) for k, day in enumerate(days)])
    return newest + len(days)


def undo_last_load(spark: SparkSession, path: str) -> int:
    """Go back to the version before the newest one and return its number."""
    entries, kept = _entries(spark, path)
    if len(kept) == 1:
        raise LookupError("version 0 has no load to undo")
    _log(spark, path, [(entries, kept[-1].version, None, None)])
    return kept[-2].version


def read_version(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The daily table as of ``version``, the newest one by default."""
    _, kept = _entries(spark, path)
    if version is not None and not 0 <= version <= kept[-1].version:
        raise LookupError(f"no version {version}; the newest is {kept[-1].version}")
    current = {e.view_date: e.load for e in kept[1:] if version is None or e.version <= version}
    # Loads and days are folders, so only those of this version are listed and read.
    first = (F.col("load") == FIRST) & F.coalesce(~F.col("view_date").isin(list(current)), F.lit(True))
    return _rows(spark, path).where(first | F.col("load").isin(list(current.values()))).select(*DAILY_VIEWS.fieldNames())


def version_totals(spark: SparkSession, path: str) -> DataFrame:
    """Rows and views per version and day; every stored row is read once, whatever the
    number of versions that show it."""
    _, kept = _entries(spark, path)
    newest, spans, replaced = kept[-1].version, [], {}
    for e in reversed(kept[1:]):
        spans.append((e.load, e.view_date, e.version, replaced.get(e.view_date, newest + 1) - 1))
        replaced[e.view_date] = e.version
    spans += [(FIRST, day, 0, version - 1) for day, version in replaced.items()]
    shown = spark.createDataFrame(spans, "load string, view_date date, since int, until int")
    sums = _rows(spark, path).groupBy("load", "view_date").agg(
        F.count("*").alias("n_rows"), F.sum("view_count").alias("total")
    )
    versions = F.sequence(F.coalesce("since", F.lit(0)), F.coalesce("until", F.lit(newest)))
    return (
        sums.join(F.broadcast(shown), ["load", "view_date"], "left")
        .where((F.col("load") == FIRST) | F.col("since").isNotNull())
        .select(F.explode(versions).alias("version"), "view_date", "n_rows", "total")
    )


def _entries(spark: SparkSession, path: str) -> tuple[int, list[Row]]:
    """How many entries the log has, and those in force by version (one per load)."""
    log = spark.read.schema(LOG).parquet(f"{path}/log").orderBy("entry").collect()
    kept: list[Row] = []
    for e in log:
        while kept and kept[-1].version >= e.version:
            kept.pop()
        if e.load:
            kept.append(e)
    return len(log), kept


def _log(spark: SparkSession, path: str, entries: list[tuple]) -> None:
    # One file, so that all entries appear at once.
    spark.createDataFrame(entries, LOG).coalesce(1).write.mode("append").parquet(f"{path}/log")


def _rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ROWS).parquet(f"{path}/rows")


def _write(rows: DataFrame, path: str) -> None:
    keys = ["view_date", "language", "page_name"]
    (
        rows.select(*DAILY_VIEWS.fieldNames(), "load")
        .withColumn("_from", F.spark_partition_id())
        .repartitionByRange(*keys, "_from")
        .drop("_from")
        .sortWithinPartitions(*keys)
        .write.mode("append")
        .partitionBy("load", "view_date")
        .parquet(f"{path}/rows")
    )
