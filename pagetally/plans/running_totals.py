"""Day totals that grow as batches of files land, kept in a fixed number of copies.

A batch adds the sums of its own files to the latest total of each day it touches. A day has
two places for its total. A batch reads one and writes the other, so it can be run again after
a stop, and what is stored follows the days held, not the number of batches. A batch must be
finished before the next one starts, as both a stream's micro-batches and scheduled runs are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from pagetally.session import path_exists

_MARKS = [StructField("batch", LongType()), StructField("place", IntegerType())]


def add_batch(spark: SparkSession, sums: DataFrame, batch: int, path: str) -> list[dt.date]:
    """Add one batch's views to the totals at ``path`` and return the days that it has rows of.

    ``sums`` has ``view_date``, any other keys and ``view_count``; keys may repeat, and rows
    without a count are left out. Batch numbers ascend. The rows are written before they are
    used, so files are parsed once, and summed together with the totals held, so they are
    moved between tasks once. The totals lie in ranges of their keys.
    """
    schema = StructType([*sums.schema.fields, *_MARKS])
    _write(sums.withColumns({"batch": F.lit(batch).cast("long"), "place": F.lit(0)}), f"{path}/batch", ["place"])
    if not path_exists(spark, f"{path}/batch"):
        return []
    own = spark.read.schema(schema).parquet(f"{path}/batch").where((F.col("batch") == batch) & F.col("view_count").isNotNull())
    own = own.select(*sums.columns)
    days = [r[0] for r in own.select("view_date").distinct().collect() if r[0] is not None]
    if not days:
        return []
    held = _places(spark, path, schema, days, batch - 1)
    rows = own
    if held:
        rows = own.unionByName(_read(spark, path, schema, held).select(*sums.columns))
    keys = [c for c in sums.columns if c != "view_count"]
    second = F.col("view_date").isin([day for day, place in held.items() if place == 0])
    totals = rows.repartitionByRange(*keys).groupBy(*keys).agg(F.sum("view_count").alias("view_count"))
    marked = totals.withColumns({"batch": F.lit(batch).cast("long"), "place": F.when(second, 1).otherwise(0)})
    _write(marked.sortWithinPartitions("view_date", "place", *keys), f"{path}/totals", ["view_date", "place"])
    return days


def day_totals(spark: SparkSession, path: str, schema: StructType, days: list[dt.date], batch: int) -> DataFrame:
    """The totals of some days as the batches up to ``batch`` left them, the last or the last
    but one to touch each day. ``schema`` is that of the sums."""
    marked = StructType([*schema.fields, *_MARKS])
    held = _places(spark, path, marked, days, batch)
    if not held:
        return spark.createDataFrame([], schema)
    return _read(spark, path, marked, held).select(*schema.fieldNames())


def _places(spark: SparkSession, path: str, schema: StructType, days: list[dt.date], upto: int) -> dict[dt.date, int]:
    """Where each day's latest total lies; at most two small rows per day reach the driver."""
    if not path_exists(spark, f"{path}/totals"):
        return {}
    stored = spark.read.schema(schema).parquet(f"{path}/totals")
    marks = stored.where(F.col("view_date").isin(days) & (F.col("batch") <= upto))
    latest = marks.groupBy("view_date", "place").agg(F.max("batch").alias("batch")).collect()
    return {r.view_date: r.place for r in sorted(latest, key=lambda r: r.batch)}


def _read(spark: SparkSession, path: str, schema: StructType, held: dict[dt.date, int]) -> DataFrame:
    first, second = ([day for day, place in held.items() if place == k] for k in (0, 1))
    day, place = F.col("view_date"), F.col("place")
    chosen = (day.isin(first) & (place == 0)) | (day.isin(second) & (place == 1))
    return spark.read.schema(schema).parquet(f"{path}/totals").where(chosen)


def _write(rows: DataFrame, path: str, by: list[str]) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)
