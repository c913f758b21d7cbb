"""Readers for raw text files and for tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read the Parquet table ``name`` kept under ``root`` (``root/name.parquet``)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_text_files(
    spark: SparkSession,
    root: str,
    glob: str | None = None,
    recursive: bool = True,
) -> DataFrame:
    """Lines of every text file under ``root`` as ``(path, line)``.

    Gzip files are decompressed by the codec their extension names. ``glob``
    filters file names (``pageviews*.gz``) before any file is opened. A gzip file
    cannot be split, so read parallelism is the number of files.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(root).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")
    )


def read_hourly_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the hourly dumps under a dump folder (``*pageviews*.gz`` only)."""
    return read_text_files(spark, root, glob="*pageviews*.gz")


def read_daily_files(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the daily aggregate files under a folder (``aggregateviews-*`` only)."""
    return read_text_files(spark, root, glob="aggregateviews-*")
