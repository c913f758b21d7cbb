"""Search in titles by an index of three-letter pieces.

The index says which data files hold a piece in any of their titles. A search for a word
opens only the files that hold all its pieces, and gives the same rows as a search through
the whole table. It pays where the table's files are sorted by title, as
``ingest.write_daily_table`` leaves them, and the word is rare.

Files are indexed once. A file that is not in the index yet is read by every search, so
results are whole between a load and the next run of ``index_titles``; entries of files that
a load has replaced are passed over.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.operators.filters import contains, like
from pagetally.schemas import DAILY_VIEWS
from pagetally.session import path_exists

PIECE = 3
SCHEMA = "piece string, file string"
# The piece under which every indexed file is listed.
LISTED = ""


def index_titles(spark: SparkSession, table: str, index: str) -> int:
    """Add the table's new files to the index at ``index``; returns their number."""
    new = sorted(set(_files(spark, table)) - _indexed(spark, index, [LISTED]))
    if new:
        titles = _read(spark, table, new).select("page_name", F.input_file_name().alias("file"))
        places = F.sequence(F.lit(1), F.length("page_name") - (PIECE - 1))
        pieces = F.when(
            F.length("page_name") >= PIECE, F.transform(places, lambda at: F.substring("page_name", at, F.lit(PIECE)))
        )
        found = titles.select("file", F.explode(F.array_distinct(pieces)).alias("piece")).distinct()
        listed = spark.createDataFrame([(LISTED, file) for file in new], SCHEMA)
        # In order of pieces, so that a search skips nearly all of the index too.
        found.select("piece", "file").unionByName(listed).repartitionByRange("piece", "file").sortWithinPartitions(
            "piece"
        ).write.mode("append").parquet(index)
    return len(new)


def titles_containing(spark: SparkSession, table: str, index: str, text: str) -> DataFrame:
    """The table's rows whose title contains ``text``, case-sensitively and without wildcards."""
    return _search(spark, table, index, [text]).where(contains(F.col("page_name"), text))


def titles_like(spark: SparkSession, table: str, index: str, pattern: str) -> DataFrame:
    """The table's rows whose whole title fits an SQL LIKE pattern (see ``filters.like``)."""
    runs = re.findall(r"(?:\\.|[^%_\\])+", pattern, re.S)
    return _search(spark, table, index, [re.sub(r"\\(.)", r"\1", run, flags=re.S) for run in runs]).where(
        like(F.col("page_name"), pattern)
    )


def candidate_files(spark: SparkSession, table: str, index: str, words: list[str]) -> list[str]:
    """The table's files that may hold a title with all the words: those that hold all their
    pieces, and those not indexed yet."""
    pieces = sorted({word[at : at + PIECE] for word in words for at in range(len(word) - PIECE + 1)})
    files = _files(spark, table)
    if not pieces:
        return files
    known = _indexed(spark, index, [LISTED])
    holding = _indexed(spark, index, pieces)
    return [file for file in files if file in holding or file not in known]


def _search(spark: SparkSession, table: str, index: str, words: list[str]) -> DataFrame:
    files = candidate_files(spark, table, index, words)
    rows = _read(spark, table, files) if files else spark.createDataFrame([], DAILY_VIEWS)
    return rows.select(*DAILY_VIEWS.fieldNames())


def _files(spark: SparkSession, table: str) -> list[str]:
    return spark.read.schema(DAILY_VIEWS).parquet(table).inputFiles()


def _read(spark: SparkSession, table: str, files: list[str]) -> DataFrame:
    return spark.read.schema(DAILY_VIEWS).option("basePath", table).parquet(*map(unquote, files))


def _indexed(spark: SparkSession, index: str, pieces: list[str]) -> set[str]:
    """Names of the indexed files that hold all the pieces."""
    if not path_exists(spark, index):
        return set()
    held = spark.read.schema(SCHEMA).parquet(index).where(F.col("piece").isin(pieces))
    return {r.file for r in held.groupBy("file").agg(F.count_distinct("piece").alias("n")).where(F.col("n") == len(pieces)).collect()}
