"""Keys that tell rows apart where ids repeat or are null."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window, functions as F

from pagetally.session import fresh_dir

ROW = "_row_key"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """The same rows with a whole number of their own in ``ROW``.

    Rows are written with their keys, so every later reading finds the same ones.
    """
    path = fresh_dir(docs.sparkSession, "rows")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def with_file_row_keys(docs: DataFrame) -> DataFrame:
    """``with_row_keys`` without a copy for a table just as it is read from Parquet files: a
    row's key follows from its file and its place there, so every reading finds the same."""
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    except AnalysisException:
        return with_row_keys(docs)
    # One row per file.
    files = docs.select(F.col("_metadata.file_path").alias("_file")).distinct().select(
        "_file", F.row_number().over(Window.orderBy("_file")).cast("long").alias("_nth")
    )
    key = F.shiftleft("_nth", 40) + F.col("_place")
    return placed.join(F.broadcast(files), "_file").select(*(f"`{c}`" for c in docs.columns), key.alias(ROW))
