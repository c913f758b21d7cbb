"""Named result tables, expiring result rows and typed appends.

Tables are registered in the session catalog and stored as Parquet at a
location the caller gives, so a result can be read back by name while its files
live in the cluster's shared folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RESULT_TTL = dt.timedelta(hours=1)


def replace_result_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Drop the named table, recreate it with ``df``'s rows at a new ``location``
    and return it read back by name. Dropping the table forgets it; the files of
    earlier results stay where they were written."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    df.write.mode("errorifexists").option("path", location).format("parquet").saveAsTable(name)
    return spark.table(name)


def write_with_ttl(df: DataFrame, path: str, now: dt.datetime, ttl: dt.timedelta = RESULT_TTL) -> None:
    """Append result rows stamped ``expires_at = now + ttl``."""
    df.withColumn("expires_at", F.lit(now + ttl).cast("timestamp")).write.mode("append").parquet(path)


def read_live(spark: SparkSession, path: str, as_of: dt.datetime) -> DataFrame:
    """The stored result rows still live at ``as_of`` (``expires_at`` after it)."""
    return spark.read.parquet(path).where(F.col("expires_at") > F.lit(as_of).cast("timestamp"))


def purge_expired(spark: SparkSession, path: str, as_of: dt.datetime, new_path: str) -> DataFrame:
    """A retention run: write the rows still live at ``as_of`` to ``new_path``,
    which replaces ``path`` as the current table; expired rows are not carried.

    The live rows go to a new location because Spark cannot overwrite a path it
    is reading.
    """
    read_live(spark, path, as_of).write.mode("errorifexists").parquet(new_path)
    return spark.read.parquet(new_path)


def append_typed_rows(
    spark: SparkSession,
    rows: DataFrame | Iterable,
    schema: StructType,
    path: str,
) -> DataFrame:
    """Append records to the table at ``path`` under a declared schema.

    ``rows`` may be a DataFrame, which is cast to the schema by name (a column
    that cannot be cast is an error, not a silent NULL), or records the caller
    supplies, which are checked against the schema as they are read.
    """
    if isinstance(rows, DataFrame):
        frame = rows.to(schema)
    else:
        frame = spark.createDataFrame(list(rows), schema, verifySchema=True)
    frame.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _quote(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))
