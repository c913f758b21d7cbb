"""A daily table stored in buckets of titles, so that days are compared title by title
without moving rows between machines.

All rows of a title lie in one bucket on every day. Joins, groupings and windows over
``page_name`` then work bucket by bucket, where a plain table would be shuffled each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetally.schemas import DAILY_VIEWS


def write_title_buckets(pv: DataFrame, name: str, location: str, buckets: int) -> DataFrame:
    """Store ``pv`` as the new table ``name`` at ``location`` and return it.

    A task later reads one bucket of all the days asked for, so choose ``buckets`` by that
    size: about one for every 200 MB. Each day has one file per bucket.
    """
    # The bucket that Spark gives a title, so that a day's bucket is written by one task.
    bucket = F.pmod(F.hash("page_name"), F.lit(buckets))
    (
        pv.select(*DAILY_VIEWS.fieldNames())
        .repartition("view_date", bucket)
        .write.mode("errorifexists")
        .format("parquet")
        .option("path", location)
        .partitionBy("view_date")
        .bucketBy(buckets, "page_name")
        .sortBy("page_name")
        .saveAsTable(name)
    )
    return pv.sparkSession.table(name).select(*DAILY_VIEWS.fieldNames())


def title_turnover(pv: DataFrame) -> DataFrame:
    """How many titles each language gained and lost from one day to the next.

    Per day and language: ``n_titles`` different titles, ``n_new`` of them not stored the day
    before, and ``n_gone`` stored the day before but not on this day. A day after which a
    language has no titles still has its row, with the titles that went. The first stored day
    has only new titles. Rows without a language are left out.
    """
    stored = pv.select("view_date").distinct()
    seen = pv.where(F.col("language").isNotNull()).groupBy("page_name", "language", "view_date").agg(F.lit(1).alias("_one"))
    title = Window.partitionBy("page_name", "language").orderBy("view_date")
    near = seen.select(
        "language", "view_date",
        F.coalesce(F.date_diff("view_date", F.lag("view_date").over(title)) != 1, F.lit(True)).alias("_new"),
        F.coalesce(F.date_diff(F.lead("view_date").over(title), "view_date") != 1, F.lit(True)).alias("_last"),
    )
    # A title is there on its day, and gone on the day after its last one in a row.
    events = F.array(
        F.struct("view_date", F.lit(1).alias("here"), F.col("_new").cast("int").alias("new"), F.lit(0).alias("gone")),
        F.struct(F.date_add("view_date", 1).alias("view_date"), F.lit(0).alias("here"), F.lit(0).alias("new"), F.col("_last").cast("int").alias("gone")),
    )
    return (
        near.select("language", F.explode(events).alias("e"))
        .groupBy("e.view_date", "language")
        .agg(F.sum("e.here").alias("n_titles"), F.sum("e.new").alias("n_new"), F.sum("e.gone").alias("n_gone"))
        .where("n_titles + n_gone > 0")
        .join(stored, "view_date", "left_semi")
    )
