"""The dump-file manifest: what the dump site lists, what is held, what is late.

Everything works on tables of file names and listing pages, which grow with the
number of hours, not with the page views themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetally.functions.days import date_spine, month_locations
from pagetally.functions.parsing import HOURLY_DUMP_NAME, base_name, is_hourly_dump, name_day, name_hour
from pagetally.operators.joins import anti_join_pending_files
from pagetally.schemas import as_date

# The href value of every <a> tag, with its quotes: other attributes are passed over
# whole, so neither their values nor names that end in href count.
_VALUE = r"""(?:"[^"]*"|'[^']*'|[^\s>"']+)"""
ANCHOR_HREF = rf"""(?i)<a(?:\s+(?!href[\s=])[^\s>"'=]+(?:\s*=\s*{_VALUE})?)*\s+href\s*=\s*({_VALUE})"""

# Bits that number the hours of all dates.
HOUR_BITS = 28


def anchor_targets(html: str) -> Column:
    """The href values of all ``<a>`` tags of a page, in either quote style or none."""
    found = F.regexp_extract_all(html, F.lit(ANCHOR_HREF), 1)
    return F.transform(found, lambda v: F.regexp_replace(v, r"""^["']|["']$""", ""))


def held_dump_files(files: DataFrame) -> DataFrame:
    """Held hourly dumps with base name, day and hour read from the name.

    Uses the roll-up's rule for names: 'pageviews' in the base name and ending
    '.gz'. Day or hour is NULL where the name does not read as one.
    """
    name = base_name("path")
    return files.where(is_hourly_dump(name)).select(
        "path",
        name.alias("file_name"),
        name_day(name).alias("view_date"),
        name_hour(name).alias("view_hour"),
        *[c for c in files.columns if c not in ("path",)],
    )


def dump_file_calendar(files: DataFrame) -> DataFrame:
    """Each held file named exactly ``pageviews-YYYYMMDD-HHMMSS.gz`` with a real
    day and an hour 00-23, as ``(path, file_name, view_date, view_hour)``."""
    name = base_name("path")
    day = name_day(name)
    hour = name_hour(name)
    return (
        files.where(name.rlike(HOURLY_DUMP_NAME))
        .select("path", name.alias("file_name"), day.alias("view_date"), hour.alias("view_hour"))
        .where(F.col("view_date").isNotNull() & F.col("view_hour").isNotNull())
    )


def files_per_day(files: DataFrame) -> DataFrame:
    """Held hourly dump names grouped by the day in the name, sorted by code point.

    A day holds at most a few dozen files, so its list is small.
    """
    return (
        held_dump_files(files)
        .where(F.col("view_date").isNotNull())
        .groupBy("view_date")
        .agg(F.sort_array(F.collect_list("file_name")).alias("file_names"))
        .withColumn("n_files", F.size("file_names").cast("int"))
    )


def hour_completeness(files: DataFrame) -> DataFrame:
    """Per day with a held hourly dump: distinct hours held and whether all 24 are."""
    return (
        held_dump_files(files)
        .where(F.col("view_date").isNotNull() & F.col("view_hour").isNotNull())
        .groupBy("view_date")
        # at most 24 hours a day: a small set, combined map-side in one shuffle
        .agg(F.size(F.collect_set("view_hour")).cast("int").alias("n_hours"))
        .withColumn("is_complete", F.col("n_hours") == F.lit(24))
    )


def missing_hours(spark: SparkSession, files: DataFrame, first_day, last_day) -> DataFrame:
    """Every hour from ``first_day`` to ``last_day`` (inclusive) with no held dump.

    The hours of the range come from ``range`` arithmetic, one row per hour.
    """
    first, last = as_date(first_day), as_date(last_day)
    n_hours = max(((last - first).days + 1) * 24, 0)
    hours = spark.range(n_hours).select(
        F.date_add(F.lit(first), (F.col("id") / 24).cast("int")).alias("view_date"),
        (F.col("id") % 24).cast("int").alias("view_hour"),
    )
    held = (
        held_dump_files(files)
        .where(F.col("view_date").isNotNull() & F.col("view_hour").isNotNull())
        .select("view_date", "view_hour")
    )
    return hours.join(held, ["view_date", "view_hour"], "left_anti")


def late_arrivals(files: DataFrame) -> DataFrame:
    """Held dumps that landed after a dump of a strictly later hour, with the number
    of such later-hour files.

    Two hours, as binary numbers, agree down to one bit in which the later hour has a
    one. So the files are taken once per bit, grouped by the bits above it, and in order
    of landing each file with a zero counts the ones before it. A pair of files meets in
    exactly one group. Groups are cut by the hour of landing, whose counts are summed
    first, so no task sorts the whole listing and no two files are ever compared.
    """
    used = (
        held_dump_files(files)
        .where(F.col("view_date").isNotNull() & F.col("view_hour").isNotNull() & F.col("modified_at").isNotNull())
        .select(
            "path",
            "view_date",
            "view_hour",
            "modified_at",
            (F.unix_date("view_date").cast("bigint") * 24 + F.col("view_hour") + (1 << HOUR_BITS - 1)).alias("_slot"),
            F.unix_micros("modified_at").alias("_landed"),
        )
    )
    group = ["_bit", "_above"]
    halves = used.withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(HOUR_BITS - 1)))).select(
        *used.columns,
        "_bit",
        F.expr("shiftright(_slot, _bit + 1)").alias("_above"),
        F.expr("shiftright(_slot, _bit) & 1").alias("_later"),
        F.floor(F.col("_landed") / 3_600_000_000).alias("_landing_hour"),
    )
    earlier_hours = Window.partitionBy(*group).orderBy("_landing_hour").rowsBetween(Window.unboundedPreceding, -1)
    per_hour = halves.groupBy(*group, "_landing_hour").agg(F.sum("_later").alias("_n")).select(
        *group, "_landing_hour", F.coalesce(F.sum("_n").over(earlier_hours), F.lit(0)).alias("_before")
    )
    # times are whole microseconds, so "strictly before" is up to one less
    same_hour = Window.partitionBy(*group, "_landing_hour").orderBy("_landed").rangeBetween(Window.unboundedPreceding, -1)
    return (
        halves.withColumn("_within", F.coalesce(F.sum("_later").over(same_hour), F.lit(0)))
        .where("_later = 0")
        .join(per_hour, [*group, "_landing_hour"])
        .groupBy("path", "view_date", "view_hour", "modified_at")
        .agg(F.sum(F.col("_before") + F.col("_within")).alias("n_overtaken"))
        .where("n_overtaken > 0")
    )


def extract_dump_links(pages: DataFrame, suffix: str = ".gz") -> DataFrame:
    """Anchor targets ending in ``suffix`` in each listing page, as
    ``(url, link)`` with ``link = url + '/' + href``; repeats stay."""
    hrefs = pages.select("url", F.explode(anchor_targets("html")).alias("href"))
    return hrefs.where(F.col("href").endswith(F.lit(suffix))).select(
        "url", F.concat(F.col("url"), F.lit("/"), F.col("href")).alias("link")
    )


def fetch_manifest(
    spark: SparkSession,
    pages: DataFrame,
    files: DataFrame,
    start,
    end,
    newest_first: bool = True,
    base: str = "https://dumps.example.net/other/pageviews",
) -> DataFrame:
    """The hourly page-view dumps listed for the months of a date range and not
    yet held, with each file's day and hour.

    The day list is half-open (newest first: ``end`` down to the day after
    ``start``; otherwise ``start`` up to the day before ``end``); only its months
    reach the listing urls, so whole months are taken. A file is held when a
    held path has exactly its base name.
    """
    days = date_spine(spark, start, end, ascending=not newest_first)
    months = month_locations(days, base).select("url")
    listed = pages.join(months, "url", "left_semi")
    hrefs = listed.select("url", F.explode(anchor_targets("html")).alias("href"))
    wanted = hrefs.where(F.col("href").endswith(".gz") & F.col("href").contains("pageviews")).select(
        F.concat(F.col("url"), F.lit("/"), F.col("href")).alias("link"),
        F.col("href").alias("file_name"),
        name_day("href").alias("view_date"),
        name_hour("href").alias("view_hour"),
    )
    held = files.select(base_name("path").alias("file_name"))
    # every column follows from the link, so whole-row distinct is one hash aggregate
    return anti_join_pending_files(wanted.distinct(), held).select("link", "file_name", "view_date", "view_hour")
