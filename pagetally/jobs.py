"""One entry point per job, each taking ``(spark, root)``.

``root`` is a folder holding the input tables as ``root/<name>.parquet``:

* ``hourly_lines`` (path, line)  - lines of the hourly dump files;
* ``daily_lines`` (path, line)   - lines of the daily aggregate files;
* ``daily_views``                - the stored daily table;
* ``dump_files``                 - listing of the held dump files;
* ``index_pages``                - the dump site's monthly listing pages.

Every parameter has a default describing a standard workload over those tables
(a week of language totals, a day's top pages, and so on); pass other values
to run the same job for other days, words or titles. Jobs that write tables,
reports or files put them in a fresh folder under the session's shared folder
(``spark.checkpoint.dir``) and return what was written, read back (a CSV report
is read back from its file, which also proves the round trip), or the report's
rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from pagetally.functions.days import day_label
from pagetally.operators import aggregates, filters, joins, nested
from pagetally.plans import approx, daily_load, day_summaries, dump_reports, history, ingest, landed_files, manifest
from pagetally.plans import reports, sql_reports, title_buckets, title_links, title_search, trends, upkeep, versions
from pagetally.schemas import DAILY_VIEWS, DUMP_FILES, LINES, day_list, day_range
from pagetally.session import fresh_dir
from pagetally.sinks import files as file_sinks
from pagetally.sinks import jdbc, results
from pagetally.sources.files import read_table
from pagetally.sources import tables as table_sources
from pagetally.streaming import incremental

D = dt.date

# Default workloads.
WEEK = day_range(D(2024, 1, 8), D(2024, 1, 14))
FIRST_WEEK = day_range(D(2024, 1, 1), D(2024, 1, 7))
FEBRUARY_WEEK = day_range(D(2024, 2, 1), D(2024, 2, 7))
JANUARY = day_range(D(2024, 1, 1), D(2024, 1, 31))
REPORT_DAY = D(2024, 1, 20)
DUMP_WEEK = day_range(D(2024, 3, 4), D(2024, 3, 10))
SERIES_DAYS = [D(2024, 1, 1), D(2024, 1, 15), D(2024, 2, 1), D(2024, 2, 15), D(2024, 3, 1)]
LISTING_BASE = "https://dumps.example.net/other/pageviews"
SAMPLE_TITLES = (
    "Main_Page",
    "Special:Search",
    "-",
    "Hauptseite",
    "メインページ",
    "Main_Page",
    "Main-Page",
    "No_such_title_anywhere",
)


# ---------------------------------------------------------------- reference SQL
#
# Each job with a fixed answer has a reference query in plain SQL over the same
# tables (registered as views under their names), written for DuckDB. The tests
# run it beside the job and compare the rows. The helpers below render the
# jobs' default parameters as SQL literals.


def _sql_str(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _sql_days(days: Sequence) -> str:
    return ", ".join(f"DATE '{d.isoformat()}'" for d in day_list(days))


def _sql_contains(text: str) -> str:
    return f"strpos(page_name, {_sql_str(text)}) > 0"


# Hourly dump lines parsed as the roll-up parses them: files named with
# 'pageviews' and ending '.gz', fields split on runs of spaces and tabs, the
# count a decimal integer that fits 64 bits.
HOURLY_ROWS_SQL = r"""
hourly_named AS (
  SELECT path, line, regexp_extract(path, '[^/]*$') AS name,
         string_split_regex(trim(line, ' ' || chr(9)), '[ \t]+') AS f
  FROM hourly_lines
), hourly_parsed AS (
  SELECT path, line,
         CAST(try_strptime(regexp_extract(name, '^[^-]*-([0-9]{8})', 1), '%Y%m%d') AS DATE) AS view_date,
         CASE WHEN regexp_extract(name, '^[^-]*-[0-9]{8}-([0-9]{2})', 1) <> ''
              AND CAST(regexp_extract(name, '^[^-]*-[0-9]{8}-([0-9]{2})', 1) AS INT) <= 23
              THEN CAST(regexp_extract(name, '^[^-]*-[0-9]{8}-([0-9]{2})', 1) AS INT) END AS view_hour,
         f[1] AS domain_code, f[2] AS page_name,
         CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS view_count,
         len(f) >= 3 AS enough_fields
  FROM hourly_named
  WHERE strpos(name, 'pageviews') > 0 AND suffix(name, '.gz')
), hourly_valid AS (
  SELECT view_date, view_hour, domain_code, substr(domain_code, 1, 2) AS language, page_name, view_count
  FROM hourly_parsed
  WHERE enough_fields AND view_count IS NOT NULL AND view_date IS NOT NULL
)"""

# Daily file lines parsed as the loader parses them.
DAILY_LINES_SQL = r"""
daily_named AS (
  SELECT path, line, regexp_extract(path, '[^/]*$') AS name, string_split(line, ' ') AS f
  FROM daily_lines
), daily_classified AS (
  SELECT path, line,
         CAST(try_strptime(regexp_extract(name, '^aggregateviews-([0-9]{8})(\.gz)?$', 1), '%Y%m%d') AS DATE) AS view_date,
         f[1] AS language, f[2] AS page_name,
         CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS view_count,
         len(f) AS n_fields
  FROM daily_named
  WHERE regexp_full_match(name, 'aggregateviews-[0-9]{8}(\.gz)?')
), daily_checked AS (
  SELECT *, CASE WHEN n_fields <> 3 THEN 'field_count' WHEN view_count IS NULL THEN 'bad_count' END AS reason
  FROM daily_classified
  WHERE view_date IS NOT NULL
)"""

# Held hourly dumps from the file listing, with day and hour from the name.
HELD_DUMPS_SQL = r"""
held AS (
  SELECT path, modified_at, regexp_extract(path, '[^/]*$') AS file_name
  FROM dump_files
), held_dumps AS (
  SELECT path, modified_at, file_name,
         CAST(try_strptime(regexp_extract(file_name, '^[^-]*-([0-9]{8})', 1), '%Y%m%d') AS DATE) AS view_date,
         CASE WHEN regexp_extract(file_name, '^[^-]*-[0-9]{8}-([0-9]{2})', 1) <> ''
              AND CAST(regexp_extract(file_name, '^[^-]*-[0-9]{8}-([0-9]{2})', 1) AS INT) <= 23
              THEN CAST(regexp_extract(file_name, '^[^-]*-[0-9]{8}-([0-9]{2})', 1) AS INT) END AS view_hour
  FROM held
  WHERE strpos(file_name, 'pageviews') > 0 AND suffix(file_name, '.gz')
)"""


def _nest_sql(days: Sequence, text: str) -> str:
    return f"""
  SELECT view_date,
         list(struct_pack(language := language, page_name := page_name, view_count := view_count)
              ORDER BY language ASC NULLS FIRST, page_name ASC NULLS FIRST, view_count ASC NULLS FIRST)
           AS entry_list
  FROM daily_views
  WHERE view_date IN ({_sql_days(days)}) AND {_sql_contains(text)}
  GROUP BY view_date"""


def daily_views(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily table."""
    return read_table(spark, root, "daily_views", DAILY_VIEWS)


def hourly_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the hourly dump files, as (path, line)."""
    return read_table(spark, root, "hourly_lines", LINES)


def daily_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the daily aggregate files, as (path, line)."""
    return read_table(spark, root, "daily_lines", LINES)


def dump_files(spark: SparkSession, root: str) -> DataFrame:
    """The listing of held dump files."""
    return read_table(spark, root, "dump_files", DUMP_FILES)


def index_pages(spark: SparkSession, root: str) -> DataFrame:
    """The dump site's monthly listing pages."""
    return read_table(spark, root, "index_pages")


# ---------------------------------------------------------------- reports


def language_totals(
    spark: SparkSession, root: str, days: Sequence = WEEK, presence: str = "all"
) -> DataFrame:
    """Views per language over the days, exported as a CSV report sorted by total."""
    wanted = day_list(days)
    result = reports.language_totals(daily_views(spark, root), wanted, presence)
    path = file_sinks.export_report_csv(
        result,
        fresh_dir(spark, "reports"),
        file_sinks.report_name("language_totals", wanted),
        [F.desc("total"), F.asc("language")],
    )
    return file_sinks.read_report_csv(spark, path, "language string, total bigint")


LANGUAGE_TOTALS_SQL = f"""
SELECT language, CAST(sum(view_count) AS BIGINT) AS total
FROM daily_views
WHERE view_date IN ({_sql_days(WEEK)})
GROUP BY language
HAVING count(DISTINCT view_date) = {len(WEEK)}
"""


def prefix_page_totals(
    spark: SparkSession,
    root: str,
    days: Sequence = (D(2024, 1, 1), D(2024, 1, 3)),
    prefix: str = "File:",
    presence: str = "all",
) -> DataFrame:
    """Views per title starting with a prefix, exported as a sorted CSV report."""
    wanted = day_list(days)
    result = reports.prefix_page_totals(daily_views(spark, root), wanted, prefix, presence)
    path = file_sinks.export_report_csv(
        result,
        fresh_dir(spark, "reports"),
        file_sinks.report_name("prefix_page_totals", wanted, prefix),
        [F.desc("total"), F.asc("page_name")],
        single_file=False,
    )
    return file_sinks.read_report_csv(spark, path, "page_name string, total bigint")


PREFIX_PAGE_TOTALS_SQL = f"""
SELECT page_name, CAST(sum(view_count) AS BIGINT) AS total
FROM daily_views
WHERE view_date IN ({_sql_days([D(2024, 1, 1), D(2024, 1, 3)])}) AND starts_with(page_name, 'File:')
GROUP BY page_name
HAVING count(DISTINCT view_date) = 2
"""


def top_pages(spark: SparkSession, root: str, day=REPORT_DAY, k: int = 50) -> DataFrame:
    """A day's k most viewed rows, exported as a CSV report in rank order."""
    result = reports.top_pages(daily_views(spark, root), day, k)
    _export_ranked(spark, result, file_sinks.report_name("top_pages", day_list([day])))
    return result


TOP_PAGES_SQL = f"""
SELECT CAST(rank AS INT) AS rank, page_name, language, view_count FROM (
  SELECT row_number() OVER (ORDER BY view_count DESC, page_name ASC, language ASC NULLS FIRST) AS rank,
         page_name, language, view_count
  FROM daily_views
  WHERE view_date = DATE '{REPORT_DAY.isoformat()}' AND view_count IS NOT NULL
) WHERE rank <= 50
"""


def top_pages_in_language(
    spark: SparkSession, root: str, day=REPORT_DAY, language: str = "en", k: int = 50
) -> DataFrame:
    """A day's k most viewed rows of one language; the report name holds the language."""
    result = reports.top_pages_in_language(daily_views(spark, root), day, language, k)
    _export_ranked(spark, result, file_sinks.report_name("top_pages_in_language", day_list([day]), language))
    return result


TOP_PAGES_IN_LANGUAGE_SQL = f"""
SELECT CAST(rank AS INT) AS rank, page_name, language, view_count FROM (
  SELECT row_number() OVER (ORDER BY view_count DESC, page_name ASC) AS rank, page_name, language, view_count
  FROM daily_views
  WHERE view_date = DATE '{REPORT_DAY.isoformat()}' AND language = 'en' AND view_count IS NOT NULL
) WHERE rank <= 50
"""


def top_pages_per_language(spark: SparkSession, root: str, day=REPORT_DAY, k: int = 50) -> DataFrame:
    """A day's k most viewed rows within every language."""
    return reports.top_pages_per_language(daily_views(spark, root), day, k)


TOP_PAGES_PER_LANGUAGE_SQL = f"""
SELECT language, CAST(rank AS INT) AS rank, page_name, view_count FROM (
  SELECT language, page_name, view_count,
         row_number() OVER (PARTITION BY language ORDER BY view_count DESC, page_name ASC) AS rank
  FROM daily_views
  WHERE view_date = DATE '{REPORT_DAY.isoformat()}' AND language IS NOT NULL AND view_count IS NOT NULL
) WHERE rank <= 50
"""


def keyword_series(
    spark: SparkSession,
    root: str,
    days: Sequence = SERIES_DAYS,
    keyword: str = "Main_Page",
    literal: bool = False,
) -> DataFrame:
    """Per requested day, the views of titles matching a keyword; CSV ``date,count``."""
    wanted = day_list(days)
    result = reports.keyword_series(daily_views(spark, root), wanted, keyword, literal)
    path = file_sinks.export_report_csv(
        result.select(F.col("view_date").alias("date"), F.col("total").alias("count")),
        fresh_dir(spark, "reports"),
        file_sinks.report_name("keyword_series", wanted, keyword),
        [F.asc("date")],
    )
    report = file_sinks.read_report_csv(spark, path, "date date, count bigint")
    return report.select(F.col("date").alias("view_date"), F.col("count").alias("total"))


KEYWORD_SERIES_SQL = f"""
WITH requested AS (
  SELECT unnest([{_sql_days(SERIES_DAYS)}]) AS view_date
), sums AS (
  SELECT view_date, CAST(sum(view_count) AS BIGINT) AS total
  FROM daily_views
  WHERE view_date IN ({_sql_days(SERIES_DAYS)}) AND page_name LIKE '%Main_Page%' ESCAPE '\\'
  GROUP BY view_date
)
SELECT r.view_date, s.total FROM requested r LEFT JOIN sums s ON s.view_date = r.view_date
"""


def page_rows_by_day(
    spark: SparkSession,
    root: str,
    days: Sequence = (D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 3)),
    pattern: str = "Special:%",
    literal: bool = False,
) -> DataFrame:
    """Rows of the days whose title fits a pattern, exported as CSV by day and language."""
    wanted = day_list(days)
    result = reports.page_rows_by_day(daily_views(spark, root), wanted, pattern, literal)
    file_sinks.export_report_csv(
        result,
        fresh_dir(spark, "reports"),
        file_sinks.report_name("page_rows_by_day", wanted, pattern),
        [F.asc("view_date"), F.asc_nulls_first("language"), F.asc("page_name")],
        single_file=False,
    )
    return result


PAGE_ROWS_BY_DAY_SQL = f"""
SELECT view_date, language, page_name, view_count
FROM daily_views
WHERE view_date IN ({_sql_days([D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 3)])})
  AND page_name LIKE 'Special:%' ESCAPE '\\'
"""


def page_total(
    spark: SparkSession,
    root: str,
    days: Sequence = (D(2024, 1, 10), D(2024, 1, 3), D(2024, 1, 5)),
    page: str = "Main_Page",
    presence: str = "all",
) -> DataFrame:
    """One title's views over the days, with the first listed day."""
    return reports.page_total(daily_views(spark, root), days, page, presence)


PAGE_TOTAL_SQL = f"""
SELECT page_name, DATE '2024-01-10' AS first_date, CAST(sum(view_count) AS BIGINT) AS total
FROM daily_views
WHERE view_date IN ({_sql_days([D(2024, 1, 10), D(2024, 1, 3), D(2024, 1, 5)])}) AND page_name = 'Main_Page'
GROUP BY page_name
HAVING count(DISTINCT view_date) = 3
"""


def keyword_leaderboard(
    spark: SparkSession, root: str, days: Sequence = FIRST_WEEK, text: str = "ou"
) -> DataFrame:
    """Views per title containing a word over any of the days, most viewed first."""
    return reports.keyword_leaderboard(daily_views(spark, root), days, text)


KEYWORD_LEADERBOARD_SQL = f"""
SELECT page_name, CAST(sum(view_count) AS BIGINT) AS total
FROM daily_views
WHERE view_date IN ({_sql_days(FIRST_WEEK)}) AND {_sql_contains("ou")}
GROUP BY page_name
"""


def keyword_pages(
    spark: SparkSession,
    root: str,
    days: Sequence = FIRST_WEEK,
    text: str = "File:",
    table: str = "keyword_pages_result",
) -> DataFrame:
    """Per-day views of titles containing a word, saved as a named result table
    that replaces the previous one; returns the table read back by name."""
    result = reports.keyword_pages(daily_views(spark, root), days, text)
    return results.replace_result_table(result, table, fresh_dir(spark, table))


KEYWORD_PAGES_SQL = f"""
SELECT view_date, page_name, CAST(sum(view_count) AS BIGINT) AS view_count
FROM daily_views
WHERE view_date IN ({_sql_days(FIRST_WEEK)}) AND {_sql_contains("File:")}
GROUP BY view_date, page_name
"""


def keyword_common_pages(
    spark: SparkSession,
    root: str,
    days: Sequence = (D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 3)),
    text: str = "Special:",
    language: str | None = None,
) -> DataFrame:
    """Views per title containing a word, for titles seen every listed day."""
    return reports.keyword_common_pages(daily_views(spark, root), days, text, language)


KEYWORD_COMMON_PAGES_SQL = f"""
SELECT page_name, CAST(sum(view_count) AS BIGINT) AS total
FROM daily_views
WHERE view_date IN ({_sql_days([D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 3)])}) AND {_sql_contains("Special:")}
GROUP BY page_name
HAVING count(DISTINCT view_date) = 3
"""


def union_days_by_title(
    spark: SparkSession,
    root: str,
    days: Sequence = (D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 3)),
    text: str = "Talk:",
) -> DataFrame:
    """Matching rows of several days, numbered by title descending."""
    return reports.union_days_by_title(daily_views(spark, root), days, text)


UNION_DAYS_BY_TITLE_SQL = f"""
SELECT row_number() OVER (
         ORDER BY page_name DESC, view_date ASC, language ASC NULLS FIRST, view_count ASC NULLS FIRST
       ) AS position,
       view_date, language, page_name, view_count
FROM daily_views
WHERE view_date IN ({_sql_days([D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 3)])}) AND {_sql_contains("Talk:")}
"""


def capped_keyword_scan(
    spark: SparkSession, root: str, day=D(2024, 1, 15), text: str = "ou", n: int = 10_000
) -> DataFrame:
    """The first n rows of a day in title order, then those containing a word."""
    return reports.capped_keyword_scan(daily_views(spark, root), day, text, n)


CAPPED_KEYWORD_SCAN_SQL = f"""
SELECT view_date, language, page_name, view_count FROM (
  SELECT *, row_number() OVER (
           ORDER BY page_name ASC, language ASC NULLS FIRST, view_count ASC NULLS FIRST) AS position
  FROM daily_views
  WHERE view_date = DATE '2024-01-15'
) WHERE position <= 10000 AND {_sql_contains("ou")}
"""


def language_share(spark: SparkSession, root: str, days: Sequence = FIRST_WEEK) -> DataFrame:
    """Each language's views and share of the day's views, per listed day."""
    return reports.language_share(daily_views(spark, root), days)


LANGUAGE_SHARE_SQL = f"""
WITH per_language AS (
  SELECT view_date, language, CAST(sum(view_count) AS BIGINT) AS total
  FROM daily_views WHERE view_date IN ({_sql_days(FIRST_WEEK)})
  GROUP BY view_date, language
)
SELECT view_date, language, total,
       CAST(total AS DOUBLE) / CAST(sum(total) OVER (PARTITION BY view_date) AS DOUBLE) AS share
FROM per_language
"""


def trending_pages(
    spark: SparkSession, root: str, before=D(2024, 1, 6), after=D(2024, 1, 13), k: int = 20
) -> DataFrame:
    """The k titles whose views grew most between two days."""
    return reports.trending_pages(daily_views(spark, root), before, after, k)


TRENDING_PAGES_SQL = """
WITH totals AS (
  SELECT page_name,
         CAST(coalesce(sum(view_count) FILTER (WHERE view_date = DATE '2024-01-06'), 0) AS BIGINT) AS before_views,
         CAST(coalesce(sum(view_count) FILTER (WHERE view_date = DATE '2024-01-13'), 0) AS BIGINT) AS after_views
  FROM daily_views
  WHERE view_date IN (DATE '2024-01-06', DATE '2024-01-13')
  GROUP BY page_name
), ranked AS (
  SELECT *, after_views - before_views AS growth,
         row_number() OVER (ORDER BY after_views - before_views DESC, page_name ASC) AS rank
  FROM totals
)
SELECT CAST(rank AS INT) AS rank, page_name, before_views, after_views, growth FROM ranked WHERE rank <= 20
"""


def weekday_profile(
    spark: SparkSession, root: str, days: Sequence = day_range(D(2024, 1, 1), D(2024, 2, 25))
) -> DataFrame:
    """Average daily views per language for each day of the week over eight weeks."""
    return reports.weekday_profile(daily_views(spark, root), days)


WEEKDAY_PROFILE_SQL = f"""
WITH per_day AS (
  SELECT view_date, language, sum(view_count) AS total
  FROM daily_views WHERE view_date IN ({_sql_days(day_range(D(2024, 1, 1), D(2024, 2, 25)))})
  GROUP BY view_date, language
)
SELECT CAST(dayofweek(view_date) + 1 AS INT) AS weekday, language, count(*) AS n_days,
       CAST(avg(total) AS DOUBLE) AS avg_total
FROM per_day GROUP BY 1, 2
"""


def tag_days(spark: SparkSession, root: str) -> DataFrame:
    """Every stored day with its table-name label and integer key."""
    return reports.tag_days(daily_views(spark, root))


TAG_DAYS_SQL = """
SELECT DISTINCT view_date, 't' || strftime(view_date, '%Y%m%d') AS day_label,
       CAST(strftime(view_date, '%Y%m%d') AS INT) AS day_key
FROM daily_views
"""

# ---------------------------------------------------------------- aggregates


def views_by_language(spark: SparkSession, root: str, day=D(2024, 1, 15)) -> DataFrame:
    """One day's total views per language, most viewed first."""
    return aggregates.views_by_language(daily_views(spark, root), day)


VIEWS_BY_LANGUAGE_SQL = """
SELECT language, CAST(sum(view_count) AS BIGINT) AS total
FROM daily_views WHERE view_date = DATE '2024-01-15'
GROUP BY language
"""


def views_by_page(spark: SparkSession, root: str, days: Sequence = FEBRUARY_WEEK) -> DataFrame:
    """Views per title over the days, summed across languages."""
    return aggregates.views_by_page(daily_views(spark, root), days)


VIEWS_BY_PAGE_SQL = f"""
SELECT page_name, CAST(sum(view_count) AS BIGINT) AS total
FROM daily_views WHERE view_date IN ({_sql_days(FEBRUARY_WEEK)})
GROUP BY page_name
"""


def total_views_matching(
    spark: SparkSession, root: str, days: Sequence = FEBRUARY_WEEK, pattern: str = "Special:%"
) -> DataFrame:
    """One total: the views of all titles fitting a LIKE pattern over the days."""
    return aggregates.total_views_matching(daily_views(spark, root), days, pattern)


TOTAL_VIEWS_MATCHING_SQL = f"""
SELECT CAST(sum(view_count) AS BIGINT) AS total
FROM daily_views
WHERE view_date IN ({_sql_days(FEBRUARY_WEEK)}) AND page_name LIKE 'Special:%' ESCAPE '\\'
"""


def count_matching_rows(
    spark: SparkSession, root: str, days: Sequence = FEBRUARY_WEEK, text: str = "Talk:"
) -> DataFrame:
    """Stored rows per language whose title contains a word, over the days."""
    return aggregates.count_matching_rows(daily_views(spark, root), days, text)


COUNT_MATCHING_ROWS_SQL = f"""
SELECT language, count(*) AS n
FROM daily_views
WHERE view_date IN ({_sql_days(FEBRUARY_WEEK)}) AND {_sql_contains("Talk:")}
GROUP BY language
"""


def count_matching_pages(
    spark: SparkSession, root: str, day=D(2024, 1, 15), language: str = "en", text: str = "ou"
) -> DataFrame:
    """Distinct titles of one day and language that contain a word."""
    return aggregates.count_matching_pages(daily_views(spark, root), day, language, text)


COUNT_MATCHING_PAGES_SQL = f"""
SELECT count(DISTINCT page_name) AS n_pages
FROM daily_views
WHERE view_date = DATE '2024-01-15' AND language = 'en' AND {_sql_contains("ou")}
"""


def views_for_page_list(
    spark: SparkSession, root: str, days: Sequence = FEBRUARY_WEEK, pages: Sequence[str] = SAMPLE_TITLES
) -> DataFrame:
    """Views over the days for each title of a list of exact titles."""
    rows = filters.filter_page_in(daily_views(spark, root), pages)
    return aggregates.presence_totals(rows, "page_name", days, presence="any")


VIEWS_FOR_PAGE_LIST_SQL = f"""
SELECT page_name, CAST(sum(view_count) AS BIGINT) AS total
FROM daily_views
WHERE view_date IN ({_sql_days(FEBRUARY_WEEK)})
  AND page_name IN ({", ".join(_sql_str(t) for t in SAMPLE_TITLES)})
GROUP BY page_name
"""


def rows_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows per day, as a sanity check of the daily table."""
    return aggregates.rows_per_day(daily_views(spark, root))


ROWS_PER_DAY_SQL = """
SELECT view_date, count(*) AS n_rows FROM daily_views GROUP BY view_date
"""


def language_daily_series(
    spark: SparkSession, root: str, days: Sequence = day_range(D(2024, 1, 1), D(2024, 1, 14))
) -> DataFrame:
    """Each language's total views per day over the days."""
    return aggregates.language_daily_series(daily_views(spark, root), days)


LANGUAGE_DAILY_SERIES_SQL = f"""
SELECT view_date, language, CAST(sum(view_count) AS BIGINT) AS total
FROM daily_views
WHERE view_date IN ({_sql_days(day_range(D(2024, 1, 1), D(2024, 1, 14)))})
GROUP BY view_date, language
"""


def title_language_spread(spark: SparkSession, root: str, days: Sequence = FIRST_WEEK) -> DataFrame:
    """Titles stored under two or more languages on the same day."""
    return aggregates.title_language_spread(daily_views(spark, root), days)


TITLE_LANGUAGE_SPREAD_SQL = f"""
SELECT view_date, page_name, count(DISTINCT language) AS n_languages, count(*) AS n_rows,
       CAST(sum(view_count) AS BIGINT) AS total
FROM daily_views
WHERE view_date IN ({_sql_days(FIRST_WEEK)})
GROUP BY view_date, page_name
HAVING count(DISTINCT language) >= 2
"""


def approx_distinct_pages(spark: SparkSession, root: str, days: Sequence = JANUARY) -> DataFrame:
    """Estimated distinct titles per language over the days."""
    return approx.approx_distinct_pages(daily_views(spark, root), days)


def approx_top_pages(
    spark: SparkSession, root: str, days: Sequence = JANUARY, share: float = 0.001
) -> DataFrame:
    """Titles carrying at least a share of all views over the days."""
    return approx.approx_top_pages(daily_views(spark, root), days, share)


def approx_view_quantiles(spark: SparkSession, root: str, days: Sequence = JANUARY) -> DataFrame:
    """Estimated median, 90th and 99th percentile of daily counts per language."""
    return approx.approx_view_quantiles(daily_views(spark, root), days)


# ---------------------------------------------------------------- joins and nesting


def compare_two_days(
    spark: SparkSession, root: str, left_day=D(2024, 1, 6), right_day=D(2024, 1, 13)
) -> DataFrame:
    """Titles seen on both days with each day's views side by side."""
    return joins.compare_two_days(daily_views(spark, root), left_day, right_day)


COMPARE_TWO_DAYS_SQL = """
SELECT page_name,
       CAST(sum(view_count) FILTER (WHERE view_date = DATE '2024-01-06') AS BIGINT) AS left_views,
       CAST(sum(view_count) FILTER (WHERE view_date = DATE '2024-01-13') AS BIGINT) AS right_views
FROM daily_views
WHERE view_date IN (DATE '2024-01-06', DATE '2024-01-13')
GROUP BY page_name
HAVING count(*) FILTER (WHERE view_date = DATE '2024-01-06') > 0
   AND count(*) FILTER (WHERE view_date = DATE '2024-01-13') > 0
"""


def page_days_wide(
    spark: SparkSession, root: str, days: Sequence = day_range(D(2024, 1, 1), D(2024, 1, 5))
) -> DataFrame:
    """Titles seen on every listed day, with one column of views per day."""
    return joins.page_days_wide(daily_views(spark, root), days)


PAGE_DAYS_WIDE_SQL = "SELECT page_name, " + ", ".join(
    f"CAST(sum(view_count) FILTER (WHERE view_date = DATE '{d.isoformat()}') AS BIGINT) AS t{d:%Y%m%d}"
    for d in day_range(D(2024, 1, 1), D(2024, 1, 5))
) + f"""
FROM daily_views
WHERE view_date IN ({_sql_days(day_range(D(2024, 1, 1), D(2024, 1, 5)))})
GROUP BY page_name
HAVING count(DISTINCT view_date) = 5
"""


def nest_entries_by_day(
    spark: SparkSession, root: str, days: Sequence = FIRST_WEEK, text: str = "Portal:"
) -> DataFrame:
    """Each day's rows whose title contains a word, packed into one list."""
    return nested.nest_entries_by_day(daily_views(spark, root), days, text)


NEST_ENTRIES_BY_DAY_SQL = _nest_sql(FIRST_WEEK, "Portal:")


def append_day_entries(
    spark: SparkSession,
    root: str,
    days: Sequence = FIRST_WEEK,
    text_a: str = "Portal:",
    text_b: str = "Template:",
) -> DataFrame:
    """Two nested tables of the same days, the second's lists appended to the first's."""
    pv = daily_views(spark, root)
    return nested.append_entries(
        nested.nest_entries_by_day(pv, days, text_a), nested.nest_entries_by_day(pv, days, text_b)
    )


APPEND_DAY_ENTRIES_SQL = f"""
WITH a AS ({_nest_sql(FIRST_WEEK, "Portal:")}
), b AS ({_nest_sql(FIRST_WEEK, "Template:")}
)
SELECT coalesce(a.view_date, b.view_date) AS view_date,
       list_concat(coalesce(a.entry_list, []), coalesce(b.entry_list, [])) AS entry_list
FROM a FULL OUTER JOIN b ON a.view_date = b.view_date
"""


def days_mentioning_page(
    spark: SparkSession, root: str, days: Sequence = JANUARY, text: str = "Main", page: str = "Main_Page"
) -> DataFrame:
    """Nested days whose list holds an entry with exactly the given title."""
    pv = daily_views(spark, root)
    # only days that hold the title at all get a list
    holding = pv.where(F.col("view_date").isin(day_list(days)) & (F.col("page_name") == F.lit(page)))
    listed = pv.join(holding.select("view_date").distinct(), "view_date", "left_semi")
    return nested.days_mentioning_page(nested.nest_entries_by_day(listed, days, text), page)


DAYS_MENTIONING_PAGE_SQL = f"""
WITH nested AS ({_nest_sql(JANUARY, "Main")}
)
SELECT view_date, entry_list FROM nested
WHERE view_date IN (
  SELECT view_date FROM daily_views
  WHERE view_date IN ({_sql_days(JANUARY)}) AND {_sql_contains("Main")} AND page_name = 'Main_Page'
)
"""


def map_value_search(spark: SparkSession, root: str, value: str = "Main_Page") -> DataFrame:
    """Stored rows as records with a ``properties`` map (language, title, day
    label), keeping those whose map holds ``value`` under any key."""
    pv = daily_views(spark, root)
    records = pv.select(
        F.concat_ws(":", day_label("view_date"), F.coalesce("language", F.lit("")), "page_name").alias("id"),
        F.col("view_date").cast("timestamp").alias("created_at"),
        F.create_map(
            F.lit("language"), F.col("language"),
            F.lit("page_name"), F.col("page_name"),
            F.lit("day"), day_label("view_date"),
        ).alias("properties"),
    )
    return filters.filter_map_value(records, "properties", value)


# ---------------------------------------------------------------- tables and sinks


def read_days(
    spark: SparkSession, root: str, days: Sequence = (D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 3))
) -> DataFrame:
    """Rows of the listed days; fails on an empty list or a day without rows."""
    return table_sources.read_days(daily_views(spark, root), days)


READ_DAYS_SQL = f"""
SELECT view_date, language, page_name, view_count
FROM daily_views WHERE view_date IN ({_sql_days([D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 3)])})
"""

DEFAULT_SQL = (
    "SELECT language, count(*) AS n_rows, sum(view_count) AS total "
    "FROM days WHERE view_count >= :min_views GROUP BY language"
)


def sql_over_days(
    spark: SparkSession,
    root: str,
    days: Sequence = FIRST_WEEK,
    sql: str = DEFAULT_SQL,
    args: dict | None = None,
) -> DataFrame:
    """Ad hoc SQL over the rows of chosen days, registered as the view ``days``."""
    return table_sources.sql_over_days(
        spark, daily_views(spark, root), days, sql, "days", args or {"min_views": 1}
    )


SQL_OVER_DAYS_SQL = f"""
SELECT language, count(*) AS n_rows, CAST(sum(view_count) AS BIGINT) AS total
FROM daily_views
WHERE view_date IN ({_sql_days(FIRST_WEEK)}) AND view_count >= 1
GROUP BY language
"""

EXPIRY_NOW = dt.datetime(2024, 3, 1, 0, 0, 0)


def expiring_results(
    spark: SparkSession,
    root: str,
    days: Sequence = FIRST_WEEK,
    text: str = "ou",
    now: dt.datetime = EXPIRY_NOW,
    as_of: dt.datetime = EXPIRY_NOW + dt.timedelta(minutes=30),
) -> DataFrame:
    """Save a keyword leaderboard as rows that expire an hour after ``now``, run
    the retention job at ``as_of`` and read back what is live then."""
    board = reports.keyword_leaderboard(daily_views(spark, root), days, text)
    path = fresh_dir(spark, "expiring_results")
    results.write_with_ttl(board, path, now)
    kept = results.purge_expired(spark, path, as_of, fresh_dir(spark, "expiring_results"))
    return kept.where(F.col("expires_at") > F.lit(as_of).cast("timestamp")).select(
        "page_name", "total", "expires_at"
    )


EXPIRING_RESULTS_SQL = f"""
SELECT page_name, CAST(sum(view_count) AS BIGINT) AS total, TIMESTAMP '2024-03-01 01:00:00' AS expires_at
FROM daily_views
WHERE view_date IN ({_sql_days(FIRST_WEEK)}) AND {_sql_contains("ou")}
GROUP BY page_name
"""

TYPED_ROW = StructType(
    [
        StructField("key", StringType()),
        StructField("stamp", TimestampType()),
        StructField("val", DoubleType()),
        StructField("tags", ArrayType(StringType())),
        StructField("options", MapType(StringType(), StringType())),
    ]
)


def append_typed_rows(spark: SparkSession, root: str, days: Sequence = FIRST_WEEK) -> DataFrame:
    """Append per-day, per-title records under a declared schema with timestamp,
    floating-point, list and map fields to a table: the first day, then the rest
    as a second append. Returns the table read back."""
    pv = daily_views(spark, root)
    wanted = day_list(days)
    records = (
        pv.where(F.col("view_date").isin(wanted))
        .groupBy("view_date", "page_name")
        .agg(
            F.sum("view_count").alias("views"),
            F.sort_array(F.collect_set("language")).alias("tags"),
        )
        .select(
            "view_date",
            F.col("page_name").alias("key"),
            F.col("view_date").cast("timestamp").alias("stamp"),
            F.col("views").cast("double").alias("val"),
            "tags",
            F.create_map(F.lit("day"), day_label("view_date")).alias("options"),
        )
    )
    path = fresh_dir(spark, "typed_rows")
    first = F.col("view_date") == F.lit(wanted[0])
    results.append_typed_rows(spark, records.where(first).drop("view_date"), TYPED_ROW, path)
    return results.append_typed_rows(spark, records.where(~first).drop("view_date"), TYPED_ROW, path)


def export_jdbc_report(
    spark: SparkSession,
    root: str,
    url: str,
    table: str,
    days: Sequence = WEEK,
    presence: str = "all",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Replace a relational table's rows with the language totals report, all or
    nothing, and return the table as read back over JDBC. The database and its
    JDBC driver are the caller's; the target table must exist."""
    report = reports.language_totals(daily_views(spark, root), day_list(days), presence)
    jdbc.export_jdbc(report, url, table, properties)
    return jdbc.read_jdbc(spark, url, table, properties)


def export_delimited(spark: SparkSession, root: str) -> DataFrame:
    """The daily table as pipe-delimited lines; returns the lines read back."""
    path = fresh_dir(spark, "delimited")
    file_sinks.export_delimited(daily_views(spark, root), path)
    return file_sinks.read_lines(spark, path)


EXPORT_DELIMITED_SQL = "SELECT " + " || '|' || ".join(
    f"CASE WHEN {v} IS NULL THEN '<null>' "
    f"WHEN strpos({v}, '|') > 0 OR strpos({v}, chr(39)) > 0 OR strpos({v}, chr(10)) > 0 "
    f"OR strpos({v}, chr(13)) > 0 "
    f"THEN chr(39) || replace({v}, chr(39), chr(39) || chr(39)) || chr(39) ELSE {v} END"
    for v in ("strftime(view_date, '%Y-%m-%d')", "language", "page_name", "CAST(view_count AS VARCHAR)")
) + " AS line FROM daily_views"


def export_daily_files(spark: SparkSession, root: str) -> DataFrame:
    """The daily table as gzip daily files, one folder per day; returns the lines read back."""
    folder = fresh_dir(spark, "daily_files")
    file_sinks.export_daily_files(daily_views(spark, root), folder)
    return file_sinks.read_exported_daily_files(spark, folder).drop("path")


EXPORT_DAILY_FILES_SQL = """
SELECT view_date, language || ' ' || page_name || ' ' || CAST(view_count AS VARCHAR) AS line
FROM daily_views
WHERE language IS NOT NULL AND view_count IS NOT NULL
"""

# ---------------------------------------------------------------- summaries and SQL


def rolling_language_reach(spark: SparkSession, root: str, span: int = 28) -> DataFrame:
    """Views and different titles per language over the days up to each day, from summaries."""
    path = fresh_dir(spark, "day_summaries")
    day_summaries.renew_summaries(daily_views(spark, root), path)
    return day_summaries.rolling_language_reach(day_summaries.read_summaries(spark, path), span)


def reports_in_sql(spark: SparkSession, root: str, day=REPORT_DAY, k: int = 50) -> DataFrame:
    """A day's top pages with their share of their language's views, in one SQL statement that
    calls two reports."""
    sql_reports.register_reports(daily_views(spark, root))
    return spark.sql(
        """
        SELECT p.rank, p.page_name, p.language, p.view_count, l.total AS language_total,
               p.view_count / nullif(l.total, 0) AS share
        FROM top_pages(:day, :k) p JOIN views_by_language(:day) l ON p.language <=> l.language
        """,
        args={"day": day_list([day])[0], "k": k},
    )


REPORTS_IN_SQL_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY view_count DESC, page_name, language NULLS FIRST) AS INT) AS rank,
       page_name, language, view_count, CAST(language_total AS BIGINT) AS language_total,
       view_count / nullif(language_total, 0) AS share
FROM (
  SELECT *, sum(view_count) OVER (PARTITION BY language) AS language_total
  FROM daily_views WHERE view_date = DATE '{REPORT_DAY.isoformat()}'
)
WHERE view_count IS NOT NULL
ORDER BY rank LIMIT 50
"""

def weekly_charts(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """Weekly charts of each language's most viewed titles, with last week's place."""
    return trends.weekly_charts(daily_views(spark, root), k)


WEEKLY_CHARTS_SQL = """
WITH views AS (
  SELECT CAST(date_trunc('week', view_date) AS DATE) AS week_start, language, page_name,
         CAST(sum(view_count) AS BIGINT) AS views
  FROM daily_views WHERE language IS NOT NULL GROUP BY ALL HAVING sum(view_count) IS NOT NULL
), charts AS (
  SELECT *, row_number() OVER (PARTITION BY week_start, language ORDER BY views DESC, page_name) AS rank
  FROM views QUALIFY rank <= 50
)
SELECT c.week_start, c.language, CAST(c.rank AS INT) AS rank, c.page_name, c.views, CAST(p.rank AS INT) AS last_rank,
       CAST((SELECT count(*) FROM charts e WHERE e.language = c.language AND e.page_name = c.page_name
             AND e.week_start <= c.week_start) AS INT) AS n_weeks
FROM charts c LEFT JOIN charts p
  ON p.language = c.language AND p.page_name = c.page_name AND p.week_start = c.week_start - 7
"""

# ---------------------------------------------------------------- ingest and loads


def ingest_hourly_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Roll the hourly dump lines up into a new day-partitioned table."""
    return ingest.ingest_hourly_dumps(spark, hourly_lines(spark, root), fresh_dir(spark, "daily_table"))


INGEST_HOURLY_DUMPS_SQL = f"""
WITH {HOURLY_ROWS_SQL}
SELECT view_date, language, page_name, CAST(sum(view_count) AS BIGINT) AS view_count
FROM hourly_valid
GROUP BY view_date, language, page_name
"""


def update_daily_table(spark: SparkSession, root: str, table: str, staging: str, checkpoint: str) -> DataFrame:
    """Fold the dump files that landed under the folder ``root`` since the last run into the
    daily table; for scheduled runs. Returns the table."""
    _finished(incremental.incremental_rollup(spark, root, table, staging, checkpoint))
    return incremental.read_incremental_table(spark, table)


def update_language_counts(spark: SparkSession, root: str, table: str, staging: str, checkpoint: str) -> DataFrame:
    """Fold the dump files that landed under the folder ``root`` since the last run into the
    views per day and language; for scheduled runs. Returns these."""
    _finished(incremental.streaming_language_counts(spark, root, table, staging, checkpoint))
    return incremental.read_language_counts(spark, table)


def publish_complete_days(
    spark: SparkSession, root: str, published: str, state: str, checkpoint: str, k: int = 50
) -> DataFrame:
    """Publish the top pages of the days whose 24 dump files have landed under the folder
    ``root`` since the last run; for scheduled runs. Returns all that is published."""
    _finished(incremental.publish_complete_days(spark, root, published, state, checkpoint, k=k))
    return landed_files.read_published(spark, published)


def nightly_update(
    spark: SparkSession, root: str, table: str, log: str, state: str, run_at: dt.datetime | None = None
) -> DataFrame:
    """One scheduled run: bring the daily table up to date with the dumps under the folder
    ``root`` and log what changed on each day. ``run_at`` is now unless given; repeat a
    stopped run with its own time. Returns the log."""
    run_at = run_at or dt.datetime.now(dt.timezone.utc)
    files, read_lines = landed_files.listed_dumps(spark, root), landed_files.lines_of_files(spark)
    return landed_files.nightly_update(spark, files, run_at, read_lines, table, log, state)


def _finished(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def hourly_language_views(spark: SparkSession, root: str) -> DataFrame:
    """Views per day, hour and language straight from the hourly dumps."""
    return ingest.hourly_language_views(hourly_lines(spark, root))


HOURLY_LANGUAGE_VIEWS_SQL = f"""
WITH {HOURLY_ROWS_SQL}
SELECT view_date, view_hour, language, CAST(sum(view_count) AS BIGINT) AS view_count
FROM hourly_valid
GROUP BY view_date, view_hour, language
"""


def peak_hours(spark: SparkSession, root: str) -> DataFrame:
    """Each day's busiest hour per language, straight from the hourly dumps."""
    return ingest.peak_hours(hourly_lines(spark, root))


PEAK_HOURS_SQL = f"""
WITH {HOURLY_ROWS_SQL}, hourly AS (
  SELECT view_date, view_hour, language, CAST(sum(view_count) AS BIGINT) AS view_count
  FROM hourly_valid
  GROUP BY view_date, view_hour, language
), ranked AS (
  SELECT *, CAST(sum(view_count) OVER (PARTITION BY view_date, language) AS BIGINT) AS day_total,
         row_number() OVER (PARTITION BY view_date, language ORDER BY view_count DESC, view_hour ASC) AS r
  FROM hourly
)
SELECT view_date, language, view_hour AS peak_hour, view_count AS peak_views, day_total
FROM ranked WHERE r = 1
"""


def dump_line_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per hourly dump file: lines read, valid and dropped, and views carried."""
    return ingest.dump_line_audit(hourly_lines(spark, root))


DUMP_LINE_AUDIT_SQL = f"""
WITH {HOURLY_ROWS_SQL}
SELECT path, count(*) AS n_lines,
       count(*) FILTER (WHERE enough_fields AND view_count IS NOT NULL) AS n_valid,
       count(*) FILTER (WHERE NOT (enough_fields AND view_count IS NOT NULL)) AS n_dropped,
       CAST(coalesce(sum(view_count) FILTER (WHERE enough_fields AND view_count IS NOT NULL), 0) AS BIGINT)
         AS total_views
FROM hourly_parsed
GROUP BY path
"""


def dump_to_language_report(
    spark: SparkSession, root: str, days: Sequence = DUMP_WEEK, presence: str = "all"
) -> DataFrame:
    """Hourly dumps to the daily table to the language totals report, with CSV."""
    wanted = day_list(days)
    result = ingest.dump_language_totals(
        spark, hourly_lines(spark, root), fresh_dir(spark, "daily_table"), wanted, presence
    )
    path = file_sinks.export_report_csv(
        result,
        fresh_dir(spark, "reports"),
        file_sinks.report_name("language_totals", wanted),
        [F.desc("total"), F.asc("language")],
    )
    return file_sinks.read_report_csv(spark, path, "language string, total bigint")


DUMP_TO_LANGUAGE_REPORT_SQL = f"""
WITH {HOURLY_ROWS_SQL}
SELECT language, CAST(sum(view_count) AS BIGINT) AS total
FROM hourly_valid
WHERE view_date IN ({_sql_days(DUMP_WEEK)})
GROUP BY language
HAVING count(DISTINCT view_date) = {len(DUMP_WEEK)}
"""


def load_daily_files(spark: SparkSession, root: str) -> DataFrame:
    """Load the daily files into a new table, quarantining bad lines and recording a ledger."""
    base = fresh_dir(spark, "daily_load")
    return daily_load.load_daily_files(
        spark, daily_lines(spark, root), f"{base}/table", f"{base}/quarantine", f"{base}/ledger"
    )


LOAD_DAILY_FILES_SQL = f"""
WITH {DAILY_LINES_SQL}
SELECT view_date, language, page_name, view_count FROM daily_checked WHERE reason IS NULL
"""


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every daily-file line that cannot be loaded, with its file and reason."""
    return daily_load.quarantine_bad_rows(daily_lines(spark, root))


QUARANTINE_BAD_ROWS_SQL = f"""
WITH {DAILY_LINES_SQL}
SELECT path, line, reason FROM daily_checked WHERE reason IS NOT NULL
"""


def load_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Per daily file: lines loaded and rejected, and whether it succeeded."""
    return daily_load.load_ledger(daily_lines(spark, root))


LOAD_LEDGER_SQL = f"""
WITH {DAILY_LINES_SQL}
SELECT path, count(*) FILTER (WHERE reason IS NULL) AS n_loaded,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected,
       CASE WHEN count(*) FILTER (WHERE reason IS NULL) > 0 THEN 'success' ELSE 'failure' END AS status
FROM daily_checked
GROUP BY path
"""


def resume_daily_load(spark: SparkSession, root: str, files_per_run: int = 4) -> DataFrame:
    """Load the daily files a few at a time, as runs that resume from the ledger."""
    base = fresh_dir(spark, "daily_load")
    lines = daily_lines(spark, root)
    args = (spark, lines, f"{base}/table", f"{base}/quarantine", f"{base}/ledger")
    daily_load.resume_daily_load(*args, files_per_run=files_per_run, max_runs=1)
    return daily_load.resume_daily_load(*args, files_per_run=files_per_run)


RESUME_DAILY_LOAD_SQL = LOAD_DAILY_FILES_SQL

def upsert_daily_rows(spark: SparkSession, root: str) -> DataFrame:
    """Merge the daily files' rows into the stored table, written to a new location."""
    merged = daily_load.upsert_daily_rows(daily_views(spark, root), daily_lines(spark, root))
    path = fresh_dir(spark, "daily_table")
    ingest.write_daily_table(merged, path)
    return ingest.read_daily_table(spark, path)


UPSERT_DAILY_ROWS_SQL = f"""
WITH {DAILY_LINES_SQL}, updates AS (
  SELECT view_date, language, page_name, max(view_count) AS view_count
  FROM daily_checked WHERE reason IS NULL
  GROUP BY view_date, language, page_name
)
SELECT v.view_date, v.language, v.page_name, v.view_count
FROM daily_views v
WHERE NOT EXISTS (
  SELECT 1 FROM updates u
  WHERE u.view_date = v.view_date AND u.language = v.language AND u.page_name = v.page_name
)
UNION ALL
SELECT * FROM updates
"""


def title_keyed_load(spark: SparkSession, root: str) -> DataFrame:
    """The daily files loaded as a title-keyed store would keep them."""
    written = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index")
    lines = daily_lines(spark, root).withColumn("written", written)
    rows = daily_load.title_keyed_rows(lines, order="written")
    path = fresh_dir(spark, "title_keyed")
    ingest.write_daily_table(rows, path)
    return ingest.read_daily_table(spark, path)


# ---------------------------------------------------------------- manifest


def dump_folder_to_reports(
    spark: SparkSession, root: str, table: str = "", reports_to: str = "", k: int = 50
) -> DataFrame:
    """Dumps in the folder tree ``root`` to the daily table ``table`` to CSV reports per day in
    the folder ``reports_to``; new folders are taken for those not named."""
    return dump_reports.dump_folder_to_reports(
        spark, root, table or fresh_dir(spark, "daily_table"), reports_to or fresh_dir(spark, "reports"), k
    )


def reconcile_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose rows or views differ between the stored table and the daily files behind it."""
    return upkeep.reconcile_daily_load(daily_lines(spark, root), daily_views(spark, root))


RECONCILE_DAILY_LOAD_SQL = f"""
WITH {DAILY_LINES_SQL}, file_side AS (
  SELECT view_date, language, page_name, count(*) AS n, sum(view_count) AS v
  FROM daily_checked WHERE reason IS NULL GROUP BY ALL
), stored_side AS (
  SELECT view_date, language, page_name, count(*) AS n, sum(view_count) AS v
  FROM daily_views WHERE view_date IN (SELECT view_date FROM daily_checked) GROUP BY ALL
)
SELECT coalesce(f.view_date, s.view_date), CASE WHEN f.n IS NULL THEN s.language ELSE f.language END,
       coalesce(f.page_name, s.page_name),
       CASE WHEN s.n IS NULL THEN 'missing' WHEN f.n IS NULL THEN 'extra' ELSE 'changed' END,
       coalesce(f.n, 0), coalesce(s.n, 0), CAST(f.v AS BIGINT), CAST(s.v AS BIGINT)
FROM file_side f FULL JOIN stored_side s
  ON f.view_date = s.view_date AND f.page_name = s.page_name AND f.language IS NOT DISTINCT FROM s.language
WHERE f.n IS DISTINCT FROM s.n OR f.v IS DISTINCT FROM s.v
"""


def join_title_spellings(spark: SparkSession, root: str) -> DataFrame:
    """A copy of the daily table in which percent-encoded and plain spellings are one title."""
    return upkeep.join_title_spellings(spark, daily_views(spark, root), fresh_dir(spark, "joined_titles"))


def hourly_bursts(spark: SparkSession, root: str, factor: float = 5.0, min_views: int = 100) -> DataFrame:
    """Titles whose views in one hour jump above their average over the 24 hours before."""
    return trends.hourly_bursts(hourly_lines(spark, root), factor, min_views)


HOURLY_BURSTS_SQL = f"""
WITH {HOURLY_ROWS_SQL}, sums AS (
  SELECT view_date, view_hour, language, page_name, CAST(sum(view_count) AS BIGINT) AS view_count,
         view_date + to_hours(view_hour) AS moment
  FROM hourly_valid WHERE view_hour IS NOT NULL GROUP BY ALL
), held AS (
  SELECT DISTINCT view_date + to_hours(view_hour) AS moment FROM hourly_parsed
), hours AS (
  SELECT a.moment, count(*) AS n FROM held a
  JOIN held b ON b.moment >= a.moment - INTERVAL 24 HOUR AND b.moment < a.moment GROUP BY a.moment
), windows AS (
  SELECT *, coalesce(sum(view_count) OVER (
    PARTITION BY language, page_name ORDER BY moment
    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0) AS s FROM sums
)
SELECT view_date, view_hour, language, page_name, view_count, CAST(s AS DOUBLE) / n AS baseline
FROM windows JOIN hours USING (moment) WHERE view_count >= 100 AND view_count * n >= 5 * s
"""


def rising_words(
    spark: SparkSession, root: str, before: Sequence = FIRST_WEEK, after: Sequence = WEEK, k: int = 100
) -> DataFrame:
    """The words in titles that gained most views from one period to another."""
    return trends.rising_words(daily_views(spark, root), day_list(before), day_list(after), k)


RISING_WORDS_SQL = f"""
WITH rows_of AS (
  SELECT view_date, coalesce(view_count, 0) AS v,
         list_distinct(list_transform(regexp_extract_all(page_name, '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+'), lambda w: lower(w))) AS words
  FROM daily_views WHERE view_date IN ({_sql_days([*FIRST_WEEK, *WEEK])})
), sums AS (
  SELECT word, CAST(sum(CASE WHEN view_date IN ({_sql_days(FIRST_WEEK)}) THEN v ELSE 0 END) AS BIGINT) AS b,
         CAST(sum(CASE WHEN view_date IN ({_sql_days(WEEK)}) THEN v ELSE 0 END) AS BIGINT) AS a
  FROM (SELECT view_date, v, unnest(words) AS word FROM rows_of) GROUP BY word
)
SELECT row_number() OVER (ORDER BY a - b DESC, word) AS rank, word, b, a, a - b AS gain
FROM sums WHERE a > b ORDER BY rank LIMIT 100
"""


def forecast_language_views(
    spark: SparkSession, root: str, last_day=D(2024, 2, 22), horizon: int = 7
) -> DataFrame:
    """Each language's expected views for the days after ``last_day``."""
    return trends.forecast_language_views(daily_views(spark, root), day_list([last_day])[0], horizon)


def language_makeup(spark: SparkSession, root: str) -> DataFrame:
    """The sites merged under each two-character language and their shares of its views."""
    return trends.language_makeup(hourly_lines(spark, root))


LANGUAGE_MAKEUP_SQL = f"""
WITH {HOURLY_ROWS_SQL}, sums AS (
  SELECT language, domain_code, CAST(sum(view_count) AS BIGINT) AS v FROM hourly_valid GROUP BY ALL
), totals AS (SELECT language, sum(v) AS t FROM sums GROUP BY language)
SELECT language, domain_code, v, CASE WHEN t <> 0 THEN CAST(v AS DOUBLE) / CAST(t AS DOUBLE) END
FROM sums JOIN totals USING (language)
"""


def dump_file_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Each held hourly dump's day and hour, read from its name."""
    return manifest.dump_file_calendar(dump_files(spark, root))


DUMP_FILE_CALENDAR_SQL = r"""
WITH named AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS file_name FROM dump_files
), parsed AS (
  SELECT path, file_name,
         CAST(try_strptime(regexp_extract(file_name, '^pageviews-([0-9]{8})-', 1), '%Y%m%d') AS DATE) AS view_date,
         CAST(regexp_extract(file_name, '^pageviews-[0-9]{8}-([0-9]{2})', 1) AS INT) AS view_hour
  FROM named
  WHERE regexp_full_match(file_name, 'pageviews-[0-9]{8}-[0-9]{6}\.gz')
)
SELECT path, file_name, view_date, view_hour FROM parsed
WHERE view_date IS NOT NULL AND view_hour <= 23
"""


def files_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Held hourly dump names grouped by the day in their names."""
    return manifest.files_per_day(dump_files(spark, root))


FILES_PER_DAY_SQL = f"""
WITH {HELD_DUMPS_SQL}
SELECT view_date, list_sort(list(file_name)) AS file_names, CAST(count(*) AS INT) AS n_files
FROM held_dumps
WHERE view_date IS NOT NULL
GROUP BY view_date
"""


def hour_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Whether each day with held dumps has all 24 hours."""
    return manifest.hour_completeness(dump_files(spark, root))


HOUR_COMPLETENESS_SQL = f"""
WITH {HELD_DUMPS_SQL}
SELECT view_date, CAST(count(DISTINCT view_hour) AS INT) AS n_hours, count(DISTINCT view_hour) = 24 AS is_complete
FROM held_dumps
WHERE view_date IS NOT NULL AND view_hour IS NOT NULL
GROUP BY view_date
"""


def missing_hours(
    spark: SparkSession, root: str, first_day=D(2024, 3, 1), last_day=D(2024, 3, 16)
) -> DataFrame:
    """Every hour of a date range with no held dump."""
    return manifest.missing_hours(spark, dump_files(spark, root), first_day, last_day)


MISSING_HOURS_SQL = f"""
WITH {HELD_DUMPS_SQL}, hours AS (
  SELECT CAST(d AS DATE) AS view_date, CAST(h AS INT) AS view_hour
  FROM range(DATE '2024-03-01', DATE '2024-03-17', INTERVAL 1 DAY) t(d), range(24) s(h)
)
SELECT view_date, view_hour FROM hours
EXCEPT
SELECT view_date, view_hour FROM held_dumps
"""


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Held dumps that landed after dumps of later hours."""
    return manifest.late_arrivals(dump_files(spark, root))


LATE_ARRIVALS_SQL = f"""
WITH {HELD_DUMPS_SQL}, used AS (
  SELECT path, view_date, view_hour, modified_at FROM held_dumps
  WHERE view_date IS NOT NULL AND view_hour IS NOT NULL
)
SELECT f.path, f.view_date, f.view_hour, f.modified_at, count(*) AS n_overtaken
FROM used f JOIN used g
  ON (g.view_date > f.view_date OR (g.view_date = f.view_date AND g.view_hour > f.view_hour))
 AND g.modified_at < f.modified_at
GROUP BY f.path, f.view_date, f.view_hour, f.modified_at
"""


def dump_links(spark: SparkSession, root: str, suffix: str = ".gz") -> DataFrame:
    """Links of the listing pages ending in a suffix, made absolute."""
    return manifest.extract_dump_links(index_pages(spark, root), suffix)


DUMP_LINKS_SQL = r"""
SELECT url, url || '/' || href AS link FROM (
  SELECT url, unnest(regexp_extract_all(html, '(?i)<a\s[^>]*?href="([^"]*)"', 1)) AS href FROM index_pages
) WHERE suffix(href, '.gz')
"""


def fetch_manifest(
    spark: SparkSession,
    root: str,
    start=D(2024, 2, 20),
    end=D(2024, 3, 16),
    newest_first: bool = True,
) -> DataFrame:
    """Hourly dumps listed for the months of a date range and not yet held."""
    return manifest.fetch_manifest(
        spark, index_pages(spark, root), dump_files(spark, root), start, end, newest_first, LISTING_BASE
    )


FETCH_MANIFEST_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS view_date
  FROM range(DATE '2024-02-21', DATE '2024-03-17', INTERVAL 1 DAY) t(d)
), months AS (
  SELECT DISTINCT '{LISTING_BASE}/' || strftime(view_date, '%Y') || '/' || strftime(view_date, '%Y-%m') AS url
  FROM days
), hrefs AS (
  SELECT p.url, unnest(regexp_extract_all(p.html, '(?i)<a\\s[^>]*?href="([^"]*)"', 1)) AS href
  FROM index_pages p JOIN months m ON m.url = p.url
), wanted AS (
  SELECT DISTINCT url || '/' || href AS link, href AS file_name,
         CAST(try_strptime(regexp_extract(href, '^[^-]*-([0-9]{{8}})', 1), '%Y%m%d') AS DATE) AS view_date,
         CASE WHEN regexp_extract(href, '^[^-]*-[0-9]{{8}}-([0-9]{{2}})', 1) <> ''
              AND CAST(regexp_extract(href, '^[^-]*-[0-9]{{8}}-([0-9]{{2}})', 1) AS INT) <= 23
              THEN CAST(regexp_extract(href, '^[^-]*-[0-9]{{8}}-([0-9]{{2}})', 1) AS INT) END AS view_hour
  FROM hrefs
  WHERE suffix(href, '.gz') AND strpos(href, 'pageviews') > 0
)
SELECT link, file_name, view_date, view_hour FROM wanted
WHERE file_name NOT IN (SELECT regexp_extract(path, '[^/]*$') FROM dump_files)
"""


def _export_ranked(spark: SparkSession, ranked: DataFrame, name: str) -> str:
    """A top-k report as CSV ``page_name,language,view_count`` in rank order."""
    return file_sinks.export_report_csv(
        ranked,
        fresh_dir(spark, "reports"),
        name,
        [F.asc("rank")],
        columns=("page_name", "language", "view_count"),
    )


def recover_fused_lines(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Load the daily files without loss, splitting lines in which records ran together."""
    base = fresh_dir(spark, "recovered")
    return history.recover_fused_lines(spark, daily_lines(spark, root), table or f"{base}/table", f"{base}/unreadable")


def rebuild_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """One daily table from dumps, daily files and the stored table, each day from its best source."""
    return history.rebuild_history(
        spark, hourly_lines(spark, root), daily_lines(spark, root), daily_views(spark, root),
        table or fresh_dir(spark, "history"),
    )


def versioned_daily_load(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Load the daily files as versions of the stored table; rows and views per version and day."""
    table = table or fresh_dir(spark, "versions")
    versions.create_versioned_table(daily_views(spark, root), table)
    versions.load_versions(spark, daily_lines(spark, root), table)
    return versions.version_totals(spark, table)


VERSIONED_DAILY_LOAD_SQL = f"""
WITH {DAILY_LINES_SQL}, loads AS (
  SELECT view_date, count(*) AS n_rows, sum(view_count) AS total, row_number() OVER (ORDER BY view_date) AS since
  FROM daily_checked WHERE reason IS NULL GROUP BY view_date
), numbers AS (SELECT 0 AS version UNION ALL SELECT since FROM loads)
SELECT CAST(version AS INT) AS version, view_date, n_rows, CAST(total AS BIGINT) AS total
FROM numbers JOIN loads ON since <= version
UNION ALL
SELECT CAST(version AS INT), view_date, count(*), CAST(sum(view_count) AS BIGINT)
FROM daily_views CROSS JOIN numbers
WHERE NOT EXISTS (SELECT 1 FROM loads WHERE loads.view_date = daily_views.view_date AND since <= version)
GROUP BY version, view_date
"""


def likely_misspellings(spark: SparkSession, root: str, factor: float = 10) -> DataFrame:
    """Titles that are probably misspellings of a far more viewed title, with the views that went astray."""
    return title_links.likely_misspellings(daily_views(spark, root), factor)


def pages_moving_together(
    spark: SparkSession, root: str, page: str = "Main_Page", days: Sequence = JANUARY
) -> DataFrame:
    """Titles whose daily views rise and fall with those of one title."""
    return title_links.pages_moving_together(daily_views(spark, root), page, days)


def search_titles(spark: SparkSession, root: str, text: str = "Portal:") -> DataFrame:
    """All rows whose title contains a text, read from only the files that can hold it."""
    base = fresh_dir(spark, "title_search")
    ingest.write_daily_table(daily_views(spark, root), f"{base}/table")
    title_search.index_titles(spark, f"{base}/table", f"{base}/index")
    return title_search.titles_containing(spark, f"{base}/table", f"{base}/index", text)


SEARCH_TITLES_SQL = f"""
SELECT view_date, language, page_name, view_count FROM daily_views WHERE {_sql_contains("Portal:")}
"""


def title_turnover(spark: SparkSession, root: str, buckets: int = 8) -> DataFrame:
    """Titles that each language gained and lost from day to day, from a table in buckets of titles."""
    location = fresh_dir(spark, "title_buckets")
    name = location.rsplit("/", 1)[1].replace("-", "_")
    return title_buckets.title_turnover(
        title_buckets.write_title_buckets(daily_views(spark, root), name, location, buckets)
    )


TITLE_TURNOVER_SQL = """
WITH seen AS (
  SELECT DISTINCT view_date, language, page_name FROM daily_views WHERE language IS NOT NULL
), changes AS (
  SELECT coalesce(a.view_date, CAST(b.view_date + INTERVAL 1 DAY AS DATE)) AS view_date,
         coalesce(a.language, b.language) AS language, a.page_name AS here, b.page_name AS before
  FROM seen a FULL JOIN seen b
    ON a.page_name = b.page_name AND a.language = b.language AND a.view_date = b.view_date + INTERVAL 1 DAY
)
SELECT view_date, language, count(here) AS n_titles, count(*) FILTER (WHERE before IS NULL) AS n_new,
       count(*) FILTER (WHERE here IS NULL) AS n_gone
FROM changes WHERE view_date IN (SELECT view_date FROM daily_views)
GROUP BY view_date, language
"""
