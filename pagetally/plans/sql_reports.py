"""Reports that a user's own SQL can call by name, with parameters, and join."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Each report as a table function over the daily table's view.
FUNCTIONS = """
CREATE OR REPLACE TEMPORARY FUNCTION top_pages(day DATE, k INT DEFAULT 50)
RETURNS TABLE (rank INT, page_name STRING, language STRING, view_count BIGINT)
RETURN SELECT place, page, lang, views FROM (
  SELECT row_number() OVER (ORDER BY view_count DESC, page_name, language NULLS FIRST) AS place,
         page_name AS page, language AS lang, view_count AS views
  FROM {table} WHERE view_date = top_pages.day AND view_count IS NOT NULL
) WHERE place <= top_pages.k;

CREATE OR REPLACE TEMPORARY FUNCTION views_by_language(day DATE)
RETURNS TABLE (language STRING, total BIGINT)
RETURN SELECT language, sum(view_count) FROM {table} WHERE view_date = views_by_language.day GROUP BY language;

CREATE OR REPLACE TEMPORARY FUNCTION keyword_leaderboard(first_day DATE, last_day DATE, text STRING)
RETURNS TABLE (page_name STRING, total BIGINT)
RETURN SELECT page_name, sum(view_count) FROM {table}
WHERE view_date BETWEEN keyword_leaderboard.first_day AND keyword_leaderboard.last_day
  AND contains(page_name, keyword_leaderboard.text)
GROUP BY page_name
"""


def register_reports(pv: DataFrame, table: str = "daily_table") -> None:
    """Make ``top_pages(day, k)``, ``views_by_language(day)`` and ``keyword_leaderboard(first_day,
    last_day, text)`` callable in the session's SQL over the daily table ``pv``, which gets the
    name ``table``."""
    pv.createOrReplaceTempView(table)
    for function in FUNCTIONS.format(table=table).split(";\n"):
        pv.sparkSession.sql(function)
