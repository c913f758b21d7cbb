"""Column expressions that parse dump lines, daily-file lines and file names.

All of these are built-in Spark expressions, so parsing stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer with an optional minus sign and nothing after it, not even a line
# break; whether it fits 64 bits is
# checked by the cast.
INTEGER_PATTERN = r"^-?[0-9]+\z"

# Hourly dump names: 'pageviews-YYYYMMDD-HHMMSS.gz'.
HOURLY_DUMP_NAME = r"^pageviews-([0-9]{8})-([0-9]{6})\.gz$"
# Daily aggregate names: 'aggregateviews-YYYYMMDD', optionally '.gz'.
DAILY_FILE_NAME = r"^aggregateviews-([0-9]{8})(\.gz)?$"


def base_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def is_hourly_dump(name: Column | str) -> Column:
    """The rule the roll-up uses to pick files: 'pageviews' in the name, ending '.gz'.

    This leaves out projectviews, '_proc' copies, '.part' downloads and checksums.
    """
    name = _col(name)
    return name.contains("pageviews") & name.endswith(".gz")


def parse_yyyymmdd(text: Column) -> Column:
    """Eight digits YYYYMMDD as a DATE; NULL for anything that is not a real day."""
    return F.when(
        text.rlike("^[0-9]{8}$"), F.try_to_timestamp(text, F.lit("yyyyMMdd")).cast("date")
    )


def name_day_digits(name: Column | str) -> Column:
    """The eight characters after the first '-' of a file name, NULL without a '-'.

    Cut with ``instr`` and ``substr`` rather than a regular expression: this runs
    once per dump line, since the name arrives with every line.
    """
    name = _col(name)
    dash = F.instr(name, "-")
    return F.when(dash > 0, name.substr(dash + F.lit(1), F.lit(8)))


def name_day(name: Column | str) -> Column:
    """The YYYYMMDD after the first '-' of a file name, as a DATE."""
    return parse_yyyymmdd(name_day_digits(name))


def name_hour(name: Column | str) -> Column:
    """The two digits after 'YYYYMMDD-' in a file name, as an hour 0-23, else NULL."""
    digits = F.regexp_extract(_col(name), r"^[^-]*-[0-9]{8}-([0-9]{2})", 1)
    hour = F.when(digits != "", digits.cast("int"))
    return F.when(hour.between(0, 23), hour)


def daily_file_day(path: Column | str) -> Column:
    """The day of a daily file from its ``aggregateviews-YYYYMMDD[.gz]`` name; NULL for
    any other file. The name is matched once and the date is cut at its fixed place."""
    name = base_name(path)
    return F.when(name.rlike(DAILY_FILE_NAME), parse_yyyymmdd(name.substr(16, 8)))


def whitespace_fields(line: Column | str, limit: int = 4) -> Column:
    """Split a dump line on runs of spaces and tabs, ignoring leading and trailing ones.

    ``limit`` keeps the split cheap: only the first three fields matter and the
    rest of the line stays in the last element. Nearly every line is separated
    by single spaces, so those take a plain one-character split; only lines
    with a tab or a doubled, leading or trailing space go through the regular
    expression.
    """
    line = _col(line)
    plain = ~(line.contains("\t") | line.contains("  ") | line.startswith(" ") | line.endswith(" "))
    general = F.split(F.btrim(line, F.lit(" \t")), r"[ \t]+", limit)
    return F.when(plain, F.split(line, " ", limit)).otherwise(general)


def space_fields(line: Column | str) -> Column:
    """Split a daily-file line on single spaces, keeping empty fields."""
    return F.split(_col(line), " ", -1)


def parse_count(text: Column) -> Column:
    """A decimal integer that fits 64 bits as BIGINT, else NULL (never an error)."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def language_of(domain_code: Column | str) -> Column:
    """The first two characters of a domain code: 'en.m' -> 'en', 'commons.m' -> 'co'."""
    return F.substring(_col(domain_code), 1, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
