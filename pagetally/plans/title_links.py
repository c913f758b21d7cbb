"""Reports that link titles with each other: by their spelling, and by how their views move."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetally.schemas import day_list

# Stretches that titles are cut into to find those that are alike outside one of them.
STRETCHES = 4


def likely_misspellings(pv: DataFrame, factor: float = 10) -> DataFrame:
    """Titles one edit away from a title of the same language with at least ``factor`` times
    their views, with the most viewed such title.

    An edit inserts, deletes or replaces a character or swaps two neighbours; edits of digits
    don't count. Titles are never compared in pairs: each one is filed under every form that
    an edit leaves in common (a character missing, masked, or two neighbours in order), and
    only the most viewed title of a form can be the one meant.
    """
    title, i = F.col("page_name"), F.col("i")
    totals = pv.where(F.col("language").isNotNull() & title.isNotNull()).groupBy("language", "page_name").agg(
        F.coalesce(F.sum("view_count"), F.lit(0)).alias("views")
    )
    exact = lambda c: c.cast("decimal(19,0)")

    def far_more(most: Column, least: Column) -> Column:
        return (most > least) & (exact(most) >= F.lit(Decimal(str(factor))) * exact(least))

    # An explode without "outer" would compute its array again to filter empty ones.
    placed = _with_a_likeness(totals, far_more).select(
        "*", F.explode_outer(F.sequence(F.lit(0), F.length(title))).alias("i")
    )
    this, after = title.substr(i, F.lit(1)), title.substr(i + 1, F.lit(1))
    head, tail = title.substr(F.lit(1), i - 1), title.substr(i + 1, F.length(title))
    ordered = F.concat(head, F.least(this, after), F.greatest(this, after), title.substr(i + 2, F.length(title)))
    forms = F.array(
        F.when(i == 0, _form("whole", title)).otherwise(_form("missing", F.concat(head, tail))),
        F.when(i > 0, _form("masked", i, F.concat(head, tail))),
        F.when((i > 0) & _no_digit(after) & (this != after), _form("ordered", -i, ordered)),
    )
    filed = (
        placed.where((i == 0) | _no_digit(this))
        .select("language", "page_name", "views", F.explode_outer(forms).alias("form"))
        .where(F.col("form").isNotNull())
        .select("language", "page_name", "views", "form.*")
    )
    whole, missing = F.col("kind") == "whole", F.col("kind") == "missing"
    rated = F.struct((-F.col("views")).alias("less"), "page_name")
    same = Window.partitionBy("language", "a", "b")
    best = F.when(missing, F.min(F.when(whole, rated)).over(same)).otherwise(F.min(F.when(~whole, rated)).over(same))
    found = -F.col("best.less")
    return (
        filed.select("language", "page_name", "views", best.alias("best"))
        .where(far_more(found, F.col("views")))
        .groupBy("language", "page_name", "views")
        .agg(F.min("best").alias("best"))
        .select("language", "page_name", "views", F.col("best.page_name").alias("meant"), found.alias("meant_views"))
    )


def _with_a_likeness(totals: DataFrame, far_more: Callable[[Column, Column], Column]) -> DataFrame:
    """The titles that may be a misspelling or be misspelt.

    Both titles are the same outside a short stretch around the edit. So each title is filed
    under what is left of it without each of ``STRETCHES`` stretches, and stays if the views of
    those filed with it lie far enough apart. Only hashes and views are moved for that: equal
    hashes of different titles keep a title too many, which the comparison of forms drops.
    """
    title, size = F.col("page_name"), F.length("page_name")
    own = F.xxhash64("language", "page_name")
    rests = []
    for shorter in (0, 1):  # by how much the title is shorter than the longer of the two
        length = size + shorter
        step = F.greatest(F.ceil((length - 1) / STRETCHES), F.lit(1)).cast("int")
        for k in range(STRETCHES):
            # Neighbouring stretches have a character in common, for edits that swap two.
            start = step * k + 1
            head, tail = title.substr(F.lit(1), start - 1), title.substr(start + step + 1 - shorter, size)
            rest = F.xxhash64("language", length, F.lit(k), head, tail)
            rests.append(F.when((start < length) | F.lit(k == 0), rest))
    filed = (
        totals.select(own.alias("own"), "views", F.explode_outer(F.array(*rests)).alias("rest"))
        .where(F.col("rest").isNotNull())
    )
    alike = Window.partitionBy("rest")
    least, most = F.min("views").over(alike), F.max("views").over(alike)
    kept = (
        filed.select("own", "views", least.alias("least"), most.alias("most"))
        .where(far_more(F.col("most"), F.col("views")) | far_more(F.col("views"), F.col("least")))
        .select("own")
    )
    return totals.withColumn("own", own).join(kept, "own", "left_semi").drop("own")


def _form(kind: str, *parts: Column) -> Column:
    """128 bits that stand for a form of a title, so that long titles don't carry copies of themselves."""
    halves = [F.xxhash64(F.lit(seed), *parts) for seed in (1, 2)]
    return F.struct(F.lit(kind).alias("kind"), halves[0].alias("a"), halves[1].alias("b"))


def _no_digit(letter: Column) -> Column:
    return (letter != "") & ~letter.isin(list("0123456789"))


def pages_moving_together(pv: DataFrame, page: str, days: Sequence[dt.date]) -> DataFrame:
    """Titles by the correlation of their daily views with those of ``page``.

    Only titles with a row on every listed day are compared, in all languages together; a
    title with the same views every day has no correlation and is left out. Correlations are
    rounded to 12 places, so equal ones sort by title whatever the order of summing.
    """
    wanted = day_list(days)
    daily = (
        pv.where(F.col("view_date").isin(wanted) & F.col("page_name").isNotNull())
        .groupBy("page_name", "view_date")
        .agg(F.coalesce(F.sum("view_count"), F.lit(0)).alias("views"))
    )
    x, y = F.col("views").cast("double"), F.col("own").cast("double")
    # Spark's own corr fails for a title that never changes.
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    own = daily.where(F.col("page_name") == page).select("view_date", F.col("views").alias("own"))
    return (
        daily.where(F.col("page_name") != page)
        .join(F.broadcast(own), "view_date")  # one row per listed day
        .groupBy("page_name")
        .agg(
            F.round(correlation, 12).alias("correlation"),
            F.sum("views").alias("total"), F.count("*").alias("_days"),
            ((F.min("views") < F.max("views")) & (F.min("own") < F.max("own"))).alias("_moves"),
        )
        .where((F.col("_days") == len(wanted)) & F.col("_moves"))
        .select("page_name", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "correlation")).alias("correlation"), "total")
        .orderBy(F.desc("correlation"), "page_name")
    )
