"""Sorts, top-k and row numbering.

Ties are always broken by the key columns so results can be checked; tied rows
are never merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetally.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def sort_by_views(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """Descending on ``measure``, then ascending on the keys."""
    return df.orderBy(F.desc(measure), *[F.asc(k) for k in keys])


def sort_by_page(df: DataFrame) -> DataFrame:
    """Descending on the title, then the remaining columns ascending."""
    rest = [c for c in df.columns if c != "page_name"]
    return df.orderBy(F.desc("page_name"), *[F.asc(c) for c in rest])


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of a sort, numbered 1..k.

    ``orderBy().limit()`` is planned as ``TakeOrderedAndProject``: each task keeps
    its own k best rows and only those reach the single final merge.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k within it.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit before
    the shuffle, so even a group holding a third of all rows sends at most k rows
    per map task to the task that ranks it.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number all rows 1..n in a total order without moving them to one task.

    The rows are range-partitioned and sorted on ``order`` (copies of one row
    split by the input partition they come from), then written once as a reliable checkpoint so every
    later read sees the same partitions. Each row's
    number is its partition's offset (a running sum over per-partition counts, one
    row per partition) plus its index inside the partition.
    """
    shared_dir(df.sparkSession)  # make sure a checkpoint folder is set
    # identical rows may take their positions in any order; breaking ties by the
    # input partition a row comes from lets the range partitioner spread many
    # copies of one row over several tasks, and stays the same on a retry
    ties = df.withColumn("_tie", F.spark_partition_id())
    full_order = [*order, F.asc("_tie")]
    sorted_rows = (
        ties.repartitionByRange(*full_order)
        .sortWithinPartitions(*full_order)
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_id"), _LOCAL_BITS)
    counts = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    local = F.col("_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    # one row per partition, so the broadcast is bounded by the partition count
    numbered = sorted_rows.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.select(
        (F.col("_offset") + local + F.lit(1)).alias(name), *[F.col(c) for c in df.columns]
    )


def limit_then_filter(df: DataFrame, order: Sequence[Column], n: int, predicate: Column) -> DataFrame:
    """Keep the first ``n`` rows of a sort, then apply ``predicate`` to them.

    The cap comes before the filter on purpose: rows past position ``n`` are
    absent even when they match.
    """
    return df.orderBy(*order).limit(n).where(predicate)
