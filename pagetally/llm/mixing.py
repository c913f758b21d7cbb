"""Mix sources to target weights by entropy balancing.

Every document gets a rate between 0 and a cap, its expected number of copies. Among
all rates that meet the token target of each source, the chosen ones are the least
change, in entropy, from taking documents equally. They have the form
``cap / (1 + exp(-(t + s * x)))``: an exponential tilt by the document's size ``x``,
bounded by the cap. Newton steps on the convex dual find the multiplier of each source
from sums that Spark computes over size classes. Rates are then rounded to copies.
Everything runs as SQL expressions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, Window, functions as F

from pagetally.session import fresh_dir

CAP = 2
NEWTON_STEPS = 40
CLOSE = 1e-9
# Groups that the documents of one source and size are ranked in.
RANK_GROUPS = 256


def targets(sizes: DataFrame, weights: tuple[float, ...], share: float) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, source_size``.

    Sources in code point order, null last, take the weights in turn. ``share`` of all
    sizes is divided by weight; a source gets ``CAP`` times its size at most, and what it
    leaves is divided among the others in the same way. The common level ``l`` at which the
    smaller of ``CAP * size`` and ``weight * l`` sum to the goal follows from running sums.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), place))
    ratio = F.col("source_size") * CAP / F.col("weight")
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before, whole = by_ratio.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    running = weighted.withColumn("ratio", ratio).select(
        "source", "source_size", "weight", "ratio",
        F.coalesce(F.sum(F.col("source_size") * CAP).over(before), F.lit(0)).alias("full"),
        (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))).alias("open"),
        (F.sum("source_size").over(whole) * share).alias("goal"),
    )
    level = running.withColumn("level", (F.col("goal") - F.col("full")) / F.col("open"))
    # The level is right where the source at hand is the first that it doesn't fill.
    right = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level"))).over(whole)["level"]
    return level.select(
        "source", "source_size",
        F.least(F.col("source_size") * float(CAP), F.col("weight") * F.coalesce(right, F.lit(float("inf")))).alias("target"),
    )


def balance(classes: DataFrame, goals: DataFrame) -> DataFrame:
    """``source, tilt, unit``: each source's multiplier, found by Newton steps.

    ``classes`` has ``source, size, n``. The tilt of a document is ``tilt * size / unit``,
    ``unit`` being the source's largest size. Steps are halved into a bracket that shrinks
    around the root, so they cannot run away. Sources to be taken in full at the cap have no
    finite multiplier and no row.
    """
    start = log(1 / (CAP - 1)) if CAP > 1 else 0.0
    state = goals.where((F.col("target") > 0) & (F.col("target") < F.col("source_size") * CAP)).select(
        "source", "target", "source_size", F.lit(0.0).alias("tilt"), F.lit(-1e4).alias("low"), F.lit(1e4).alias("high"),
        F.lit(False).alias("done"),
    )
    units = classes.groupBy("source").agg(F.max("size").alias("unit"))
    state = state.join(units, state["source"].eqNullSafe(units["source"]), "left_outer").drop(units["source"]).checkpoint()
    rate = CAP / (1 + F.exp(-(F.lit(-start) + F.col("tilt") * F.col("size") / F.col("unit"))))
    for _ in range(NEWTON_STEPS):
        held = state.withColumnRenamed("source", "_source")
        sums = classes.where("size > 0").join(
            F.broadcast(held), classes["source"].eqNullSafe(held["_source"])
        ).withColumn("rate", rate).groupBy("source").agg(
            F.sum(F.col("n") * F.col("size") * F.col("rate")).alias("mass"),
            F.sum(
                F.col("n") * F.col("size") * F.col("rate") * (1 - F.col("rate") / CAP) * F.col("size") / F.col("unit")
            ).alias("slope"),
        )
        gap = F.col("mass") - F.col("target")
        step = F.col("tilt") - gap / F.greatest("slope", F.lit(1e-300))
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        done = F.abs(gap) <= F.col("target") * CLOSE
        state = sums.withColumnRenamed("source", "_s").join(state, F.col("_s").eqNullSafe(state["source"])).select(
            "source", "target", "source_size", "unit", done.alias("done"), low.alias("low"), high.alias("high"),
            F.when(done, F.col("tilt")).when((step > low) & (step < high), step).otherwise((low + high) / 2).alias("tilt"),
        ).checkpoint()
        if state.where("not done").isEmpty():
            break
    return state.select("source", F.round("tilt", 9).alias("tilt"), "unit")


def mix_sources(
    sized: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, id_col: str = "doc_id",
    source_col: str = "source", size_col: str = "size", rank_col: str | None = None,
) -> DataFrame:
    """Choose how often each document is taken so that sources meet their target sizes.

    ``sized`` has a unique id, a source and a whole size of 0 or more per row. Returns
    ``id_col, size, source_size, target, copies, taken``: ``copies`` is 0 to ``CAP`` and
    ``taken`` is copies times size. A null source is a source of its own. Documents of size
    0 are taken once. Equal input gives equal output. An empty table gives an empty result.
    Documents of one source and size are ranked by id, or by a ``rank_col`` before it where
    ids depend on how the rows are stored.

    Copies are rounded by size class, largest first, each class taking up the error of those
    before it; within a class, documents are ranked in groups so that no task holds a large
    class.
    """
    spark = sized.sparkSession
    path = fresh_dir(spark, "mixing")
    group = F.pmod(F.xxhash64(rank_col or id_col), F.lit(RANK_GROUPS)).alias("part")
    rank = [F.col(rank_col).alias("rank")] if rank_col else []
    sized.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(size_col).cast("long").alias("size"), group,
        *rank,
    ).write.parquet(f"{path}/sizes")
    docs = spark.read.parquet(f"{path}/sizes")
    parts = docs.groupBy("source", "size", "part").agg(F.count("*").alias("n")).checkpoint()
    classes = parts.groupBy("source", "size").agg(F.sum("n").alias("n")).checkpoint()
    goals = targets(
        classes.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size")), weights, share
    ).checkpoint()
    tilts = balance(classes, goals)
    copies = round_copies(classes, goals, tilts)

    # A class's copies are dealt evenly over its groups, then over each group's documents.
    within = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn("before", F.coalesce(F.sum("n").over(within), F.lit(0)))
    same = lambda a, b, *columns: [a[c].eqNullSafe(b[c]) for c in columns]
    placed = placed.join(copies, same(placed, copies, "source", "size")).select(
        placed["source"], placed["size"], "part", "before", "class_n", "class_copies", "source_size", "target"
    )
    nth = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy(*(["rank"] if rank_col else []), "id"))
    ranked = docs.withColumn("nth", nth)
    last = F.col("before") + F.col("nth")
    dealt = lambda k: F.expr("class_copies") * k - F.pmod(F.col("class_copies") * k, F.col("class_n"))
    share_of = ((dealt(last) - dealt(last - 1)) / F.col("class_n")).cast("long")
    return ranked.join(placed, same(ranked, placed, "source", "size", "part")).select(
        F.col("id").alias(id_col), ranked["size"].alias("size"), "source_size", "target", share_of.alias("copies"),
    ).withColumn("taken", F.col("copies") * F.col("size"))


def round_copies(classes: DataFrame, goals: DataFrame, tilts: DataFrame) -> DataFrame:
    """Whole copies per size class: ``source, size, class_n, class_copies, source_size, target``.

    First the running sum of rates, from the largest size down, is rounded, which leaves a
    source off its target by about its largest document at most. One more pass, again from
    the largest size down, changes copies wherever a document still fits into the error.
    It handles one row per size of a source, however many documents there are.
    """
    start = log(1 / (CAP - 1)) if CAP > 1 else 0.0
    sized, named = goals.withColumnRenamed("source", "_g"), tilts.withColumnRenamed("source", "_t")
    rated = classes.join(F.broadcast(sized), classes["source"].eqNullSafe(sized["_g"])).join(
        F.broadcast(named), classes["source"].eqNullSafe(named["_t"]), "left"
    )
    tilted = CAP / (1 + F.exp(-(F.lit(-start) + F.col("tilt") * F.col("size") / F.col("unit"))))
    full = F.when(F.col("target") > 0, F.lit(float(CAP))).otherwise(F.lit(0.0))
    rate = F.when(F.col("size") == 0, F.lit(1.0)).otherwise(F.coalesce(tilted, full))
    down = Window.partitionBy("source").orderBy(F.desc("size"))
    upto = F.round(F.sum(F.round(rate * F.col("n") * 1e6).cast("long")).over(down) / 1e6).cast("long")
    rounded = rated.withColumn("upto", upto).select(
        "source", "size", F.col("n").alias("class_n"), "source_size", "target",
        F.when(F.col("size") == 0, F.col("n"))
        .otherwise(F.least(F.col("n") * CAP, F.col("upto") - F.coalesce(F.lag("upto").over(down), F.lit(0))))
        .alias("rounded"),
    ).checkpoint()

    def settle(state, x):
        error, size = state["error"], x["size"]
        wanted = F.floor(F.abs(error) / size)
        change = F.when(error > 0, F.least(wanted, x["n"] * CAP - x["copies"])).otherwise(
            -F.least(wanted, x["copies"])
        ).cast("long")
        return F.when((size == 0) | (F.abs(error) < size) | (change == 0), state).otherwise(
            F.struct(
                (error - change * size).alias("error"),
                F.concat(state["changes"], F.array(F.struct(size.alias("size"), change.alias("change")))).alias("changes"),
            )
        )

    row = F.struct("size", F.col("class_n").alias("n"), F.col("rounded").alias("copies"))
    changes = rounded.groupBy("source").agg(
        F.sort_array(F.collect_list(row), asc=False).alias("rows"),
        (F.first("target") - F.sum(F.col("rounded") * F.col("size"))).alias("error"),
    ).select(
        F.col("source").alias("_s"),
        F.explode(
            F.aggregate(
                "rows",
                F.struct("error", F.array().cast("array<struct<size: bigint, change: bigint>>").alias("changes")),
                settle,
            )["changes"]
        ).alias("c"),
    ).select("_s", F.col("c.size").alias("_z"), "c.change")
    return rounded.join(
        changes, rounded["source"].eqNullSafe(changes["_s"]) & (rounded["size"] == changes["_z"]), "left"
    ).select(
        "source", "size", "class_n", "source_size", "target",
        (F.col("rounded") + F.coalesce("change", F.lit(0))).alias("class_copies"),
    )
