"""Document quality rules with thresholds that follow each language and source.

Measures are plain column expressions over the text. Their distribution per language and
source is kept as a sketch: counts of values in fixed steps, which add up across tasks and
batches. Quartiles of the sketch set the thresholds, so a source with long words or many
symbols is held to its own habits. Everything runs as SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from pagetally.session import fresh_dir

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

# Each rule's value in steps of its sketch, and the least spread in steps that its
# thresholds assume, so that a uniform source does not turn small differences into faults.
RULES = {
    "word_length": ("word_chars * 10 / n_words", 5),
    "symbols": ("n_symbols * 1000 / word_chars", 10),
    "repeated_lines": ("n_dup_lines * 100 / n_lines", 8),
    "repeated_words": ("n_repeat_words * 100 / n_words", 3),
}
# Spreads between the quartiles that a value may lie beyond them.
FENCE = 6


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The blank-separated words of a text, none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def repeated_words(words: Column) -> Column:
    """Words inside a window of five that occurs twice or more in the text, by 64-bit
    hashes of the windows."""

    def covered(windows: Column) -> Column:
        pairs = F.array_sort(F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        again = lambda rows: F.array_sort(
            F.transform(
                F.filter(
                    F.transform(
                        rows,
                        lambda x, j: F.struct(
                            x["k"].alias("k"),
                            (
                                F.coalesce(F.get(rows, j - 1)["h"] == x["h"], F.lit(False))
                                | F.coalesce(F.get(rows, j + 1)["h"] == x["h"], F.lit(False))
                            ).alias("twice"),
                        ),
                    ),
                    lambda x: x["twice"],
                ),
                lambda x: x["k"],
            )
        )
        width = lambda at: F.aggregate(
            F.transform(at, lambda k, j: F.least(F.lit(WINDOW), F.coalesce(F.get(at, j + 1) - k, F.lit(WINDOW)))),
            F.lit(0).cast("long"),
            lambda n, x: n + x,
        )
        return let(pairs, lambda rows: let(again(rows), width))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(
        hashes,
        lambda h: F.transform(
            F.sequence(F.lit(0), F.size(h) - WINDOW), lambda k: F.xxhash64(*(F.get(h, k + i) for i in range(WINDOW)))
        ),
    )
    some = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))
    return F.when(F.size(words) > WINDOW, some).otherwise(F.lit(0)).cast("long")


def measures(text: Column) -> Column:
    """A struct of counts over one text; all 0 for null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(
        words_of(text),
        lambda words: let(
            lines,
            lambda rows: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                (F.size(F.split(text, SYMBOLS, -1)) - 1).cast("long").alias("n_symbols"),
                F.size(rows).cast("long").alias("n_lines"),
                (F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"),
                repeated_words(words).alias("n_repeat_words"),
            ),
        ),
    )


def sketch_measures(measured: DataFrame, groups: list[str]) -> DataFrame:
    """Counts per group, rule and step; sketches of several batches merge by adding ``n``."""
    steps = F.explode(
        F.array(*(F.struct(F.lit(name).alias("rule"), F.floor(F.expr(value)).alias("step")) for name, (value, _) in RULES.items()))
    )
    return measured.where("n_words > 0").select(*groups, steps.alias("s")).groupBy(
        *groups, "s.rule", "s.step"
    ).agg(F.count("*").alias("n"))


def thresholds(sketch: DataFrame, groups: list[str]) -> DataFrame:
    """``groups, low, high``: per rule, how far below or above its group a value may lie.

    The bounds are the quartiles widened by ``FENCE`` times the distance between them.
    """
    whole = Window.partitionBy(*groups, "rule")
    upto = whole.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    share = F.sum("n").over(upto) / F.sum("n").over(whole)
    quartiles = sketch.withColumn("share", share).groupBy(*groups, "rule").agg(
        F.min(F.when(F.col("share") >= 0.25, F.col("step"))).alias("q1"),
        F.min(F.when(F.col("share") >= 0.75, F.col("step"))).alias("q3"),
    )
    least = F.create_map(*(F.lit(x) for name, (_, spread) in RULES.items() for x in (name, spread)))
    room = FENCE * F.greatest(F.col("q3") - F.col("q1"), least[F.col("rule")])
    return quartiles.groupBy(*groups).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", (F.col("q1") - room).alias("v")))).alias("low"),
        F.map_from_entries(F.collect_list(F.struct("rule", (F.col("q3") + room + 1).alias("v")))).alias("high"),
    )


def rate_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", groups: tuple[str, ...] = ("lang", "source")
) -> DataFrame:
    """Measure every document and decide whether to keep it.

    Returns ``id_col``, the counts of ``measures``, ``base_failed`` (fewer than 10 words, or
    more than 20 % of the words in repeated windows), ``broken`` (names of the adaptive rules
    broken) and ``kept``. Documents whose group columns are null form groups of their own.
    Null and empty texts have no words and fail; repeated texts are judged alike within a
    group; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "quality-rules")
    keys = [f"_g{k}" for k in range(len(groups))]
    docs.select(
        F.col(id_col).alias("_id"), *(F.col(f"`{g}`").alias(k) for g, k in zip(groups, keys, strict=True)),
        measures(F.col(text_col)).alias("_m"),
    ).write.parquet(path)
    measured = spark.read.parquet(path).select("_id", *keys, "_m.*")
    bounds = thresholds(sketch_measures(measured, keys), keys)
    sides = [measured[k].eqNullSafe(bounds[k]) for k in keys]
    joined = measured.join(bounds, sides, "left") if keys else measured.crossJoin(bounds)
    fault = lambda name, value: F.when(
        (F.floor(value) < F.col("low")[name]) & (F.lit(name) == "word_length") | (F.floor(value) > F.col("high")[name]),
        F.lit(name),
    )
    words = F.col("n_words") > 0
    broken = F.when(words, F.array_compact(F.array(*(fault(n, F.expr(v)) for n, (v, _) in RULES.items())))).otherwise(
        F.array().cast("array<string>")
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT
    )
    return joined.select(
        F.col("_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), broken.alias("broken"),
    ).withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))
