"""Near-duplicate vectors by Euclidean locality-sensitive hashing.

Vectors are normalised, so a cosine bound is a distance bound. A table hashes a vector
by several random projections, each cut into steps: ``floor((a . v + b) / width)`` with
normal ``a``. Near vectors share such a bucket far more often than distant ones. Within
a bucket cosines are computed exactly, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, FloatType

from pagetally.llm.components import connected_components
from pagetally.llm.words import mix
from pagetally.session import fresh_dir

WIDTH = 4.0
# Distant vectors that share a bucket on average, and rows compared at once.
BUCKET_ROWS = 256
BLOCK_ROWS = 1024
# Rows, on average, of the many small buckets that are handed over together.
TASK_ROWS = 4096


def same_step(distance: float, width: float = WIDTH) -> float:
    """How often one projection puts two vectors at ``distance`` into the same step."""
    t = width / distance
    return erf(t / sqrt(2)) - 2 / (sqrt(2 * pi) * t) * (1 - exp(-t * t / 2))


def table_sizes(n: int, bound: float, missed: float = 0.001) -> tuple[int, int]:
    """Projections per table and number of tables for ``n`` vectors.

    Enough projections that a bucket holds about ``BUCKET_ROWS`` unrelated vectors, and
    enough tables that a pair exactly at the cosine ``bound`` shares none with a chance
    of ``missed``; nearer pairs are missed far more rarely.
    """
    projections = max(1, ceil(log(max(n / BUCKET_ROWS, 1)) / -log(same_step(sqrt(2)))))
    found = same_step(sqrt(2 - 2 * bound)) ** projections
    return projections, ceil(log(missed) / log(1 - found))


def near_vectors(
    vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Link vectors with a cosine of ``cosine`` or more (double precision).

    Returns ``id_col, n_links, component_id, kept`` for every row: the number of other
    vectors linked directly, and the smallest id reachable by links, itself included.
    Vectors that are null, all zero, or hold a null or non-finite component link with
    nothing, and vectors of different lengths never link. Ids must be unique and not
    null. Other columns are ignored; an empty table gives an empty result.

    Equal vectors are compared once and counted as often as they occur. Buckets above
    ``BLOCK_ROWS`` rows are split into blocks and every pair of blocks is a group of its
    own, so no task holds a whole bucket. A pair that meets in several tables counts in
    the first; vectors travel without their keys, which are computed again for linked pairs.
    """
    spark = vectors.sparkSession
    path = fresh_dir(spark, "near-vectors")
    # Single-precision vectors stay so until they are compared: half the bytes to move.
    single = vectors.schema[vector_col].dataType == ArrayType(FloatType())
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<float>" if single else "array<double>").alias("vector"),
    )
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    usable = length.isNotNull() & (length > 0) & ~F.isnan(length) & (length < float("inf"))
    marked = rows.withColumn("same", F.when(usable, F.xxhash64("vector")))
    marked.write.parquet(f"{path}/all")
    marked = spark.read.parquet(f"{path}/all")
    distinct = marked.where("same is not null").groupBy("same", "vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    distinct.write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")

    n = distinct.count()
    projections, tables = table_sizes(n, cosine)
    keyed = distinct.select("id", "copies", "vector").mapInArrow(
        lambda batches: _buckets(batches, projections, tables),
        f"id long, copies long, vector array<{'float' if single else 'double'}>, keys array<long>",
    )
    members = keyed.select("id", "copies", "vector", F.posexplode("keys").alias("table", "bucket"))
    sizes = keyed.select(F.posexplode("keys").alias("table", "bucket")).groupBy("table", "bucket").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"), F.count("*").alias("size")
    ).where("size > 1")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    blocks = members.join(sizes.drop("size"), ["table", "bucket"]).withColumn("own", own).select(
        "id", "copies", "vector", "table", "bucket", "own",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    ).withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    together = F.pmod(F.xxhash64("table", "bucket", "low", "high"), F.lit(n * tables // TASK_ROWS + 1))
    blocks.groupBy(together.alias("together"), F.size("vector").alias("dims")).applyInArrow(
        lambda rows: _links(rows, cosine, projections, tables), "id long, n long, root long"
    ).write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")

    counts = links.groupBy("id").agg(F.sum("n").alias("others"))
    parts = connected_components(links.select("id", "root").where("id <> root").distinct())
    classes = distinct.join(counts, "id", "left").join(parts, F.col("id") == F.col("node"), "left").select(
        "same", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"),
    )
    component = F.coalesce("component", "id")
    return marked.join(classes, ["same", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"),
    )


@lru_cache(maxsize=8)
def _directions(dims: int, projections: int, tables: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each projection, its direction and shift in every table."""
    rng = np.random.Generator(np.random.PCG64([11, dims]))
    return [(rng.standard_normal((dims, tables)), rng.random(tables)) for _ in range(projections)]


def _keys(x: np.ndarray, projections: int, tables: int) -> np.ndarray:
    """Bucket keys of normalised vectors, one column per table."""
    key = np.full((len(x), tables), x.shape[1], np.uint64)
    for direction, shift in _directions(x.shape[1], projections, tables):
        steps = np.floor(x @ direction / WIDTH + shift)
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + steps.astype(np.int64).view(np.uint64))
    return key


def _buckets(batches: Iterator[pa.RecordBatch], projections: int, tables: int) -> Iterator[pa.RecordBatch]:
    """Add each vector's bucket key in every table."""
    for batch in batches:
        vectors = batch.column("vector").to_pylist()
        keys = np.zeros((len(vectors), tables), np.uint64)
        lengths = np.array([len(v) for v in vectors])
        for dims in np.unique(lengths):
            at = np.flatnonzero(lengths == dims)
            x = np.array([vectors[k] for k in at])
            keys[at] = _keys(x / np.linalg.norm(x, axis=1, keepdims=True), projections, tables)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("copies"), batch.column("vector"),
             pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))],
            ["id", "copies", "vector", "keys"],
        )


def _links(rows: pa.Table, cosine: float, projections: int, tables: int) -> pa.Table:
    """Links within each block or between two: per linked vector, how many copies of others
    it links with here for the first time, and the smallest id it reaches here."""
    group = ["table", "bucket", "low", "high"]
    rows = rows.sort_by([(name, "ascending") for name in [*group, "id"]]).combine_chunks()
    ids, copies, own = (rows[name].to_numpy() for name in ("id", "copies", "own"))
    x = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), -1)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    table, _, low, high = columns = [rows[name].to_numpy() for name in group]
    ends = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1

    found = []
    for start, end in zip([0, *ends.tolist()], [*ends.tolist(), len(rows)], strict=True):
        part = x[start:end]
        linked = part @ part.T >= cosine
        linked.flat[:: end - start + 1] = False
        if low[start] != high[start]:
            linked &= own[start:end, None] != own[None, start:end]
        if linked.any():
            some = np.flatnonzero(linked.any(1))
            found.append((start + some, linked[np.ix_(some, some)]))
    out = [np.zeros((3, 0), np.int64)]
    keys = _keys(x[np.concatenate([at for at, _ in found])], projections, tables) if found else None
    for at, linked in found:
        key, keys = keys[: len(at)], keys[len(at) :]
        left, right = np.nonzero(linked)
        for t in range(table[at[0]]):
            apart = key[left, t] != key[right, t]
            left, right = left[apart], right[apart]
        others = np.zeros(len(at), np.int64)
        np.add.at(others, left, copies[at[right]])
        root = np.arange(len(at))
        while True:
            lower = np.minimum(root, np.where(linked, root[None, :], len(at)).min(1))
            lower = lower[lower]
            if (lower == root).all():
                break
            root = lower
        out.append(np.array([ids[at], others, ids[at[root]]]))
    return pa.table(dict(zip(("id", "n", "root"), np.concatenate(out, axis=1), strict=True)))
