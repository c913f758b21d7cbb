"""Connected components of a graph held as a distributed table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pagetally.session import shared_dir

# Links that one task joins up at most; larger graphs are shrunk to this by steps in Spark.
LAST_LINKS = 500_000


def connected_components(links: DataFrame, last_links: int = LAST_LINKS) -> DataFrame:
    """Give the ends of all links a component: ``node, component`` (the smallest node).

    ``links`` has two columns of node ids; null ends, self links and repeated links
    change nothing, and no links give an empty table. While there are more than ``last_links``,
    each step joins every group to the neighbour that comes first in a random order of that
    step, which shrinks any graph, long chains included, by a constant share. The bounded rest
    is joined up in one task. Nothing but the number of remaining links reaches the driver;
    every step is checkpointed to shared storage.
    """
    shared_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where(a != b).distinct().checkpoint()
    labels, step = None, 0
    while edges.count() > last_links:
        order = lambda c: F.struct(F.xxhash64(F.lit(step), c), c.alias("to"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = both.groupBy("a").agg(
            F.least(order(F.col("a")), F.min(order(F.col("b"))))["to"].alias("to")
        ).checkpoint()
        if labels is None:
            labels = joined.select(F.col("a").alias("node"), F.col("to").alias("label"))
        else:
            labels = labels.join(joined, F.col("label") == F.col("a"), "left").select(
                "node", F.coalesce("to", "label").alias("label")
            ).checkpoint()
        ends = joined.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        edges = (
            edges.join(joined, "a").join(ends, "b")
            .select(F.least("to", "to_b").alias("a"), F.greatest("to", "to_b").alias("b"))
            .where("a <> b").distinct().checkpoint()
        )
        step += 1
    last = edges.coalesce(1).mapInArrow(_joined_up, "node long, component long")
    if labels is None:
        return last
    last = last.select(F.col("node").alias("label"), F.col("component").alias("last"))
    labels = labels.join(last, "label", "left").select("node", F.coalesce("last", "label").alias("label")).checkpoint()
    roots = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(roots, "label").select("node", "component")


def _joined_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [(batch.column(0).to_numpy(), batch.column(1).to_numpy()) for batch in batches if batch.num_rows]
    if parts:
        a, b = (np.concatenate(side) for side in zip(*parts, strict=True))
        nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes), pa.array(nodes[smallest_reached(len(nodes), ends[: len(a)], ends[len(a) :])])],
            ["node", "component"],
        )


def smallest_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` numbered nodes, the smallest one that links ``a, b`` connect it to."""
    root = np.arange(n)
    while (root[a] != root[b]).any():
        lower = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], lower)
        np.minimum.at(root, root[b], lower)
        while (root != root[root]).any():
            root = root[root]
    return root
