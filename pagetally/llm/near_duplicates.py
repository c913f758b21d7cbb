"""Near-duplicate documents by SetSketch registers over word shingles.

A document's set is its distinct runs of five words, A-Z lower-cased. The set is
summed up by registers ``floor(1 - log_b(m))``, ``m`` being the smallest of its
members' exponential hash values: minima on an exponential scale. Registers of a
union are the larger of the two, so sketches merge, and two sets agree in a
register about as often as they overlap. Bands of registers make buckets, and documents
that meet in buckets, directly or through others, are a family. Within a family, pairs are
rated by the likelihood of their registers and the likely ones are confirmed on the full
sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pagetally.llm.components import connected_components, smallest_reached
from pagetally.llm.words import find_words, mix, shingles, slices
from pagetally.session import fresh_dir

SHINGLE_WORDS = 5
# Documents and shingles in a block; two blocks are compared at once.
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 1 << 20
# Members hashed in one step, few enough for a processor's cache.
MEMBERS_AT_ONCE = 256


class Sketch(NamedTuple):
    """``bands`` groups of ``rows`` registers on a scale of powers of ``base``.

    At a similarity of 0.85 a pair shares no band about once in 30 million times, at 0.8
    about once in 40,000. At 0.3 it shares one about once in a hundred times, so loose
    likeness seldom joins documents into one family.
    """

    bands: int = 45
    rows: int = 7
    base: float = 1.02
    rate: float = 20.0

    def registers(self, sets: list[np.ndarray]) -> np.ndarray:
        """A row of registers for each array of 64-bit member hashes."""
        rng = np.random.Generator(np.random.PCG64(7))
        n = self.bands * self.rows
        factors = rng.integers(0, 2**32, n, np.uint32) | np.uint32(1)
        shifts = rng.integers(0, 2**32, n, np.uint32)
        lowest = np.full((len(sets), n), 2**32 - 1, np.uint32)
        buffer = np.empty((MEMBERS_AT_ONCE, n), np.uint32)
        for row, members in zip(lowest, sets, strict=True):
            members = (members >> np.uint64(32)).astype(np.uint32)[:, None]
            for k in range(0, len(members), MEMBERS_AT_ONCE):
                some = members[k : k + MEMBERS_AT_ONCE]
                values = np.multiply(some, factors, out=buffer[: len(some)])
                values += shifts
                np.minimum(row, values.min(0), out=row)
        return self.scaled(lowest)

    def scaled(self, lowest: np.ndarray) -> np.ndarray:
        """Registers from the smallest uniform hash values."""
        exponential = -np.log1p(-(lowest + 0.5) / 2.0**32) / self.rate
        return np.clip(np.floor(1 - np.log(exponential) / np.log(self.base)), 0, 65535).astype(np.uint16)

    def band_keys(self, registers: np.ndarray) -> np.ndarray:
        """One 64-bit bucket key per row and band, different between bands."""
        bands = registers.reshape(-1, self.bands, self.rows).astype(np.uint64)
        key = np.arange(1, self.bands + 1, dtype=np.uint64)
        for k in range(self.rows):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
        return key

    def similarity(self, x: np.ndarray, y: np.ndarray, nx: np.ndarray, ny: np.ndarray) -> np.ndarray:
        """The most likely Jaccard similarity of each pair of register rows, in steps of
        0.05, given the two set sizes."""
        u = (nx / (nx + ny))[:, None]
        v = 1 - u
        grid = np.linspace(0, 1, 21)[None, :] * np.minimum(u / v, v / u)
        share = lambda z: -np.log1p(-np.maximum(z, 0) * (self.base - 1) / self.base) / np.log(self.base)
        above, below = share(u - v * grid), share(v - u * grid)
        more, less = (x > y).sum(1)[:, None], (x < y).sum(1)[:, None]
        tiny = 1e-12
        likelihood = (
            more * np.log(above + tiny) + less * np.log(below + tiny)
            + (x.shape[1] - more - less) * np.log(np.maximum(1 - above - below, 0) + tiny)
        )
        return grid[np.arange(len(grid)), likelihood.argmax(1)]


def shingle_sets(batch: pa.RecordBatch, column: str) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, ascending."""
    members, at = shingles(find_words(batch.column(column)), SHINGLE_WORDS)
    for begin, end in zip(at[:-1], at[1:], strict=True):
        yield np.unique(members[begin:end])


def sketch_documents(docs: DataFrame, id_col: str, text_col: str, sketch: Sketch) -> DataFrame:
    """``id, n_shingles, same, buckets`` per document; ``same`` is equal for
    equal sets and null for empty ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            sets = list(shingle_sets(batch, "text"))
            keys = iter(sketch.band_keys(sketch.registers([members for members in sets if len(members)])).view(np.int64))
            twice = lambda members: (mix(members + np.uint64(1)).sum(), mix(members ^ np.uint64(0x5DEECE66D)).sum())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), pa.array([len(members) for members in sets], pa.int64()),
                    pa.array([np.array(twice(m), np.uint64).tobytes() if len(m) else None for m in sets], pa.binary()),
                    pa.array([next(keys) if len(members) else None for members in sets], pa.list_(pa.int64())),
                ],
                ["id", "n_shingles", "same", "buckets"],
            )

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id long, n_shingles long, same binary, buckets array<long>"
    )


def member_lists(docs: DataFrame, id_col: str, text_col: str, sketch: Sketch) -> DataFrame:
    """``id, members, registers``: each document's distinct shingle hashes and their sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            sets = list(shingle_sets(batch, "text"))
            registers = pa.array([row.tobytes() for row in sketch.registers(sets)], pa.binary())
            members = pa.array([members.view(np.int64) for members in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), members, registers], ["id", "members", "registers"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id long, members array<long>, registers binary"
    )


def near_duplicates(
    docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
    sketch: Sketch | None = None,
) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more.

    Returns ``id_col, n_shingles, component_id, kept`` for every row: documents linked
    directly or through others share the smallest id among them as component, and the
    document with that id is the one to keep. A document of fewer than five words has its
    whole sequence as its only shingle. Null texts and texts without words have no
    shingles and link with nothing; an empty table gives an empty result. Ids must be
    unique and not null; other columns are ignored.

    Equal sets are one member from the start. Large families are split into blocks, and
    every pair of blocks is a task of its own that returns at most one link per document,
    so neither copies nor lookalikes multiply. No pair of a bucket is left out.
    """
    spark, sketch = docs.sparkSession, sketch or Sketch()
    path = fresh_dir(spark, "near-duplicates")
    sketch_documents(docs, id_col, text_col, sketch).write.parquet(f"{path}/sketches")
    sketches = spark.read.parquet(f"{path}/sketches")
    alike = sketches.where("same is not null").groupBy("same").agg(F.min("id").alias("id"))
    firsts = sketches.join(alike.select("id"), "id", "left_semi")

    members = firsts.select("id", F.explode("buckets").alias("bucket"))
    leasts = members.groupBy("bucket").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1")
    families = connected_components(members.join(leasts, "bucket").select("id", "least").where("id <> least"))
    families.write.parquet(f"{path}/families")
    families = spark.read.parquet(f"{path}/families").select(F.col("node").alias("id"), F.col("component").alias("family"))

    rows = families.join(sketches.select("id", "n_shingles"), "id")
    blocks = rows.groupBy("family").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(families, "id", "left_semi")
    sets = member_lists(texts, "id", "text", sketch).join(rows, "id").join(blocks, "family").withColumn(
        "own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    ).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "family", "id", "members", "registers", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )
    sets.groupBy("family", "low", "high").applyInArrow(
        lambda table: confirmed_links(table, percent, sketch), "id long, root long"
    ).write.parquet(f"{path}/links")
    parts = connected_components(spark.read.parquet(f"{path}/links"))

    components = alike.join(parts, F.col("id") == F.col("node"), "left").select(
        "same", F.coalesce("component", "id").alias("component")
    )
    component = F.coalesce("component", "id")
    return sketches.select("id", "n_shingles", "same").join(components, "same", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept")
    )


def confirmed_links(rows: pa.Table, percent: int, sketch: Sketch) -> pa.Table:
    """Links of each document of one block, or between two blocks, to the smallest id that
    it reaches here through pairs that share ``percent`` of their full sets."""
    rows = rows.combine_chunks().sort_by("id")
    ids = rows["id"].to_numpy()
    members = rows["members"].combine_chunks()
    sizes = np.diff(members.offsets.to_numpy())
    own = rows["own"].to_numpy()
    pairs = np.triu(np.minimum.outer(sizes, sizes) * 100 >= np.maximum.outer(sizes, sizes) * percent, 1)
    if rows["low"][0] != rows["high"][0]:
        pairs &= own[:, None] != own[None, :]
    a, b = np.nonzero(pairs)
    registers = np.frombuffer(b"".join(rows["registers"].to_pylist()), np.uint16).reshape(len(ids), -1)
    # Five standard errors and a step of the estimate below the bound.
    bound = percent / 100
    least = bound - 5 * (bound * (1 - bound) / registers.shape[1]) ** 0.5 - 0.05
    likely = np.zeros(len(a), bool)
    for k in range(0, len(a), 1 << 15):
        x, y = a[k : k + (1 << 15)], b[k : k + (1 << 15)]
        likely[k : k + (1 << 15)] = sketch.similarity(registers[x], registers[y], sizes[x], sizes[y]) >= least
    a, b = a[likely], b[likely]
    common = common_members(members, np.union1d(a, b))[a, b] if len(a) else np.zeros(0)
    linked = common * 100 >= (sizes[a] + sizes[b] - common) * percent
    a, b = a[linked], b[linked]
    root = smallest_reached(len(ids), a, b)
    moved = root != np.arange(len(ids))
    return pa.table({"id": ids[moved], "root": ids[root[moved]]})


def common_members(members: pa.ListArray, some: np.ndarray) -> np.ndarray:
    """How many members each two of the sets ``some`` share, as a matrix over all sets."""
    at = members.offsets.to_numpy()
    which = np.repeat(np.arange(len(members)), np.diff(at))
    keep = np.isin(which, some)
    which = which[keep]
    _, column, counts = np.unique(
        members.values.to_numpy()[at[0] : at[-1]][keep], return_inverse=True, return_counts=True
    )
    order = np.argsort(column, kind="stable")
    order = order[counts[column[order]] > 1]
    column = np.cumsum(np.diff(column[order], prepend=-1) > 0) - 1
    common = np.zeros((len(members), len(members)), np.float32)
    width = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        begin, end = np.searchsorted(column, [first, first + width])
        holds = np.zeros((len(members), width), np.float32)
        holds[which[order[begin:end]], column[begin:end] - first] = 1
        common += holds @ holds.T
    return common.astype(np.int64)
