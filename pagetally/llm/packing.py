"""Best-fit packing of token sequences into fixed-length training sequences.

How full every sequence gets depends only on how many pieces have each length, and
there are at most ``capacity`` lengths. So the plan is made from that histogram, and
pieces take their places in it by their rank among pieces of equal length. Token ids
are not shuffled to find places.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from pagetally.llm.tokens import encode_batches, id_and_text
from pagetally.session import fresh_dir

PLACE = "length int, first_rank long, last_rank long, first_sequence long, per_sequence int, place int"
# Groups that pieces of one length are ranked in; each is one task's work at most.
RANK_GROUPS = 1024


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, as rows of ``PLACE``.

    Pieces above a third of the capacity come first, longest first: each takes the
    longest other one that fits beside it, so a sequence holds two at most. Shorter
    pieces, longest first, go where they leave the least room, and open new sequences
    when no gap is left for them. Equal sequences are handled together, so the work
    follows the number of lengths and not the number of pieces.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    ranks: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room -> (first sequence, how many)
    rooms: list[int] = []
    places = []
    used = 0

    def put(length: int, first: int, sequences: int, each: int, at: int) -> None:
        places.append((length, ranks[length], ranks[length] + sequences * each, first, each, at))
        ranks[length] += sequences * each
        left[length] -= sequences * each

    def leave(room: int, first: int, sequences: int) -> None:
        if room and sequences:
            if not gaps[room]:
                insort(rooms, room)
            gaps[room].append((first, sequences))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        partner = next((x for x in reversed(large) if x + length <= capacity and left[x] > (x == length)), None)
        if partner is None:
            n = left[length]
            put(length, used, n, 1, 0)
        elif partner == length:
            n = left[length] // 2
            put(length, used, n, 2, 0)
        else:
            n = min(left[length], left[partner])
            put(length, used, n, 1, 0)
            put(partner, used, n, 1, length)
        leave(capacity - length - (partner or 0), used, n)
        used += n
        large = [x for x in large if left[x]]

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            k = bisect_left(rooms, length)
            if k == len(rooms):
                each = capacity // length
                n = -(-left[length] // each)
                leave(capacity, used, n)
                used += n
                continue
            room = rooms[k]
            first, sequences = gaps[room].pop()
            if not gaps[room]:
                rooms.pop(k)
            each = min(room // length, left[length])
            n = min(sequences, left[length] // each)
            put(length, first, n, each, capacity - room)
            leave(room - each * length, first, n)
            leave(room, first + n, sequences - n)
    return places


def cut_documents(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str = "doc_id",
    text_col: str = "text", by_word: bool = True, id_bytes: int = 4,
) -> DataFrame:
    """Token pieces ``row, id_col, piece, start, length, ids, ids_crc32``.

    ``ids`` are little-endian unsigned integers of ``id_bytes`` bytes (2 or 4) and
    ``ids_crc32`` is the checksum of their 32-bit form. ``row`` tells rows with equal ids
    apart. Only documents longer than ``capacity`` are cut.
    """
    schema = pa.schema(
        [
            ("row", pa.int64()), ("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
            ("length", pa.int64()), ("ids", pa.binary()), ("ids_crc32", pa.int64()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in encode_batches(batches, tokenizer, end_id, by_word):
            columns: list[list] = [[] for _ in schema]
            for row, key, text in zip(
                batch.column("row").to_pylist(), batch.column("id").to_pylist(), texts, strict=True
            ):
                ids = np.frombuffer(text, np.uint32)
                for k, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    stored = part.astype(np.uint16) if id_bytes == 2 else part
                    values = row, key, k, start, len(part), stored.tobytes(), zlib.crc32(part)
                    for column, value in zip(columns, values, strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema
            )

    texts = id_and_text(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    return texts.mapInArrow(
        run, "row long, id long, piece int, start long, length long, ids binary, ids_crc32 long"
    ).withColumnRenamed("id", id_col)


def assign_sequences(pieces: DataFrame, capacity: int, key: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    ``key`` names columns that tell pieces apart. The offsets of a sequence's pieces
    leave no gap. Rows with equal keys would share a rank, so keys must be unique.
    """
    spark = pieces.sparkSession
    group: Column = F.pmod(F.xxhash64(*key), F.lit(RANK_GROUPS))
    grouped = pieces.withColumn("_group", group)
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("n").over(before), F.lit(0))).checkpoint()
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = plan_packing(counts, capacity)
    by_length: dict[int, np.ndarray] = {
        length: np.array(rows, np.int64)
        for length, rows in _grouped(places).items()
    }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("_rank").to_numpy()
            sequence, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
            for x in np.unique(length):
                rows, at = by_length[int(x)], np.flatnonzero(length == x)
                row = rows[np.searchsorted(rows[:, 1], rank[at], "right") - 1]
                nth = rank[at] - row[:, 1]
                sequence[at] = row[:, 3] + nth // row[:, 4]
                offset[at] = row[:, 5] + nth % row[:, 4] * x
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in key), pa.array(sequence), pa.array(offset)],
                [*key, "sequence_id", "offset"],
            )

    order = Window.partitionBy("length", "_group").orderBy(*key)
    ranked = grouped.select(*key, "length", "_group", F.row_number().over(order).alias("_nth")).join(
        sizes, ["length", "_group"]
    ).select(*key, "length", (F.col("_before") + F.col("_nth") - 1).alias("_rank"))
    types = ", ".join(f"`{c}` {pieces.schema[c].dataType.simpleString()}" for c in key)
    return ranked.mapInArrow(run, f"{types}, sequence_id long, offset long")


def _grouped(places: list[tuple]) -> dict[int, list[tuple]]:
    out: dict[int, list[tuple]] = defaultdict(list)
    for row in places:
        out[row[0]].append(row)
    return out


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id",
    text_col: str = "text", by_word: bool = True, id_bytes: int = 4,
) -> DataFrame:
    """Tokenize documents and place their pieces in sequences of ``capacity`` tokens.

    Returns the columns of ``cut_documents`` with ``sequence_id, offset``; the token ids are
    only moved if they are selected. A null or empty text is its end token alone, so every
    document has a piece. Rows with equal ids or texts are packed like any others; other
    columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "packing")
    cut_documents(docs, tokenizer, capacity, end_id, id_col, text_col, by_word, id_bytes).write.option(
        "compression", "zstd"
    ).parquet(path)
    pieces = spark.read.parquet(path)
    key = ["row", "piece"]
    return pieces.join(assign_sequences(pieces.select(*key, "length"), capacity, key), key)


def packed_sequences(packed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per sequence: ``sequence_id, length, ids, pieces``, the ids concatenated by
    offset and the pieces as ``(offset, id, piece, length)``. A sequence is bounded by its
    capacity, so each row is small."""
    piece = F.struct("offset", F.col(id_col).alias("id"), "piece", "length", "ids")
    rows = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(piece)).alias("_all"))
    return rows.select(
        "sequence_id",
        F.aggregate("_all", F.lit(0).cast("long"), lambda n, x: n + x["length"]).alias("length"),
        F.aggregate("_all", F.lit(b"").cast("binary"), lambda ids, x: F.concat(ids, x["ids"])).alias("ids"),
        F.transform("_all", lambda x: x.dropFields("ids")).alias("pieces"),
    )
