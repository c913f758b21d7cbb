"""A compressed store of token ids: documents in id order, entropy coded in blocks.

The files are Parquet, so Spark commits them as a whole and reads them from any store.
A row is a segment of successive documents, where it starts within its part (a written
partition), and the frequency table that its blocks share, and for each block its word stream, its checkpoint (lane states) and a checksum
of its ids. Segments and blocks are independent of each other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pagetally.llm.entropy_coding import Decoder, Table, encode_block, frequency_table
from pagetally.llm.tokens import encode_batches, id_and_text
from pagetally.session import fresh_dir

# Ids in a segment before it closes with the document at hand, and ids in a block.
SEGMENT_IDS = 2 << 20
BLOCK_IDS = 256 << 10

_BLOCK = pa.struct([("n", pa.int64()), ("stream", pa.binary()), ("states", pa.binary()), ("crc32", pa.int64())])
_SEGMENT = pa.schema(
    [
        ("part", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()),
        ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
        ("symbols", pa.binary()), ("frequencies", pa.binary()), ("bits", pa.int32()),
        ("blocks", pa.list_(_BLOCK)),
    ]
)
_SEGMENT_DDL = (
    "part int, start long, n_tokens long, ids array<long>, lengths array<long>, symbols binary, "
    "frequencies binary, bits int, blocks array<struct<n: long, stream: binary, states: binary, crc32: long>>"
)


def _segment(part: int, start: int, keys: list[int], texts: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(texts), np.uint32)
    table = frequency_table(ids)
    blocks = []
    for at in range(0, len(ids), BLOCK_IDS):
        block = ids[at : at + BLOCK_IDS]
        stream, states = encode_block(block, table)
        blocks.append({"n": len(block), "stream": stream, "states": states, "crc32": zlib.crc32(block.tobytes())})
    row = {
        "part": part, "start": start, "n_tokens": len(ids), "ids": keys,
        "lengths": [len(t) // 4 for t in texts], "symbols": table.symbols.tobytes(),
        "frequencies": table.frequencies.tobytes(), "bits": table.bits, "blocks": blocks,
    }
    return pa.RecordBatch.from_pylist([row], _SEGMENT)


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
    text_col: str = "text", by_word: bool = True,
) -> None:
    """Encode all documents, ``end_id`` after each, and write them to the new folder ``path``
    in ascending order of ``id_col`` (unique, not null). A null or empty text is its end id
    alone; other columns are ignored; an empty table writes an empty store."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids in encode_batches(batches, tokenizer, end_id, by_word):
            # The same byte of all ids stands together, lowest first, so that high bytes without a use are left out.
            planes = [np.frombuffer(x, np.uint8).reshape(-1, 4).T.tobytes().rstrip(b"\0") for x in ids]
            sizes = [len(x) // 4 for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(planes, pa.binary())], ["id", "n", "planes"]
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, size = TaskContext.get().partitionId(), 0, 0
        keys: list[int] = []
        texts: list[bytes] = []
        for batch in batches:
            for key, n, planes in zip(*(batch.column(c) for c in ("id", "n", "planes")), strict=True):
                whole = planes.as_py().ljust(4 * n.as_py(), b"\0")
                keys.append(key.as_py())
                texts.append(np.frombuffer(whole, np.uint8).reshape(4, -1).T.tobytes())
                size += n.as_py()
                if size >= SEGMENT_IDS:
                    yield _segment(part, start, keys, texts)
                    keys, texts, start, size = [], [], start + size, 0
        if keys:
            yield _segment(part, start, keys, texts)

    # Texts are encoded where they are read; only their ids, which are smaller, are ordered.
    spark = docs.sparkSession
    encoded = fresh_dir(spark, "token-ids")
    id_and_text(docs, id_col, text_col).mapInArrow(encode, "id long, n long, planes binary").write.option("compression", "zstd").parquet(encoded)
    ordered = spark.read.parquet(encoded).repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(run, _SEGMENT_DDL).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: ``id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers. A block whose checksum fails raises an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield from _documents(batch.slice(k, 1).to_pylist()[0])

    segments = spark.read.parquet(path)
    # One row per written partition, so this side stays small at any size.
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")).select(
        "part", F.coalesce(before, F.lit(0)).alias("before")
    )
    placed = segments.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("before"))
    return placed.mapInArrow(
        run, "id long, start long, n_tokens long, ids binary"
    )


def _documents(row: dict, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    table = Table(np.frombuffer(row["symbols"], np.uint32), np.frombuffer(row["frequencies"], np.uint32), row["bits"])
    decoder, found = Decoder(table), []
    for block in row["blocks"]:
        ids = decoder.block(block["stream"], block["states"], block["n"]).tobytes()
        if zlib.crc32(ids) != block["crc32"]:
            raise ValueError(f"checksum of a block of part {row['part']} fails")
        found.append(ids)
    ids = memoryview(b"".join(found))
    lengths = np.array(row["lengths"], np.int64)
    ends = np.cumsum(lengths)
    begin = 0
    while begin < len(ends):
        before = ends[begin - 1] if begin else 0
        end = max(int(np.searchsorted(ends, before + most, "right")), begin + 1)
        at = ends[begin:end] - lengths[begin:end]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(row["ids"][begin:end], pa.int64()), pa.array(row["start"] + at),
                pa.array(lengths[begin:end]),
                pa.array([ids[4 * a : 4 * b] for a, b in zip(at, ends[begin:end], strict=True)], pa.binary()),
            ],
            ["id", "start", "n_tokens", "ids"],
        )
        begin = end
