"""A learned quality score from statistics of whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pagetally.llm.boosted_trees import Trees, train
from pagetally.llm.words import Words, find_words, shingles, slices, word_hashes
from pagetally.session import fresh_dir

# Labelled documents a model is fitted on at most; they are picked by a hash of the id.
TRAINING_ROWS = 20_000

_CLASSES = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "line": [10], "beyond_ascii": range(128, 256),
    "stop": b".?", "bang": b"!", "comma": b",;:", "quote": b"\"'()[]{}", "symbol": b"#*$%&@^~+=_\\", "markup": b"|<>/",
}
FEATURES = (
    "log_words", "word_length", "word_length_spread", "short_words", "long_words", *_CLASSES,
    "words_per_line", "distinct_words", "commonest_word", "distinct_windows", "distinct_lines",
)


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; a text without words has zeros."""
    words = find_words(texts)
    n = np.diff(words.first)
    size = np.maximum(np.diff(words.text_starts), 1)
    lengths = words.ends - words.starts
    per_word = lambda values: _sums(values, words.first) / np.maximum(n, 1)
    mean = per_word(lengths.astype(np.float64))
    spread = np.sqrt(np.maximum(per_word(lengths.astype(np.float64) ** 2) - mean**2, 0))
    columns = [np.log1p(n), mean, spread, per_word(lengths <= 3), per_word(lengths >= 14)]
    counts = {}
    for name, members in _CLASSES.items():
        member = np.zeros(256, bool)
        member[list(members)] = True
        counts[name] = _sums(member[words.data], words.text_starts)
        columns.append(counts[name] / size)
    columns.append(np.log1p(n / (counts["line"] + 1)))
    return np.column_stack([*columns, _repetition(words)]) * (n > 0)[:, None]


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def _repetition(words: Words) -> np.ndarray:
    """Shares of distinct words, of the commonest word, of distinct five-word windows and
    of distinct first words of lines."""
    hashes = word_hashes(words)
    windows, at = shingles(words, 5)
    lines = np.zeros(len(words.data) + 1, np.int64)
    np.cumsum(words.data == 10, out=lines[1:])
    line = lines[words.starts]
    out = np.zeros((len(at) - 1, 4))
    for k in range(len(out)):
        own = hashes[words.first[k] : words.first[k + 1]]
        if len(own):
            counts = np.unique(own, return_counts=True)[1]
            within = windows[at[k] : at[k + 1]]
            begins = own[np.diff(line[words.first[k] : words.first[k + 1]], prepend=-1) > 0]
            out[k] = (
                len(counts) / len(own), counts.max() / len(own), len(np.unique(within)) / len(within),
                len(np.unique(begins)) / len(begins),
            )
    return out


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    training_rows: int = TRAINING_ROWS, row_col: str | None = None,
) -> DataFrame:
    """Learn 0/1 labels and score every document: ``id_col, held_out, score``.

    A ``row_col`` of whole numbers is returned after the id, to tell rows apart whose ids
    repeat or are null.

    Documents whose id, written as text, has a CRC-32 divisible by 5 are held out: their
    labels are never learned. The model is fitted on at most ``training_rows`` of the other
    labelled documents; all documents are scored. Inputs are statistics of the text alone.
    ``score`` is the chance of label 1, for null and empty texts too. Null labels are
    ignored; without any label every score is one half; repeated texts score alike; an
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "quality-model")
    row, row_type = ([F.col(row_col).alias("row")], "row long, ") if row_col else ([], "")
    docs.select(F.col(id_col).cast("long").alias("id"), *row, F.col(text_col).alias("text")).mapInArrow(
        _statistics, f"id long, {row_type}x array<double>"
    ).write.parquet(path)
    held_out = F.crc32(F.col("id").cast("string")) % 5 == 0
    rows = spark.read.parquet(path).withColumn("held_out", held_out)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    labelled = rows.where("not held_out").join(known, "id")
    # A cut of the hashes leaves few more rows than are wanted, so no task sends all it has.
    share = min(1.0, (training_rows + 10 * training_rows**0.5) / max(labelled.count(), 1))
    order = F.pmod(F.xxhash64("id"), F.lit(1 << 40))
    sample = labelled.where(order < int(share * (1 << 40))).orderBy(order, "id").limit(training_rows)
    sample = sample.select("x", "label").toPandas()
    x = np.array(sample["x"].tolist(), np.float64).reshape(-1, len(FEATURES))
    model = train(x, sample["label"].to_numpy(np.float64))
    return rows.mapInArrow(
        lambda batches: _scores(batches, model), f"id long, {row_type}held_out boolean, score double"
    ).withColumnsRenamed({"id": id_col, "row": row_col} if row_col else {"id": id_col})


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, "text")):
        x = document_statistics(batch.column("text"))
        keys = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in keys), pa.array(list(x), pa.list_(pa.float64()))], [*keys, "x"]
        )


def _scores(batches: Iterator[pa.RecordBatch], model: Trees) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, len(FEATURES))
        keys = [c for c in batch.schema.names if c != "x"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in keys), pa.array(model.probability(x))], [*keys, "score"]
        )
