"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before kept and returns documents with the
same columns; the last one returns token pieces with their places in training sequences.
Ids may repeat or be null: stages tell rows apart by keys of their own.
Stages are written as Parquet and read again, so a stage that was finished is not run anew
when a later one loses executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pagetally.llm import mixing, near_duplicates, packing, quality_model, quality_rules, secrets
from pagetally.llm.jobs import LEAST_QUALITY, TOKENIZER, table
from pagetally.llm.row_keys import ROW, with_file_row_keys
from pagetally.llm.tokens import tokenizer_path
from pagetally.session import fresh_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the model trained on ``labels`` rejects."""
    rows = with_file_row_keys(docs)
    scores = quality_model.score_quality(rows, table(spark, root, "labels"), row_col=ROW)
    return rows.join(scores.where(F.col("score") < LEAST_QUALITY), ROW, "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles, the one
    with the smallest id."""
    rows = with_file_row_keys(docs)
    groups = near_duplicates.near_duplicates(rows, percent=80, id_col=ROW).select(ROW, "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW].alias(ROW)
    kept = groups.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(first).select(ROW)
    return rows.join(groups.join(kept, ROW, "left_anti"), ROW, "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets by a mark; ``n_chars`` follows the new text."""
    return secrets.redact_secrets(with_file_row_keys(docs), row_col=ROW).withColumn(
        "n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or drop documents so that sources have their target share of words."""
    words = F.size(quality_rules.words_of(F.col("text"))).cast("long")
    rows = with_file_row_keys(docs)
    sized = rows.select(ROW, "source", words.alias("size"), F.xxhash64(*docs.columns).alias("content"))
    mixed = mixing.mix_sources(sized, id_col=ROW, rank_col="content")
    taken = rows.join(mixed.where("copies > 0").select(ROW, "copies"), ROW)
    return taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 2048 tokens."""
    packed = packing.pack_documents(docs, tokenizer_path(TOKENIZER), capacity=2048, end_id=0, id_bytes=2)
    return packed.select("sequence_id", "offset", "doc_id", "piece", "start", "length", "ids")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret scan", hide_secrets),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over the ``documents`` table of a folder."""
    docs = table(spark, root, "documents")
    path = fresh_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{path}/{k}")
        docs = spark.read.parquet(f"{path}/{k}")
    return docs
