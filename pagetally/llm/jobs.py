"""Entry points that apply each operator to whole tables of a folder.

Every function takes a session and a folder with Parquet tables (``documents``,
``embeddings``, ``pages``, ``labels``) and returns one row per input row with compact
results: counts, checksums and joined labels in place of texts and spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pagetally.llm import fill_in_middle, licenses, merge_replay, mixing, near_duplicates, packing, quality_model
from pagetally.llm import quality_rules, secrets, token_alignment, token_store, vector_duplicates, web_archive
from pagetally.llm.tokens import tokenizer_path
from pagetally.session import fresh_dir

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
# Documents scoring less are taken to be of low quality.
LEAST_QUALITY = 0.3


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def coded_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to an entropy-coded token store and read them back:
    ``doc_id, start, n_tokens, ids_crc32``."""
    path = fresh_dir(spark, "tokens")
    token_store.write_tokens(table(spark, root, "documents"), path, tokenizer_path(TOKENIZER), end_id=1)
    return token_store.read_tokens(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens: where each piece lies."""
    packed = packing.pack_documents(
        table(spark, root, "documents"), tokenizer_path(TOKENIZER), capacity=2048, end_id=0, id_bytes=2
    )
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"), percent=85)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of vectors with a cosine of 0.9 or more."""
    return vector_duplicates.near_vectors(table(spark, root, "embeddings"), cosine=0.9)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts by known form, a digest of those spans, and all spans."""
    found = secrets.find_secrets(table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures of each document and whether fixed and adaptive rules keep it."""
    rated = quality_rules.rate_quality(table(spark, root, "documents"))
    return rated.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.array_join("broken", ",").alias("broken"),
    )


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in each document. ``score`` is 1 where a phrase names one,
    else the covered share of the best statement."""
    found = licenses.find_licenses(table(spark, root, "documents"))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    firsts: Column = F.col("phrases.first")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(firsts).alias("first_word"), F.array_max(firsts).alias("last_word"),
        listed(F.col("phrases.label")).alias("base_labels"),
        listed(F.concat("phrases.label", "spans.label")).alias("labels"),
        F.when(F.size("phrases") > 0, F.lit(1.0))
        .otherwise(F.coalesce(F.array_max("spans.covered"), F.lit(0.0))).alias("score"),
    )


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A learned quality score per document, and the label it predicts."""
    scored = quality_model.score_quality(table(spark, root, "documents"), table(spark, root, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as web archives and read the captures back."""
    path = fresh_dir(spark, "archive")
    web_archive.write_archive(table(spark, root, "pages"), path)
    captures = web_archive.read_captures(spark, path, payloads=False).withColumn(
        "page_id", F.col("metadata.fields")["id"].cast("long")
    )
    # A response stands for itself, so that the join has no key that many rows share.
    target = F.coalesce("refers_to", "record_id").alias("target")
    originals = captures.select(F.col("record_id").alias("target"), F.col("page_id").alias("original"))
    return captures.select("*", target).join(originals, "target", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), F.col("original")).alias("refers_to"),
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix of sources takes from each document."""
    sized = table(spark, root, "documents").select(
        "doc_id", "source", F.size(quality_rules.words_of(F.col("text"))).cast("long").alias("size")
    )
    return mixing.mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken", "copies")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer cut each document alike."""
    return token_alignment.align_tokens(
        table(spark, root, "documents"), tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_MODEL)
    )


def fill_in_middle_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rearrange all documents by lines, and take each rearranged text back to its source."""
    done = fill_in_middle.fill_in_middle(table(spark, root, "documents"))
    source = fill_in_middle.restored(F.col("output"), F.col("form"))
    return done.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(source, 256).alias("restored_sha256"),
    )


def byte_pair_ids(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents by byte pairs and decode the ids: digests of both."""
    ranks = tokenizer_path(BYTE_RANKS)
    decoded = merge_replay.decode_ids(merge_replay.encode_texts(table(spark, root, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
