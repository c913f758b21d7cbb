"""Align the tokens of two tokenizers by the bytes they cover.

Each text is encoded by a byte-level vocabulary (A) and a sentencepiece model (B). Places
where tokens of both end cut a text into groups, the smallest stretches that both cover with
whole tokens. An A and a B token are linked where they overlap. How many documents of the
corpus hold each link tells which B token usually stands for an A token.

Everything within a task is Arrow: flattened lists of ids, running sums of token sizes, a
full outer hash join on token ends, and grouped counts per chunk of documents. Spark adds the
chunks' counts up and brings each chunk the totals of its own links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from pagetally.llm.token_bytes import SPLIT, byte_level_tokens, joined, piece_tokens
from pagetally.llm.words import slices, text_buffer
from pagetally.session import fresh_dir

# Text bytes of a chunk of documents; a longer text is a chunk of its own.
CHUNK_BYTES = 4 << 20

_pairs: dict[tuple[str, str], "TokenizerPair"] = {}

_DOCUMENT = "id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_PAIR = pa.struct([("place", pa.int32()), ("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])


class TokenizerPair:
    """Both tokenizers of a pair of files, with the bytes and the spelling of their tokens."""

    def __init__(self, a_path: str, b_path: str):
        import sentencepiece
        import tiktoken

        a = byte_level_tokens(a_path)
        ranks = {token: k for k, token in enumerate(a)}
        self.a = tiktoken.Encoding(a_path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        b = piece_tokens(self.b)
        self.a_bytes, self.b_bytes = pa.array(a, pa.large_binary()), pa.array(b, pa.large_binary())
        # Ids as they are written in a list of groups: within one side of a group, then at its end.
        self.b_spelled = 2 * len(a)
        self.spelled = pa.array(
            [f"{k}{end}" for n, ends in ((len(a), ",|"), (len(b), ",;")) for end in ends for k in range(n)], pa.large_string()
        ).cast(pa.large_binary())

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """A's ids of each text after a space, and B's ids of each text."""
        a = [self.a.encode_to_numpy(" " + text) for text in texts]
        b = [np.array(self.b.encode(text), np.uint32) for text in texts]
        return tuple(
            pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()),
                pa.array(np.concatenate([*ids, np.zeros(0, np.uint32)]).astype(np.int32)),
            )
            for ids in (a, b)
        )


def tokenizer_pair(a_path: str, b_path: str) -> TokenizerPair:
    """This worker's pair of tokenizers, loaded once."""
    if (a_path, b_path) not in _pairs:
        _pairs[a_path, b_path] = TokenizerPair(a_path, b_path)
    return _pairs[a_path, b_path]


def covered_bytes(lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The bytes that each list of ids stands for."""
    data, ends = joined(tokens, lists.flatten().to_numpy())
    offsets = ends[lists.offsets.to_numpy()]
    return pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(offsets), data])


def token_ends(lists: pa.ListArray, tokens: pa.Array, side: str) -> pa.Table:
    """Every token with its document and where it ends in the bytes of all documents."""
    ids = lists.flatten()
    return pa.table(
        {"end": pc.cumulative_sum(pc.binary_length(tokens).take(ids)), side: ids, f"{side}_document": lists.value_parent_indices()}
    )


def align(a: pa.ListArray, b: pa.ListArray, pair: TokenizerPair) -> tuple[pa.Table, pa.Table, list[str]]:
    """Align documents whose tokens cover the same bytes on both sides.

    Returns one row per overlap, ``document, a, b``; one row per document, ``n_groups,
    n_links``; and each document's groups as text, ids of A before ``|`` and of B after it.
    """
    ends = token_ends(a, pair.a_bytes, "a").join(
        token_ends(b, pair.b_bytes, "b"), "end", join_type="full outer", use_threads=False
    ).sort_by("end").combine_chunks()
    has_a, has_b = (ends[side].is_valid().to_numpy() for side in ("a", "b"))
    shared = has_a & has_b
    # Bytes up to an end belong to the next tokens of both sides that end there or later. A
    # document's last end is shared, so none are taken from the document after it.
    document = pc.fill_null_backward(ends["a_document"])
    links = pa.table({"document": document, "a": pc.fill_null_backward(ends["a"]), "b": pc.fill_null_backward(ends["b"])})
    counted = np.bincount(document.to_numpy(), minlength=len(a)), np.bincount(document.to_numpy()[shared], minlength=len(a))
    sizes = pa.table({"n_groups": counted[1], "n_links": counted[0]})

    # A group's A tokens come first: each token moves on by the other side's tokens before it.
    group = np.cumsum(shared) - shared
    a_group, b_group = group[has_a], group[has_b]
    n = int(shared.sum())
    a_upto, b_upto = (np.cumsum(np.bincount(x, minlength=n)) for x in (a_group, b_group))
    order = np.empty(len(a_group) + len(b_group), np.int64)
    a_ids, b_ids = a.flatten().to_numpy(), b.flatten().to_numpy()
    b_before = b_upto - np.bincount(b_group, minlength=n)
    order[np.arange(len(a_group)) + b_before[a_group]] = a_ids + shared[has_a] * len(pair.a_bytes)
    order[np.arange(len(b_group)) + a_upto[b_group]] = pair.b_spelled + b_ids + shared[has_b] * len(pair.b_bytes)
    data, at = joined(pair.spelled, order)
    at = at[a.offsets.to_numpy() + b.offsets.to_numpy()].tolist()
    text = memoryview(data)
    return links, sizes, [text[i : j - 1] for i, j in zip(at[:-1], at[1:], strict=True)]


def _chunk(texts: pa.Array, pair: TokenizerPair, keep: bool) -> tuple[dict, list[dict]]:
    """Columns of one row per document, and the chunk's links with their counts of documents."""
    strings = [text or "" for text in texts.to_pylist()]
    a, b = pair.encode(strings)
    data, at = text_buffer(pa.array([" " + text for text in strings], pa.large_string()))
    whole = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)])
    same = pc.and_(pc.equal(covered_bytes(a, pair.a_bytes), whole), pc.equal(covered_bytes(b, pair.b_bytes), whole))
    rows = np.flatnonzero(same.to_numpy(zero_copy_only=False) & (np.diff(at) > 1))

    n = len(strings)
    columns = {name: np.zeros(n, np.int64) for name in ("n_a", "n_b", "n_groups", "n_links", "n_distinct")}
    digests, groups, links = [""] * n, [""] * n, [b""] * n
    if not len(rows):
        return columns | {"groups_sha256": digests, "groups": groups, "links": links}, []
    a, b = (x.take(pa.array(rows)) for x in (a, b))
    overlaps, sizes, texts_of = align(a, b, pair)
    for name, values in (
        ("n_a", np.diff(a.offsets.to_numpy())), ("n_b", np.diff(b.offsets.to_numpy())),
        ("n_groups", sizes["n_groups"].to_numpy()), ("n_links", sizes["n_links"].to_numpy()),
    ):
        columns[name][rows] = values
    for row, text in zip(rows.tolist(), texts_of, strict=True):
        digests[row] = hashlib.sha256(text).hexdigest()
        if keep:
            groups[row] = str(text, "ascii")

    # Links are numbered within the chunk; documents keep those numbers and how often each occurs.
    both = pc.add(pc.multiply(overlaps["a"].cast(pa.int64()), 1 << 32), overlaps["b"].cast(pa.int64()))
    coded = both.combine_chunks().dictionary_encode()
    held = pa.table({"document": overlaps["document"], "place": coded.indices}).group_by(
        ["document", "place"], use_threads=False
    ).aggregate([([], "count_all")]).sort_by("document")
    partial = held.group_by("place", use_threads=False).aggregate([([], "count_all")]).sort_by("place")
    cuts = np.searchsorted(held["document"].to_numpy(), np.arange(len(rows) + 1))
    columns["n_distinct"][rows] = np.diff(cuts)
    numbers = np.column_stack([held["place"].to_numpy(), held["count_all"].to_numpy()]).astype("<u4")
    for row, i, j in zip(rows.tolist(), cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        # Equal bytes of successive numbers stand together, which compresses well.
        planes = numbers[i:j].T.copy().view(np.uint8).reshape(-1, 4).T
        links[row] = pa.compress(planes.tobytes(), "zstd", asbytes=True)
    keys = coded.dictionary.to_numpy()
    pairs = pa.StructArray.from_arrays(
        [
            partial["place"].combine_chunks().cast(pa.int32()), pa.array(keys >> 32, pa.int32()),
            pa.array(keys & 0xFFFFFFFF, pa.int32()), partial["count_all"].combine_chunks(),
        ],
        fields=list(_PAIR),
    )
    return columns | {"groups_sha256": digests, "groups": groups, "links": links}, pairs


def _unpacked(links: bytes, n: int) -> np.ndarray:
    """Rows of link numbers and occurrences, given how many links there are."""
    planes = np.frombuffer(pa.decompress(links, 8 * n, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").reshape(2, -1)


def align_tokens(
    docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text", groups: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Align two tokenizers over whole texts: ``id_col, n_a, n_b, n_groups, n_links, n_best,
    count_sum, groups_sha256``, and the groups themselves as text if ``groups`` is true.

    ``a_path`` is a byte-level tokenizer's JSON file, used on the text after a space, and
    ``b_path`` a sentencepiece model that puts that space itself. Special tokens' names are
    plain text. A link counts as often as there are documents with it: ``count_sum`` adds
    this over a document's links, and ``n_best`` counts the links that no other link of the
    same A token beats.

    Null and empty texts, and those that a tokenizer changes, so that its tokens don't join
    up to the text, have zeros and an empty digest. Rows with equal or null ids are documents
    of their own; other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "alignment")
    names = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", *(["groups"] if groups else [])]
    kept = _DOCUMENT + (", groups string" if groups else "")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in (part for whole in batches for part in slices(whole, "text", chunk_bytes)):
            columns, pairs = _chunk(batch.column("text"), tokenizer_pair(a_path, b_path), groups)
            n = batch.num_rows
            # The chunk's first row carries its links.
            first = pa.ListArray.from_arrays(
                pa.array([0, *[len(pairs)] * n], pa.int32()), pairs if len(pairs) else pa.array([], _PAIR)
            )
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(n, number)), batch.column("id"), *(pa.array(columns[name]) for name in names),
                    pa.array(columns["n_distinct"]), pa.array(columns["links"], pa.binary()), first,
                ],
                ["chunk", "id", *names, "n_distinct", "links", "pairs"],
            )
            number += 1

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts.mapInArrow(
        encode, f"chunk long, {kept}, n_distinct long, links binary, pairs array<struct<place: int, a: int, b: int, n: long>>"
    ).write.parquet(path)
    rows = spark.read.parquet(path)

    pairs = rows.where(F.size("pairs") > 0).select("chunk", F.explode("pairs").alias("p")).select("chunk", "p.*")
    totals = pairs.groupBy("a", "b").agg(F.sum("n").alias("total"))
    most = totals.groupBy("a").agg(F.max("total").alias("most"))
    rated = totals.join(most, "a").select("a", "b", "total", (F.col("total") == F.col("most")).alias("best"))
    found = pairs.join(rated, ["a", "b"]).select("chunk", "place", "total", "best")

    def rate(documents: pa.Table, counts: pa.Table) -> pa.Table:
        total, best = np.zeros((2, counts.num_rows), np.int64)
        total[counts["place"].to_numpy()] = counts["total"].to_numpy()
        best[counts["place"].to_numpy()] = counts["best"].to_numpy()
        sums = np.zeros((documents.num_rows, 2), np.int64)
        for k, (links, n) in enumerate(zip(documents["links"].to_pylist(), documents["n_distinct"].to_pylist(), strict=True)):
            if n:
                place, times = _unpacked(links, n)
                sums[k] = best[place] @ times, total[place] @ times
        out = documents.drop_columns(["chunk", "links", "n_distinct"])
        return out.append_column("n_best", pa.array(sums[:, 0])).append_column("count_sum", pa.array(sums[:, 1]))

    documents = spark.read.parquet(path).drop("pairs")
    rated_rows = documents.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(
        rate, f"{kept}, n_best long, count_sum long"
    )
    return rated_rows.select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256",
        *(["groups"] if groups else []),
    )
