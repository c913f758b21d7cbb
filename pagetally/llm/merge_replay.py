"""Byte-level BPE by replaying a vocabulary's merges over many words at once.

Texts are cut into words by a split pattern. The distinct words of a batch that are not
known yet lie end to end as one chain of tokens, bytes at first, with an index from each
merge to the places where it applies. Merges are then taken in rank order. Each joins its
pairs wherever they stand and looks up only the pairs that its new tokens form with their
neighbours. Work follows the merges that happen, not the length of the chain.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from pagetally.llm.token_bytes import SPLIT, joined, rank_file_tokens
from pagetally.llm.words import slices

# Text bytes whose new words are encoded together.
BATCH_BYTES = 4 << 20
# Words, and bytes of their ids, that a worker remembers before it starts afresh.
WORDS_KEPT = 300_000
BYTES_KEPT = 16 << 20

# Ids that are decoded together; a longer text stands alone.
DECODED_IDS = 1 << 20

_encoders: dict[tuple[str, str], "ByteEncoder"] = {}
_decoders: dict[str, pa.Array] = {}


class MergeReplay:
    """Merges of a vocabulary whose tokens are listed by rank, which is their id."""

    def __init__(self, tokens: list[bytes]):
        rank = {token: k for k, token in enumerate(tokens)}
        # The token that each two neighbours make, by both ids in one number.
        made = {
            rank[token[:k]] << 32 | rank[token[k:]]: whole
            for whole, token in enumerate(tokens) for k in range(1, len(token)) if token[:k] in rank and token[k:] in rank
        }
        self.pairs = np.array(sorted(made), np.int64)
        self.made = np.array([made[pair] for pair in self.pairs.tolist()], np.int64)
        self.byte = np.array([rank[bytes([b])] for b in range(256)], np.int64)

    def merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that each two neighbours make, -1 for none."""
        pair = left << 32 | right
        at = self.pairs.searchsorted(pair)
        at[at == len(self.pairs)] = 0
        return np.where(self.pairs[at] == pair, self.made[at], -1)

    def encode(self, words: list[bytes]) -> pa.Array:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        borders = np.cumsum([0, *(len(word) + 1 for word in words)])
        token = self.byte[np.frombuffer(b"\0".join([b"", *words, b""]), np.uint8)]
        token[borders] = -1  # between words; makes no token with anything
        left, right = np.arange(-1, len(token) - 1), np.arange(1, len(token) + 1)
        merge = np.append(self.merges(token[:-1], token[1:]), -1)
        places: dict[int, list[int]] = defaultdict(list)
        some = np.flatnonzero(merge >= 0)
        for rank, at in zip(merge[some].tolist(), some.tolist(), strict=True):
            places[rank].append(at)

        ranks = list(places)
        heapify(ranks)
        while ranks:
            rank = heappop(ranks)
            at = np.array(places.pop(rank))
            at = at[merge[at] == rank]
            if len(at) > 1:
                at = np.unique(at)
                # Where pairs overlap, as in "aaa", every other one merges, the first included.
                overlaps = right[at[:-1]] == at[1:]
                if overlaps.any():
                    nth = np.arange(len(at))
                    at = at[(nth - np.maximum.accumulate(np.where(np.append(False, overlaps), 0, nth))) % 2 == 0]
            gone = right[at]
            after = right[gone]
            token[at], token[gone], merge[gone] = rank, -1, -1
            right[at], left[after] = after, at
            touched = np.concatenate([left[at], at])
            merge[touched] = found = self.merges(token[touched], token[right[touched]])
            some = found >= 0
            for new, place in zip(found[some].tolist(), touched[some].tolist(), strict=True):
                if new <= rank:
                    raise ValueError("the tokens are not ranked in the order of their merges")
                if new not in places:
                    heappush(ranks, new)
                places[new].append(place)

        kept = token >= 0
        ends = pa.py_buffer(4 * np.cumsum(kept)[borders])
        return pa.Array.from_buffers(
            pa.large_binary(), len(words), [None, ends, pa.py_buffer(token[kept].astype("<u4"))]
        )


class ByteEncoder:
    """Encode texts with the ranks in a file, remembering words."""

    def __init__(self, path: str, split: str = SPLIT):
        import regex

        self.replay = MergeReplay(rank_file_tokens(path))
        self.split = regex.compile(split)
        self.forget()

    def forget(self) -> None:
        # Words are numbered as they come, and ids are kept by those numbers.
        self.numbers: dict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.ids = pa.array([], pa.large_binary())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.numbers) > WORDS_KEPT or self.ids.nbytes > BYTES_KEPT:
            self.forget()
        number, split = self.numbers.__getitem__, self.split.findall
        words = [np.fromiter(map(number, split(text or "")), np.int32) for text in texts]
        new = [word.encode() for word in islice(self.numbers, len(self.ids), None)]
        if new:
            self.ids = pa.concat_arrays([self.ids, self.replay.encode(new)])
        data, ends = joined(self.ids, np.concatenate([*words, np.zeros(0, np.int32)]))
        at = ends[np.cumsum([0, *map(len, words)])].tolist()
        return [data[a:b].to_pybytes() for a, b in zip(at[:-1], at[1:], strict=True)]


def encoder(path: str, split: str = SPLIT) -> ByteEncoder:
    """This worker's encoder for a file, loaded once."""
    if (path, split) not in _encoders:
        _encoders[path, split] = ByteEncoder(path, split)
    return _encoders[path, split]


def encode_texts(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text", split: str = SPLIT) -> DataFrame:
    """Encode whole texts with the vocabulary in the file ``ranks``: ``id_col, n_tokens, ids``.

    ``ids`` are little-endian unsigned 32-bit integers. Special tokens' names are plain text.
    Null and empty texts have no tokens; rows with equal or null ids are encoded like any
    others; other columns are ignored; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", BATCH_BYTES)):
            ids = encoder(ranks, split).encode(batch.column("text").to_pylist())
            sizes = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), sizes, pa.array(ids, pa.binary())], ["id", "n_tokens", "ids"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "id long, n_tokens long, ids binary").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, ranks: str, ids_col: str = "ids") -> DataFrame:
    """The same rows with ``decoded``, the bytes that ``ids_col`` stands for. Null ids give
    null bytes; an id outside the vocabulary raises an error."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if ranks not in _decoders:
            _decoders[ranks] = pa.array(rank_file_tokens(ranks), pa.large_binary())
        for whole in batches:
            sizes = pc.fill_null(pc.binary_length(whole.column(ids_col)), 0).to_numpy()
            part = np.cumsum(sizes) // (4 * DECODED_IDS)
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), whole.num_rows]
            for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
                batch = whole.slice(begin, end - begin)
                ids = batch.column(ids_col)
                flat = np.frombuffer(b"".join(x or b"" for x in ids.to_pylist()), "<u4")
                data, ends = joined(_decoders[ranks], flat)
                at = ends[np.cumsum([0, *(sizes[begin:end] // 4)])]
                decoded = [None if null else data[a:b].to_pybytes() for a, b, null in zip(
                    at[:-1].tolist(), at[1:].tolist(), ids.is_null().to_pylist(), strict=True
                )]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, "decoded"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{types}, decoded binary")
