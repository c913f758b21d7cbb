"""Words and word hashes of whole Arrow text batches, computed with numpy.

A word is a maximal run of bytes other than space and the controls 9-13. Texts
are handled as UTF-8 bytes, so no Python object is made per word. A null text
has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Text bytes worked on at once: the numpy buffers take about 40 times as much.
SLICE_BYTES = 512 << 10

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(0, 2**64, 256, np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z hash as a-z
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Words of a batch: byte positions in ``data`` and, for document ``i``, the
    words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    text_starts: np.ndarray


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins (one more entry: the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges of about ``most`` text bytes; a longer text stands alone."""
    if not batch.num_rows:
        return
    _, at = text_buffer(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = int(np.searchsorted(at, at[begin] + most, "right")) - 1
        end = min(max(end, begin + 1), batch.num_rows)
        yield batch.slice(begin, end - begin)
        begin = end


def find_words(texts: pa.Array) -> Words:
    data, at = text_buffer(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(at), np.int64), at)
    space = _SPACE[data]
    edge = np.empty(len(data) + 1, bool)
    edge[1:] = space
    edge[at] = True
    starts = np.flatnonzero(~space & edge[:-1])
    edge[:-1] = space
    edge[-1] = True
    edge[at] |= True
    ends = np.flatnonzero(~space & edge[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, at), at)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash per word, the same for upper and lower case A-Z."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    up, down = _powers_to(len(words.data) + 1)
    total = np.zeros(len(words.data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[words.data] * up[: len(words.data)], out=total[1:])
    return mix((total[words.ends] - total[words.starts]) * down[words.starts])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a document, and where each
    document's begin. A document of fewer words has its whole sequence as one;
    one without words has none. Repeats are kept."""
    hashes, first = word_hashes(words), words.first
    counts = np.diff(first)
    per_doc = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(per_doc)])
    begin = np.arange(at[-1]) - np.repeat(at[:-1] - first[:-1], per_doc)
    length = np.repeat(np.minimum(counts, size), per_doc)
    out = length.astype(np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        step = out * np.uint64(0xD6E8FEB86659FD93) + padded[begin + k]
        out = np.where(k < length, step, out)
    return mix(out), at
