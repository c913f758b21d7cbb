"""Static range asymmetric numeral systems (rANS) for token ids, in numpy.

A frequency table is fixed before coding. A block spreads its ids over many lanes,
each with a coder state of its own; all lanes take a step at once and their words are
interleaved in one stream. A block starts from the lane states and the stream position
kept for it, its checkpoint, so any block decodes without the others.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

LANES = 2048
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


class Table(NamedTuple):
    """The ids that occur, ascending, and their frequencies, which sum to ``2 ** bits``."""

    symbols: np.ndarray
    frequencies: np.ndarray
    bits: int


def frequency_table(ids: np.ndarray) -> Table:
    """Scale the counts of ``ids`` (not empty) so that every id that occurs keeps a place."""
    symbols, counts = np.unique(ids, return_counts=True)
    bits = max(18, int(len(symbols)).bit_length() + 2)
    spare = (1 << bits) - len(symbols)
    scaled = np.maximum(counts * spare // counts.sum(), 1)
    scaled[counts.argmax()] += (1 << bits) - scaled.sum()
    return Table(symbols.astype(np.uint32), scaled.astype(np.uint32), bits)


def encode_block(ids: np.ndarray, table: Table) -> tuple[bytes, bytes]:
    """The word stream of one block and the lane states its decoder starts from."""
    index = pd.Index(table.symbols).get_indexer(ids)
    frequency = table.frequencies.astype(np.uint64)
    start = np.concatenate([[0], np.cumsum(frequency)[:-1]]).astype(np.uint64)
    bits = np.uint64(table.bits)
    limit = np.uint64(63 - table.bits)
    state = np.full(LANES, _LOW, np.uint64)
    words = []
    for at in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
        part = index[at : at + LANES]
        f, x = frequency[part], state[: len(part)]
        full = x >= f << limit
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> _WORD, x)
        quotient = x // f
        state[: len(part)] = (quotient << bits) + (x - quotient * f) + start[part]
    return np.concatenate(words[::-1]).tobytes(), state.tobytes()


class Decoder:
    """Decodes the blocks of one table."""

    def __init__(self, table: Table):
        self.bits = np.uint64(table.bits)
        self.mask = np.uint64((1 << table.bits) - 1)
        self.symbols = table.symbols
        self.frequency = table.frequencies.astype(np.uint64)
        self.start = np.concatenate([[0], np.cumsum(self.frequency)[:-1]]).astype(np.uint64)
        self.slots = np.repeat(np.arange(len(table.symbols), dtype=np.uint32), table.frequencies)

    def block(self, stream: bytes, states: bytes, n: int) -> np.ndarray:
        words = np.frombuffer(stream, np.uint32)
        state = np.frombuffer(states, np.uint64).copy()
        out = np.empty(n, np.uint32)
        read = 0
        for at in range(0, n, LANES):
            x = state[: min(LANES, n - at)]
            slot = x & self.mask
            symbol = self.slots[slot]
            x = self.frequency[symbol] * (x >> self.bits) + slot - self.start[symbol]
            low = np.flatnonzero(x < _LOW)
            x[low] = (x[low] << _WORD) | words[read : read + len(low)]
            read += len(low)
            state[: len(x)] = x
            out[at : at + LANES] = symbol
        return self.symbols[out]
