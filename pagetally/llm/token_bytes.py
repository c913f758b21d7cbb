"""The bytes that tokens stand for, as Arrow arrays indexed by token id."""

from __future__ import annotations

import base64
import json

import numpy as np
import pyarrow as pa

# How byte-level vocabularies cut texts before merging: contractions, and runs of letters,
# digits or other signs, each with the space before it, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes that byte-level vocabulary files spell as the character of the same number; the
# others are spelled by the characters from 256 on.
_SPELLED_ALIKE = [*range(33, 127), *range(161, 173), *range(174, 256)]


def rank_file_tokens(path: str) -> list[bytes]:
    """Tokens of a file of lines ``base64 rank``, by rank; ranks count up from 0."""
    with open(path, "rb") as lines:
        found = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [found[k] for k in range(len(found))]


def byte_level_tokens(path: str) -> list[bytes]:
    """Tokens of a byte-level vocabulary in a tokenizer's JSON file, by id, without special
    ones. Merges must be listed in the order of the ids that they make."""
    with open(path, encoding="utf-8") as file:
        whole = json.load(file)
    others = sorted(set(range(256)).difference(_SPELLED_ALIKE))
    byte_of = {chr(b): b for b in _SPELLED_ALIKE} | {chr(256 + k): b for k, b in enumerate(others)}
    special = {token["id"] for token in whole["added_tokens"]}
    by_id = {k: token for token, k in whole["model"]["vocab"].items() if k not in special}
    merged = [m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in whole["model"]["merges"]]
    if merged != [by_id.get(256 + k) for k in range(len(merged))]:
        raise ValueError(f"{path} does not list its merges in the order of their ids")
    return [bytes(byte_of[c] for c in by_id[k]) for k in range(len(by_id))]


def piece_tokens(processor) -> list[bytes]:
    """Tokens of a loaded sentencepiece model, by id: ``<0xHH>`` is a byte and U+2581 a space.
    Control tokens stand for nothing."""
    out = []
    for k in range(processor.get_piece_size()):
        piece = processor.id_to_piece(k)
        if processor.is_control(k):
            out.append(b"")
        else:
            out.append(bytes([int(piece[3:5], 16)]) if processor.is_byte(k) else piece.replace("▁", " ").encode())
    return out


def joined(tokens: pa.Array, ids: np.ndarray) -> tuple[pa.Buffer, np.ndarray]:
    """The bytes of all ``ids`` one after another, and where each id's end, from 0 on.
    ``tokens`` holds large binary values."""
    taken = tokens.take(pa.array(ids))
    ends = np.frombuffer(taken.buffers()[1], np.int64)[taken.offset : taken.offset + len(taken) + 1]
    return taken.buffers()[2] or pa.py_buffer(b""), ends
