"""Token ids of whole texts, encoded in Arrow batches."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain
from operator import attrgetter
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pagetally.llm.words import slices

# Words whose ids a worker remembers before it starts afresh, and the longest of them.
WORDS_KEPT = 300_000
LONGEST_KEPT = 64

_MARK = "\x01"
_CLOSING = re.compile(r"[.,](?<=[^\W_].)(?= |$)")
# The character that byte-level vocabularies write for each byte.
_SPELLING = np.array([b if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else 0 for b in range(256)], np.uint32)
_SPELLING[_SPELLING == 0] = np.arange(256, 256 + (_SPELLING == 0).sum())
_BLANK = chr(_SPELLING[32])
_id_of = attrgetter("id")
_encoders: dict[tuple, "WordEncoder"] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file of a tokenizer, by default in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _words(text: str) -> list[str]:
    """The words of a text between blanks, lowered and with closing marks apart where a tokenizer
    that composes letters first gives the same. A capital sigma's lower case depends on its
    place, for ``str.lower`` alone."""
    text = text.replace("\n", " ")
    low = text.lower()
    if text.isascii() or "Σ" not in text and is_normalized("NFC", text) and is_normalized("NFC", low):
        text = _CLOSING.sub(r" \g<0>", low)
    return text.split(" ")


def _settled(letters: str) -> bool:
    """Whether letters stay as they are when a tokenizer composes and lowers them."""
    return letters == letters.lower() and (letters.isascii() or is_normalized("NFC", letters))


class WordEncoder:
    """Encode texts by their blank-separated words, each distinct word once.

    Right for tokenizers that drop white space and letter case and never join text across
    blanks or between letters and a full stop or comma, as those with word-end marks do.
    So texts are lowered as a whole and closing marks stand apart from their words, which
    leaves far fewer distinct ones. Words met for the first time are encoded together.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.mark = self.ids(_MARK)
        apart = np.concatenate([self.ids(x) for x in ("ab", ".", " cdé\n", ",")]).tobytes()
        if len(self.mark) != 1 or not self.ids("Ab. cDÉ,").tobytes() == apart == self.encode(["Ab. cDÉ,"])[0]:
            raise ValueError(f"{path} does not treat words apart; use whole texts")

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def lettered(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word of lower-case letters. White space, case and word borders are
        settled for these, so the vocabulary's model takes them without the steps before it."""
        data = np.frombuffer(" ".join(words).encode(), np.uint8)
        spelled = _SPELLING[data].tobytes().decode("utf-32-le").split(_BLANK) if words else []
        for word in map(self.model.tokenize, spelled):
            yield array("I", map(_id_of, word)).tobytes()

    def separate(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word, encoded together, with a control character between them."""
        found = {}
        for k in range(0, len(words), 1000):
            part = words[k : k + 1000]
            ids = self.ids(f" {_MARK} ".join([*part, ""]))
            ends = 4 * np.flatnonzero(ids == self.mark[0])
            data = ids.tobytes()
            found.update((w, data[a:b]) for w, a, b in zip(part, [0, *(ends + 4).tolist()], ends.tolist(), strict=False))
        return found

    def learn(self, words: set[str]) -> None:
        """Encode words and remember their ids."""
        plain = [w for w in words if w.isalpha() and _settled(w)]
        self.known.update(zip(plain, self.lettered(plain), strict=True))
        others = words.difference(plain)
        self.known.update(self.separate([word for word in others if _MARK not in word]))
        self.known.update((word, self.ids(word).tobytes()) for word in others if _MARK in word)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        known = self.known
        words = [_words(text or "") for text in texts]
        new = set(chain.from_iterable(words)).difference(known)
        self.learn(new)
        out = [b"".join(map(known.__getitem__, line)) for line in words]
        for word in new:
            if len(word) > LONGEST_KEPT:
                del known[word]
        return out


class TextEncoder:
    """Encode each text in one piece, for any tokenizer."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)
        return [np.array(x.ids, np.uint32).tobytes() for x in found]


def encoder(path: str, by_word: bool) -> WordEncoder | TextEncoder:
    """This worker's encoder for a file, loaded once."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if (path, by_word) not in _encoders:
        _encoders[path, by_word] = (WordEncoder if by_word else TextEncoder)(path)
    return _encoders[path, by_word]


def encode_batches(
    batches: Iterator[pa.RecordBatch], path: str, end_id: int, by_word: bool
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Batches with their encoded texts, each text followed by ``end_id``, a few MB at a time."""
    end = np.array([end_id], np.uint32).tobytes()
    for batch in (part for whole in batches for part in slices(whole, "text")):
        texts = encoder(path, by_word).encode(batch.column("text").to_pylist())
        yield batch, [ids + end for ids in texts]


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
