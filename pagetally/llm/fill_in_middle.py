"""Fill-in-middle transformation: move the middle of a text behind its prefix and suffix.

Texts are cut between units, lines or characters. Cuts are found on the UTF-8 bytes of a
whole batch at once, eight bytes to a 64-bit word: arithmetic on words marks the bytes that
end a unit, counts of marks per word add up along the batch, and a cut after so many units
is looked up first among those sums, then among the eight bytes of one word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from pagetally.llm.words import slices, text_buffer

# Stand before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")

_TOP = np.uint64(0x8080808080808080)
_REST = np.uint64(0x7F7F7F7F7F7F7F7F)
_LINE_ENDS = np.uint64(0x0A0A0A0A0A0A0A0A)
_1, _8 = np.uint64(1), np.uint64(8)


class MarkedBytes:
    """Bytes marked by the top bit of their place in little-endian 64-bit words."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.upto = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def before(self, at: np.ndarray) -> np.ndarray:
        """How many marked bytes lie before each byte position."""
        word = at >> 3
        lower = (_1 << ((at & 7).astype(np.uint64) * _8)) - _1
        return self.upto[word] + np.bitwise_count(self.marks[word] & lower)

    def place(self, nth: np.ndarray) -> np.ndarray:
        """The position of the marked byte that has ``nth`` marked ones before it."""
        word = np.searchsorted(self.upto, nth, "right") - 1
        left, skip = self.marks[word], nth - self.upto[word]
        for k in range(7):
            left = np.where(skip > k, left & (left - _1), left)
        return 8 * word + (np.bitwise_count((left & (~left + _1)) - _1) >> 3)


def line_ends(words: np.ndarray) -> np.ndarray:
    """Mark line feeds: bytes that are zero once the line feed is taken off."""
    x = words ^ _LINE_ENDS
    return ~(((x & _REST) + _REST) | x | _REST)


def character_starts(words: np.ndarray) -> np.ndarray:
    """Mark all bytes but those that continue a character, whose top bits are 1 and 0."""
    return ~(words & ~(words << _1)) & _TOP


def character_ends(words: np.ndarray) -> np.ndarray:
    """Mark bytes followed by one that starts a character; the last byte of all is not."""
    starts = character_starts(words)
    return (starts >> _8) | (np.append(starts[1:], np.uint64(0)) << np.uint64(56))


UNITS = {"line": line_ends, "character": character_ends}


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = "line", percent: int = 100,
    suffix_first: int = 50, seed: int = 7, marks: tuple[str, str, str] = MARKS,
) -> DataFrame:
    """Rearrange whole texts: ``id_col, n, form, prefix_chars, middle_chars, output``.

    ``n`` counts the units of a text. Two cuts, drawn from a hash of ``seed`` and the id, split
    the text into prefix, middle and suffix. Of the texts, ``percent`` are rearranged, and
    ``suffix_first`` percent of these put the suffix first (form ``spm``), the others the
    prefix (``psm``). Texts that are left out, are empty or hold one of the ``marks`` stay as
    they are (``plain``), with null lengths. ``restored`` gives the text back.

    A null text counts as empty and a null id as an empty one. Rows with equal ids are cut
    alike; other columns are ignored; an empty table gives an empty result.
    """
    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
        F.unhex(F.sha2(F.concat(F.lit(f"{seed}:"), key), 256)).alias("draw"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            yield _rearranged(batch, UNITS[unit], percent, suffix_first, marks)

    return rows.mapInArrow(
        run, "id long, n long, form string, prefix_chars long, middle_chars long, output string"
    ).withColumnRenamed("id", id_col)


def _rearranged(batch: pa.RecordBatch, unit_ends, percent: int, suffix_first: int, marks: tuple) -> pa.RecordBatch:
    texts = batch.column("text")
    data, at = text_buffer(texts)
    words = np.zeros(len(data) // 8 + 2, np.uint64)
    words.view(np.uint8)[: len(data)] = data
    start, end = at[:-1], at[1:]
    ends, characters = MarkedBytes(unit_ends(words)), MarkedBytes(character_starts(words))
    first = ends.before(start)
    ended = ends.before(end) - first
    # Text after the last end is a unit too; its last byte is the end of the text.
    closed = np.zeros(len(start), bool)
    closed[ended > 0] = ends.place((first + ended - 1)[ended > 0]) + 1 == end[ended > 0]
    n = ended + ((end > start) & ~closed)

    draws = np.frombuffer(b"".join(batch.column("draw").to_pylist()), ">u4").reshape(-1, 8)[:, :4].astype(np.int64)
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    places = []
    for k in cuts.T:
        place = np.where(k == 0, start, end)
        inside = (k > 0) & (k <= ended)
        place[inside] = ends.place((first + k - 1)[inside]) + 1
        places.append(place)
    low, high = places

    plain = (end == start) | (draws[:, 2] % 100 >= percent)
    for mark in marks:
        plain |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
    form = np.where(plain, "plain", np.where(draws[:, 3] % 100 < suffix_first, "spm", "psm"))
    p, s, m = (mark.encode() for mark in marks)
    whole = data.tobytes()
    output = []
    for kind, a, b, c, d in zip(form.tolist(), start.tolist(), low.tolist(), high.tolist(), end.tolist(), strict=True):
        if kind == "plain":
            output.append(whole[a:d])
        elif kind == "psm":
            output.append(b"".join([p, whole[a:b], s, whole[c:d], m, whole[b:c]]))
        else:
            output.append(b"".join([s, whole[c:d], p, whole[a:b], m, whole[b:c]]))
    chars = [characters.before(x) for x in (start, low, high)]
    return pa.RecordBatch.from_arrays(
        [
            batch.column("id"), pa.array(n, pa.int64()), pa.array(form.tolist(), pa.string()),
            pa.array(chars[1] - chars[0], pa.int64(), mask=plain), pa.array(chars[2] - chars[1], pa.int64(), mask=plain),
            pa.array(output, pa.string()),
        ],
        ["id", "n", "form", "prefix_chars", "middle_chars", "output"],
    )


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    any_mark = "|".join("\\Q" + mark + "\\E" for mark in marks)
    parts = F.split(output, any_mark)
    piece = lambda k: F.get(parts, F.lit(k))
    return (
        F.when(form == "psm", F.concat(piece(1), piece(3), piece(2)))
        .when(form == "spm", F.concat(piece(2), piece(3), piece(1)))
        .otherwise(output)
    )
