"""Secrets in text: known forms, and random strings that ordinary writing would not make.

Long unbroken strings are rated as symbols of the narrowest encoding that holds them. A
string is ruled out if its runs about the middle of the alphabet, its correlation from
symbol to symbol or its repeated symbols are unlikely for random symbols. For the rest, the
likelihood of the whole string as ordinary writing, against random symbols of its encoding,
bounds the chance that ordinary writing looks as random as this. Ordinary writing is
measured over the shorter words of the same corpus. Strings of digits, which have no order
to go by, show by how evenly they use the alphabet. False discoveries are then controlled
within each length class over the whole corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import erfc, exp, log, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from pagetally.llm.row_keys import ROW, with_row_keys
from pagetally.llm.words import slices, text_buffer
from pagetally.session import fresh_dir

# Known forms, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
LONG = re.compile(r"[A-Za-z0-9+/_-]{20,}")
# One fast test that every text with a span of any kind passes.
ANY = r"(?i:password|passwd|secret|token|api_?key)|AKIA[A-Z0-9]{12}|[A-Za-z0-9+/_-]{20}"

_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENCODINGS = (
    _DIGITS, _DIGITS + _LOWER[:6], _DIGITS + _UPPER[:6], _LOWER, _UPPER, _UPPER + "234567", _DIGITS + _LOWER,
    _DIGITS + _UPPER, _LOWER + _UPPER, _UPPER + _LOWER + _DIGITS, _UPPER + _LOWER + _DIGITS + "+/-_",
)
_RANKS = [{c: k for k, c in enumerate(alphabet)} for alphabet in ENCODINGS]
# How often two symbols of ordinary writing agree, and how far from random a test may be.
WRITING_AGREES = 0.065
MOST_DEVIATION = 3.3

# Symbols of long strings with their kinds: upper case, lower case, digits, signs.
SYMBOLS = ENCODINGS[-1]
LONG_SYMBOLS = 20
_PLACE = {c: k for k, c in enumerate(SYMBOLS)}
_KIND = np.repeat([0, 1, 2, 3], [26, 26, 10, 4])
# Upper and lower case letters are spelled alike.
_SPELLED = np.concatenate([np.arange(26), np.arange(40)])
_GROUP = np.repeat([0, 1, 2], [26, 10, 4])
# How often one kind follows another at least, whatever the corpus: its long strings may be
# names in capitals or of joined words where its short ones are not.
LEAST_CHANGES = np.array([[0.85, 0.4, 0.05, 0.05], [0.05, 0.85, 0.05, 0.05], [0.05, 0.05, 0.85, 0.05], [0.3, 0.3, 0.3, 0.1]])
# Symbols that count as seen before any text, and the share of writing in unknown languages.
PRIOR = 50
UNKNOWN = 0.2


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the known forms; ends are exclusive."""
    spans = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    return spans + [("hex", m.start(), m.end()) for m in HEX.finditer(text)]


def writing_model(pairs: np.ndarray) -> np.ndarray:
    """Log chances of each symbol after each other one, from counts of such pairs."""
    kinds, spelled = np.zeros((4, 4)), np.zeros((40, 40))
    np.add.at(kinds, (_KIND[:, None], _KIND[None, :]), pairs)
    np.add.at(spelled, (_SPELLED[:, None], _SPELLED[None, :]), pairs)
    changes = (kinds + PRIOR * LEAST_CHANGES) / (kinds.sum(1, keepdims=True) + PRIOR)
    same = _GROUP[:, None] == _GROUP[None, :]
    even = 1 / same.sum(0)
    follows = (1 - UNKNOWN) * (spelled + PRIOR * even) / (spelled @ same + PRIOR) + UNKNOWN * even
    return np.log(np.maximum(changes, LEAST_CHANGES)[_KIND[:, None], _KIND]) + np.log(follows[_SPELLED[:, None], _SPELLED])


def count_pairs(docs: DataFrame, text_col: str) -> np.ndarray:
    """How often each symbol follows each other one in words too short to be tested."""
    n = len(SYMBOLS)
    codes = np.full(256, n)
    codes[np.frombuffer(SYMBOLS.encode(), np.uint8)] = np.arange(n)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n * n, np.int64)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            data, at = text_buffer(batch.column("text"))
            code = np.append(codes[data], n)
            joined = (code[:-1] < n) & (code[1:] < n)
            joined[at[(at > 0) & (at <= len(data))] - 1] = False
            ends = np.flatnonzero(~joined)
            sizes = np.diff(ends, prepend=-1)
            pairs = np.flatnonzero(joined & np.repeat(sizes < LONG_SYMBOLS, sizes))
            total += np.bincount(code[pairs] * n + code[pairs + 1], minlength=n * n)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], ["pair", "n"])

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "pair int, n long")
    out = np.zeros(n * n)
    for row in found.groupBy("pair").agg(F.sum("n").alias("n")).collect():
        out[row["pair"]] = row["n"]
    return out.reshape(n, n)


def writing_chance(text: str, model: np.ndarray) -> float:
    """A bound on the chance that ordinary writing looks as random as this string, 1 if the
    string itself does not look random."""
    ranks = next(r for r in _RANKS if all(c in r for c in text))
    size, n = len(ranks), len(text)
    values = [ranks[c] for c in text]

    high = [2 * v >= size for v in values]
    ups = sum(high)
    expected = 2 * ups * (n - ups) / n + 1
    spread = (expected - 1) * (expected - 2) / (n - 1)
    runs = 1 + sum(a != b for a, b in zip(high, high[1:], strict=False))
    mean = sum(values) / n
    power = sum((v - mean) ** 2 for v in values)
    serial = sum((a - mean) * (b - mean) for a, b in zip(values, values[1:], strict=False))
    if spread <= 0 or abs(runs - expected) > MOST_DEVIATION * sqrt(spread):
        return 1.0
    if abs(serial / power) * sqrt(n) > MOST_DEVIATION:
        return 1.0
    # Pairs of equal symbols are close to a Poisson count, whose root has a spread of one half.
    equal = sum(c * (c - 1) for c in Counter(text).values()) / 2
    if 2 * (sqrt(equal + 0.375) - sqrt(n * (n - 1) / 2 / size + 0.375)) > MOST_DEVIATION:
        return 1.0

    if size == len(_DIGITS):
        uneven = size / n * (2 * equal + n) - n
        excess = n * max(size * WRITING_AGREES - 1, 0.75)
        z = (uneven - (size - 1) - excess) / sqrt(2 * (size - 1 + 2 * excess))
        return 0.5 * erfc(-z / sqrt(2))
    # Writing makes strings that are r times likelier as random ones with a chance of 1 / r at
    # most, for each encoding.
    places = [_PLACE[c] for c in text]
    ratio = float(model[places[:-1], places[1:]].sum()) + (n - 1) * log(size) + log(len(ENCODINGS))
    return exp(min(ratio, 0.0))


def find_secrets(
    docs: DataFrame, false_share: float = 0.01, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Find secrets in whole texts: ``id_col, spans`` for every row, ``spans`` being an array
    of ``(start, rank, kind, end)`` in code points by start, then kind.

    Strings outside the known forms are reported as ``random`` with an expected share of
    false ones of at most ``false_share`` per length class. Null and empty texts have no
    spans; repeated texts get equal spans; rows with equal or null ids keep their own spans;
    other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "secrets")
    model = writing_model(count_pairs(docs, text_col))
    span = "struct<start: int, rank: int, kind: string, end: int>"
    docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    ).mapInArrow(
        lambda batches: _scan(batches, model), f"row long, id long, known array<{span}>, tested array<struct<start: int, end: int, chance: double>>"
    ).write.parquet(path)
    found = spark.read.parquet(path)

    # A length class spans a factor of 1.25; chances are binned by tenths of a power of ten.
    tested = found.select("row", F.explode("tested").alias("t")).select(
        "row", "t.*", F.floor(F.log(F.col("t.end") - F.col("t.start")) / F.log(F.lit(1.25))).alias("class"),
        F.floor(F.log10(F.greatest("t.chance", F.lit(1e-30))) * 10).alias("bin"),
    )
    bins = tested.groupBy("class", "bin").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("class")
    upto = whole.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    accepted = bins.select(
        "class", "bin",
        (F.pow(F.lit(10.0), (F.col("bin") + 1) / 10) * F.sum("n").over(whole) / F.sum("n").over(upto)).alias("false"),
    ).where(F.col("false") <= false_share).groupBy("class").agg(F.max("bin").alias("last"))
    extra = tested.join(F.broadcast(accepted), "class").where("bin <= last").groupBy("row").agg(
        F.collect_list(F.struct("start", F.lit(3).alias("rank"), F.lit("random").alias("kind"), "end")).alias("extra")
    )
    return found.select("row", "id", "known").join(extra, "row", "left").select(
        F.col("id").alias(id_col),
        F.sort_array(F.concat("known", F.coalesce("extra", F.array().cast(f"array<{span}>")))).alias("spans"),
    )


def _scan(batches: Iterator[pa.RecordBatch], model: np.ndarray) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int32())])
    test = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("chance", pa.float64())])
    for batch in (part for whole in batches for part in slices(whole, "text")):
        texts = batch.column("text")
        maybe = pc.fill_null(pc.match_substring_regex(texts, ANY), False).to_pylist()
        known, tested = [], []
        for k, some in enumerate(maybe):
            text = texts[k].as_py() if some else ""
            spans = known_spans(text)
            known.append([{"start": a, "rank": KINDS.index(kind), "kind": kind, "end": b} for kind, a, b in spans])
            tested.append(
                [
                    {"start": m.start(), "end": m.end(), "chance": writing_chance(m[0], model)}
                    for m in LONG.finditer(text)
                    if not any(a < m.end() and m.start() < b for _, a, b in spans)
                ]
            )
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("id"), pa.array(known, pa.list_(span)), pa.array(tested, pa.list_(test))],
            ["row", "id", "known", "tested"],
        )


def redact_secrets(
    docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]", row_col: str | None = None
) -> DataFrame:
    """The same rows and columns with every secret in ``text_col`` replaced by ``mark``.

    Overlapping spans are replaced once. Texts without secrets, null ones included, stay
    as they are. No ids are needed: rows are written with keys of their own, unless ``row_col``
    names a column of unique whole numbers, which is left out of the result.
    """
    rows = docs.withColumnRenamed(row_col, ROW) if row_col else with_row_keys(docs)
    spans = find_secrets(rows, id_col=ROW, text_col=text_col).where(F.size("spans") > 0).select(
        F.col(ROW).alias("_id"), F.col("spans").alias("_spans")
    )
    text = F.col(f"`{text_col}`")
    state = F.aggregate(
        "_spans",
        F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, x: F.struct(
            F.when(x["end"] <= done["at"], done["text"])
            .when(x["start"] < done["at"], done["text"])
            .otherwise(F.concat(done["text"], F.substring(text, done["at"] + 1, x["start"] - done["at"]), F.lit(mark)))
            .alias("text"),
            F.greatest(done["at"], x["end"]).alias("at"),
        ),
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))),
    )
    return rows.join(spans, F.col(ROW) == F.col("_id"), "left").select(
        *(F.when(F.col("_id").isNotNull(), state).otherwise(text).alias(c) if c == text_col else F.col(f"`{c}`")
          for c in docs.columns if c != row_col)
    )
