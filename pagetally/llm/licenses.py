"""Licence statements in text, found with a suffix automaton of their words.

The automaton holds every run of words of every template. Streaming a text through it
gives, at each word, the longest run ending there that each template contains. Long
runs are chained in the order of their template, so a statement with changed or missing
words still covers most of it. Licences share much of their wording: where spans overlap,
the template that fits the text best stands.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pagetally.llm.license_texts import TEMPLATES
from pagetally.llm.words import slices

# Phrases that name a licence wherever their words stand next to each other.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))
# Words in a run worth chaining, words between two runs of one statement, and the share of
# a template that has to be covered.
LEAST_RUN = 4
MOST_GAP = 20
LEAST_COVERED = 0.7

# Digits, a-z and every byte beyond ASCII belong to words; A-Z are lower-cased.
_LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def license_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()


class Span(NamedTuple):
    """Words ``first`` up to ``end`` (exclusive) cover this share of a template."""

    label: str
    first: int
    end: int
    covered: float


class SuffixAutomaton:
    """All runs of symbols of several sequences, each state with a place in every sequence
    that holds its runs."""

    def __init__(self, sequences: Iterable[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.places: list[dict[int, int]] = [{}]
        for which, sequence in enumerate(sequences):
            state = 0
            for symbol in sequence:
                state = self._extend(state, symbol)
            self._mark(which, sequence)

    def _state(self, length: int, link: int, moves: dict[int, int], places: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(moves)
        self.places.append(places)
        return len(self.length) - 1

    def _split(self, state: int, symbol: int) -> int:
        """The state of the runs of ``state`` followed by ``symbol``, made its own if longer
        runs share it."""
        target = self.next[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(
            self.length[state] + 1, self.link[target], dict(self.next[target]), dict(self.places[target])
        )
        self.link[target] = copy
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.next[last]:
            return self._split(last, symbol)
        new = self._state(self.length[last] + 1, 0, {}, {})
        while last >= 0 and symbol not in self.next[last]:
            self.next[last][symbol] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, symbol)
        return new

    def _mark(self, which: int, sequence: list[int]) -> None:
        state = 0
        for end, symbol in enumerate(sequence, 1):
            state = self.next[state][symbol]
            suffix = state
            while suffix > 0 and which not in self.places[suffix]:
                self.places[suffix][which] = end
                suffix = self.link[suffix]

    def _held(self, state: int, length: int, least: int) -> dict[int, tuple[int, int]]:
        """Each sequence's longest run of ``least`` or more that ends here, with its place."""
        held: dict[int, tuple[int, int]] = {}
        while length >= least:
            for which, place in self.places[state].items():
                held.setdefault(which, (length, place))
            state = self.link[state]
            length = self.length[state]
        return held

    def runs(self, symbols: Iterable[int], least: int) -> Iterator[tuple[int, int, int, int]]:
        """Runs that cannot be made longer at their end within their sequence: ``end, length,
        sequence, place``."""
        state = length = 0
        held: dict[int, tuple[int, int]] = {}
        for at, symbol in enumerate([*symbols, -1]):
            while state and symbol not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.next[state]:
                state, length = self.next[state][symbol], length + 1
            else:
                length = 0
            if held or length >= least:
                now = self._held(state, length, least)
                for which, (size, place) in held.items():
                    if which not in now or now[which][0] <= size:
                        yield at, size, which, place
                held = now


class LicenseScanner:
    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES):
        texts = [license_words(text) for _, text in templates]
        phrases = [license_words(text) for text, _ in PHRASES]
        self.symbols = {w: k for k, w in enumerate(sorted({w for t in texts + phrases for w in t}))}
        self.labels, self.sizes = [label for label, _ in templates], [len(t) for t in texts]
        self.automaton = SuffixAutomaton([[self.symbols[w] for w in t] for t in texts])
        self.phrases = [[self.symbols[w] for w in p] for p in phrases]

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], list[Span]]:
        """Places of the phrases, and covered spans of templates."""
        get = self.symbols.get
        found = np.array([get(w, -1) for w in words], np.int32)
        known = np.flatnonzero(found >= 0)
        if len(known) < 2:
            return [], []
        phrases = []
        for (_, label), symbols in zip(PHRASES, self.phrases, strict=True):
            at = known[(found[known] == symbols[0]) & (known <= len(found) - len(symbols))]
            for k, symbol in enumerate(symbols[1:], 1):
                at = at[found[at + k] == symbol]
            phrases += [(int(a), label) for a in at]
        breaks = np.flatnonzero(np.diff(known) > 1) + 1
        firsts, lasts = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(known)]])
        long = lasts - firsts >= LEAST_RUN
        runs = [
            (int(known[a]) + end, length, which, place)
            for a, b in zip(firsts[long], lasts[long], strict=True)
            for end, length, which, place in self.automaton.runs(found[known[a:b]].tolist(), LEAST_RUN)
        ]
        return sorted(phrases), self._chain(runs)

    def _chain(self, runs: list[tuple[int, int, int, int]]) -> list[Span]:
        """Join runs that follow each other in the text and in a template."""
        spans: list[tuple[float, int, Span]] = []  # fit, words covered, span
        open_chains: dict[int, list[int]] = {}  # template -> first word, end, end in template, words covered

        def close(which: int) -> None:
            first, end, _, covered = open_chains.pop(which)
            if covered >= LEAST_COVERED * self.sizes[which]:
                # Words of the text that the template lacks count like words of the template that the text lacks.
                fit = covered / (self.sizes[which] + end - first - covered)
                spans.append((fit, covered, Span(self.labels[which], first, end, covered / self.sizes[which])))

        for end, length, which, place in runs:
            chain = open_chains.get(which)
            if chain:
                new = min(length, end - chain[1], place - chain[2])
                if new > 0 and end - length - chain[1] <= MOST_GAP:
                    chain[1:] = end, place, chain[3] + new
                    continue
                if place - length <= chain[2] - self.sizes[which] // 2 or end - length - chain[1] > MOST_GAP:
                    close(which)
                else:
                    continue
            open_chains[which] = [end - length, end, place, length]
        for which in list(open_chains):
            close(which)
        return best_fitting(spans)


def best_fitting(spans: list[tuple[float, int, Span]]) -> list[Span]:
    """Of spans that overlap, the one with the best fit, then with the most words covered."""
    kept: list[Span] = []
    for _, _, span in sorted(spans, key=lambda s: (-s[0], -s[1], s[2].first, s[2].label)):
        at = bisect_left(kept, span.end, key=lambda s: s.first)
        if not at or kept[at - 1].end <= span.first:
            kept.insert(at, span)
    return kept


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find licence statements in whole texts: ``id_col, n_words, phrases, spans``.

    ``phrases`` holds ``(first, label)`` for every place of a phrase and ``spans`` holds
    ``(label, first, end, covered)`` for statements covered to ``LEAST_COVERED`` or more, in
    words from 0, without overlaps. Null and empty texts have no words; repeated texts get equal results;
    other columns are ignored; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner()
        phrase = pa.struct([("first", pa.int64()), ("label", pa.string())])
        span = pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64()), ("covered", pa.float64())])
        for batch in (part for whole in batches for part in slices(whole, "text")):
            counts, phrases, spans = [], [], []
            for text in batch.column("text").to_pylist():
                words = license_words(text)
                named, covered = scanner.scan(words)
                counts.append(len(words))
                phrases.append([{"first": a, "label": label} for a, label in named])
                spans.append([s._asdict() for s in covered])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(phrases, pa.list_(phrase)),
                 pa.array(spans, pa.list_(span))],
                ["id", "n_words", "phrases", "spans"],
            )

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run,
        "id long, n_words long, phrases array<struct<first: long, label: string>>, "
        "spans array<struct<label: string, first: long, end: long, covered: double>>",
    ).withColumnRenamed("id", id_col)
