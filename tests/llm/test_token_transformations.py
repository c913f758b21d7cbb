"""Alignment, fill-in-middle and byte-pair encoding against plain versions of each.

Texts are made up for the tests and hold every awkward case: nothing, names of special
tokens, broken-off lines, characters of all lengths, long runs and very long texts.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagetally.llm import fill_in_middle, jobs, merge_replay, secrets, token_alignment
from pagetally.llm.components import connected_components
from pagetally.llm.token_bytes import SPLIT, rank_file_tokens
from pagetally.llm.tokens import tokenizer_path
from tests.llm.test_corpus_operators import odd_texts

TEXTS = [
    *odd_texts(), "a\n\nb\nc", "\n", "one line\n", "日本語\né𝒜\n\n ü\n", "x<M>y\nz", "<|endoftext|> it's 12,5", "a" * 3000,
    "space ▁ mark", " tab\tand  blanks \n ", " 　\x85\x1c\x00", "é" * 9 + "\n" + "😀" * 9, "same\ntext", "same\ntext",
]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(k, t, "x", 5) for k, t in enumerate(TEXTS)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, chunk string, n int")
    return frame.withColumns({"id": F.lit("clash"), "ids": F.lit(1), "draw": F.lit(2)}).repartition(3)


def test_empty_tables_and_repeated_or_null_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    rows = spark.createDataFrame([(1, "a b\nc"), (1, "a b\nc"), (None, "a b\nc"), (None, None)], none.schema)
    paths = [tokenizer_path(name) for name in (jobs.BYTE_TOKENIZER, jobs.PIECE_MODEL, jobs.BYTE_RANKS)]
    for run in (
        fill_in_middle.fill_in_middle, lambda docs: token_alignment.align_tokens(docs, *paths[:2]),
        lambda docs: merge_replay.decode_ids(merge_replay.encode_texts(docs, paths[2]), paths[2]),
    ):
        assert run(none).count() == 0
        found = Counter(run(rows).collect())
        assert sum(found.values()) == 4 and Counter(r.doc_id for r in found.elements()) == {1: 2, None: 2}
        assert max(found.values()) == 2


def plain_rearrangement(key: int, text: str, unit: str) -> tuple:
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    digest = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    h1, h2, _, h4 = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    p, m, s = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if h4 % 100 < 50:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("unit", ["line", "character"])
def test_fill_in_middle_matches_plain_cuts_and_goes_back(texts, unit):
    done = fill_in_middle.fill_in_middle(texts, unit=unit)
    rows = done.withColumn("source", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert tuple(row)[1:] == (*plain_rearrangement(row.doc_id, text, unit), text)


def test_shares_of_forms_follow_their_settings(spark):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    found = {r.form: r["count"] for r in fill_in_middle.fill_in_middle(many, percent=60, suffix_first=25).groupBy("form").count().collect()}
    assert found["plain"] == pytest.approx(1200, abs=120) and found["spm"] == pytest.approx(450, abs=80)


def test_byte_pairs_equal_the_library_and_go_back(texts):
    import tiktoken

    path = tokenizer_path(jobs.BYTE_RANKS)
    ranks = {token: k for k, token in enumerate(rank_file_tokens(path))}
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = merge_replay.decode_ids(merge_replay.encode_texts(texts, path), path).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        want = np.array(library.encode_ordinary(text), "<u4")
        assert (row.n_tokens, bytes(row.ids), bytes(row.decoded)) == (len(want), want.tobytes(), text.encode())


def test_words_of_every_character_are_cut_as_the_library_cuts_them():
    import tiktoken

    path = tokenizer_path(jobs.BYTE_RANKS)
    ranks = {token: k for k, token in enumerate(rank_file_tokens(path))}
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    points = [c for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    lines = ["".join(f"a{chr(c)}1 {chr(c)}{chr(c)} " for c in points[k : k + 64]) for k in range(0, len(points), 64)]
    found = merge_replay.encoder(path).encode(lines)
    assert found == [np.array(library.encode_ordinary(line), "<u4").tobytes() for line in lines]


def test_every_token_replays_to_itself():
    tokens = rank_file_tokens(tokenizer_path(jobs.BYTE_RANKS))
    ids = merge_replay.MergeReplay(tokens).encode(tokens).to_pylist()
    assert ids == [np.array([k], "<u4").tobytes() for k in range(len(tokens))]


def plain_alignments(texts: list[str | None]) -> list[tuple]:
    """Token by token and byte by byte, by the tokenizers' own files."""
    import sentencepiece
    from tokenizers import Tokenizer, decoders

    a_tokenizer = Tokenizer.from_file(tokenizer_path(jobs.BYTE_TOKENIZER))
    a_tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(jobs.PIECE_MODEL))
    # A byte-level token has one character per byte.
    size_a = lambda token: len(token)
    size_b = lambda k: 1 if pieces.is_byte(k) else len(pieces.id_to_piece(k).replace("▁", " ").encode())
    documents, counts = [], Counter()
    for text in texts:
        coded = a_tokenizer.encode(" " + (text or ""), add_special_tokens=False)
        b_ids = pieces.encode(text or "")
        back = decoders.ByteLevel().decode(coded.tokens)
        b_text = b"".join(
            bytes([int(pieces.id_to_piece(k)[3:5], 16)]) if pieces.is_byte(k) else pieces.id_to_piece(k).replace("▁", " ").encode()
            for k in b_ids
        )
        if not text or back != " " + text or b_text != (" " + text).encode():
            documents.append(None)
            continue
        a_ids, a_of, b_of = coded.ids, [], []
        for k, token in enumerate(coded.tokens):
            a_of += [k] * size_a(token)
        for k, piece in enumerate(b_ids):
            b_of += [k] * size_b(piece)
        links = list(dict.fromkeys(zip(a_of, b_of, strict=True)))
        groups = [([], [])]
        ends_a = {k for k in range(len(a_of)) if k + 1 == len(a_of) or a_of[k] != a_of[k + 1]}
        ends_b = {k for k in range(len(b_of)) if k + 1 == len(b_of) or b_of[k] != b_of[k + 1]}
        shared = ends_a & ends_b
        for at in range(len(a_of)):
            if at in ends_a:
                groups[-1][0].append(a_ids[a_of[at]])
            if at in ends_b:
                groups[-1][1].append(b_ids[b_of[at]])
            if at in shared and at + 1 < len(a_of):
                groups.append(([], []))
        pairs = [(a_ids[i], b_ids[j]) for i, j in links]
        counts.update(set(pairs))
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        documents.append((len(a_ids), len(b_ids), len(groups), pairs, written))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    out = []
    for found in documents:
        if found is None:
            out.append((0, 0, 0, 0, 0, 0, "", ""))
            continue
        n_a, n_b, n_groups, pairs, written = found
        best = sum(counts[p] == most[p[0]] for p in pairs)
        digest = hashlib.sha256(written.encode()).hexdigest()
        out.append((n_a, n_b, n_groups, len(pairs), best, sum(counts[p] for p in pairs), digest, written))
    return out


@pytest.mark.parametrize("chunk", [4 << 20, 200])
def test_alignment_matches_byte_by_byte_version(texts, chunk):
    paths = tokenizer_path(jobs.BYTE_TOKENIZER), tokenizer_path(jobs.PIECE_MODEL)
    found = sorted(tuple(r) for r in token_alignment.align_tokens(texts, *paths, groups=True, chunk_bytes=chunk).collect())
    assert found == [(k, *want) for k, want in enumerate(plain_alignments(TEXTS))]


@pytest.mark.parametrize("last", [0, 20, 10**6])
def test_components_are_alike_however_much_is_left_to_one_task(spark, last):
    chain = [(k, k + 1) for k in range(100, 140)]
    links = [*chain, (5, 3), (3, 9), (7, 7), (None, 1), (9, 5), (5, 3), (200, 100), *((300, k) for k in range(301, 330))]
    found = connected_components(spark.createDataFrame(links, "x long, y long"), last_links=last).collect()
    want = {k: 100 for k in [*range(100, 141), 200]} | dict.fromkeys((3, 5, 9), 3) | {k: 300 for k in range(300, 330)}
    assert {r.node: r.component for r in found} == want and len(found) == len(want)


def test_secrets_of_rows_with_one_id_stay_apart(spark):
    # Keys are made up for the test.
    rows = [(1, "no key here"), (1, "see 9fK2mQx7Lw4ZpT8vRb3NcY6hJd5GsA1eUo0iXkWq now"), (None, "at 9fK2mQx7Lw4ZpT8vRb3NcY6hJd5GsA1eUo0iXkWq")]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), false_share=0.5).collect()
    assert sorted((r.doc_id or 0, [s.start for s in r.spans]) for r in found) == [(0, [3]), (1, []), (1, [4])]
