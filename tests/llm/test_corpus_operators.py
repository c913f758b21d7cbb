"""The text-corpus operators against brute force, round trips and held-out labels.

Texts, credentials, pages and vectors are made up for the tests, odd rows included. Every
table carries an extra column named like one that the operators use inside.
"""

from __future__ import annotations

import gzip
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pagetally.llm import jobs, licenses, mixing, near_duplicates, packing, quality_model, quality_rules, secrets
from pagetally.llm import token_store, vector_duplicates, web_archive
from pagetally.llm.boosted_trees import train
from pagetally.llm.entropy_coding import Decoder, encode_block, frequency_table
from pagetally.llm.tokens import WordEncoder, encoder, tokenizer_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the quick brown fox jumps over lazy dogs while seven wise owls watch from tall green trees".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 30)) for _ in range(n))


def odd_texts() -> list[str | None]:
    base = prose(1, 120).split()
    changed = [*base[:60], "changed", *base[61:]]
    return [
        None, "", " \n\t ", "one", "three short words", "Three SHORT words", " ".join(base), " ".join(base),
        " ".join(changed), " ".join([*changed[:90], "again", *changed[91:]]), prose(2, 30_000), "é\x01ö ü. A,",
        "same line here\n" * 40, "don't <|endoftext|> stop.Go,on", prose(3, 300),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", [None, "a", "b"][k % 3], len(t or "")) for k, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, DOCS).withColumn("id", F.lit("clash"))


def test_empty_tables_give_empty_results(spark, tmp_path):
    none = spark.createDataFrame([], DOCS)
    tokenizer = tokenizer_path(jobs.TOKENIZER)
    token_store.write_tokens(none, str(tmp_path / "tokens"), tokenizer, 1)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    web_archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "warc"))
    for result in (
        token_store.read_tokens(spark, str(tmp_path / "tokens")), packing.pack_documents(none, tokenizer),
        near_duplicates.near_duplicates(none), vector_duplicates.near_vectors(vectors), secrets.find_secrets(none),
        quality_rules.rate_quality(none), licenses.find_licenses(none), quality_model.score_quality(none, labels),
        web_archive.read_captures(spark, str(tmp_path / "warc")), mixing.mix_sources(none, size_col="n_chars"),
    ):
        assert result.count() == 0


def expected_ids(text: str | None, end: int) -> np.ndarray:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path(jobs.TOKENIZER))
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], np.uint32)


def test_token_store_round_trip(spark, docs, tmp_path):
    token_store.write_tokens(docs, str(tmp_path / "t"), tokenizer_path(jobs.TOKENIZER), 1)
    start = 0
    for row, text in zip(token_store.read_tokens(spark, str(tmp_path / "t")).orderBy("id").collect(), odd_texts(), strict=True):
        want = expected_ids(text, 1)
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(want), want.tobytes())
        start += len(want)


@pytest.mark.parametrize("n", [1, 1023, 1024, 1025, 70_000])
def test_coded_blocks_decode_alone(n):
    ids = np.random.default_rng(n).zipf(1.3, n).clip(0, 2**32 - 1).astype(np.uint32)
    table = frequency_table(ids)
    half = ids[n // 2 :]
    assert (Decoder(table).block(*encode_block(half, table), len(half)) == half).all()


def test_packing_keeps_every_token_in_gapless_sequences(docs):
    packed = packing.pack_documents(docs.union(docs), tokenizer_path(jobs.TOKENIZER), capacity=64)
    rows = packed.collect()
    found, whole = Counter(), [expected_ids(t, 0) for t in odd_texts()]
    for row in rows:
        want = whole[row.doc_id][row.start : row.start + row.length]
        assert bytes(row.ids) == want.tobytes() and row.ids_crc32 == zlib.crc32(want)
        found[row.doc_id] += row.length
    assert all(found[k] == 2 * len(ids) for k, ids in enumerate(whole))
    sequences = packing.packed_sequences(packed).collect()
    assert sum(s.length for s in sequences) == sum(found.values())
    for s in sequences:
        assert [p.offset for p in s.pieces] == [sum(q.length for q in s.pieces[:k]) for k in range(len(s.pieces))]
        assert s.length <= 64 and len(s.ids) == 4 * s.length


def test_packing_plan_is_close_to_the_least_number_of_sequences():
    lengths = Counter(min(2048, int(random.Random(k).lognormvariate(6, 1)) + 1) for k in range(30_000))
    places = packing.plan_packing(lengths, 2048)
    used = {first + (b - a) // each - 1 for _, a, b, first, each, _ in places}
    assert max(used) + 1 <= 1.01 * sum(n * c for n, c in lengths.items()) / 2048 + 1


def shingle_set(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def groups_of(n: int, linked) -> list[int]:
    group = list(range(n))
    for a in range(n):
        for b in range(a):
            if linked(a, b) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("blocks", [512, 5])
def test_near_duplicates_match_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", blocks)
    texts = odd_texts()
    for k in range(30):
        words = prose(k % 4, 150).split()
        for at in random.Random(k).sample(range(150), k % 7):
            words[at] = f"edit{k}"
        texts.append(" ".join(words))
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, same string"), 80)
    sets = [shingle_set(t) for t in texts]
    near = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    want = [(k, len(sets[k]), g, g == k) for k, g in enumerate(groups_of(len(texts), near))]
    assert sorted(map(tuple, found.collect())) == want


@pytest.mark.parametrize("blocks", [1024, 7])
def test_near_vectors_match_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", blocks)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 16))
    x = [(centres[k % 6] + 0.3 * rng.standard_normal(16)).tolist() for k in range(50)]
    x += [x[0], x[0], None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [1.0, 2.0], [2.0, 4.0], []]
    frame = spark.createDataFrame(list(enumerate(x)), "vec_id long, embedding array<double>").withColumn("id", F.lit(0))

    def near(a, b):
        u, v = (np.array([np.nan if i is None else i for i in x[k] or []], float) for k in (a, b))
        with np.errstate(all="ignore"):
            return len(u) == len(v) > 0 and bool(u @ v / np.sqrt((u @ u) * (v @ v)) >= 0.9)

    group = groups_of(len(x), near)
    want = [(k, sum(near(k, j) for j in range(len(x)) if j != k), g, g == k) for k, g in enumerate(group)]
    assert sorted(map(tuple, vector_duplicates.near_vectors(frame).collect())) == want


def test_single_precision_vectors_in_many_tables_match_brute_force(spark, monkeypatch):
    # small buckets, so that vectors need several projections and many tables
    monkeypatch.setattr(vector_duplicates, "BUCKET_ROWS", 4)
    rng = np.random.default_rng(8)
    x = rng.standard_normal((150, 24))[rng.integers(0, 150, 600)] + 0.2 * rng.standard_normal((600, 24))
    x = x.astype(np.float32)
    assert vector_duplicates.table_sizes(len(x), 0.9)[0] > 3
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<float>")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    found = vector_duplicates.near_vectors(frame).orderBy("vec_id").collect()
    counts = np.array([r.n_links for r in found])
    assert (counts <= linked.sum(1) - 1).all() and counts.sum() >= 0.995 * (linked.sum() - len(x)) > 500


def test_secrets_of_known_forms_and_random_strings(spark):
    rng = random.Random(4)
    key = "".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz23456789") for _ in range(60))
    texts = [
        'PassWord = "abcd1234" and token: short', "AKIAABCDEFGHIJKL AKIASHORT", f"see {'0f' * 16} é {key} end",
        "Donaudampfschifffahrtsgesellschaftskapitaen antidisestablishmentarianism", None, "",
        "secret=password=longenough1", "Key toKen=abcdefghij",
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", F.lit(1))
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in secrets.find_secrets(frame).collect()}
    assert found == {
        0: [("assign", 'PassWord = "abcd1234')], 1: [("access", "AKIAABCDEFGHIJKL")],
        2: [("hex", "0f" * 16), ("random", key)], 3: [], 4: [], 5: [], 6: [("assign", "secret=password=longenough1")], 7: [],
    }
    hidden = {r.doc_id: r.text for r in secrets.redact_secrets(frame).collect()}
    assert hidden[0] == '[SECRET]" and token: short' and hidden[2] == "see [SECRET] é [SECRET] end"
    assert hidden[3] == texts[3] and hidden[4] is None


def test_random_keys_of_all_encodings_are_found_among_long_words(spark):
    # Keys are made up for the test; one long string in twenty is one.
    rng = random.Random(11)
    digits, lower, upper = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    forms = {
        "hex": (digits + "abcdef", (20, 24, 31)), "upper hex": (digits + "ABCDEF", (20, 24, 32, 40)),
        "base32": (upper + "234567", (20, 24, 32, 40)), "base36": (digits + lower, (20, 24, 32, 40)),
        "base62": (digits + lower + upper, (20, 24, 32, 40)),
    }
    rows, keys = [], {}
    for form, (alphabet, sizes) in forms.items():
        for size in sizes:
            for _ in range(20):
                key = "".join(rng.choices(alphabet, k=size))
                keys[len(rows)] = form, size, key
                longs = ["".join(rng.choices(WORDS, k=size // 4 + 2)) for _ in range(19)]
                longs = [w.upper() if k % 5 == 0 else w for k, w in enumerate(longs)]
                rows.append((len(rows), " ".join([*rng.choices(WORDS, k=60), key, *longs])))
    found, hits = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect(), Counter()
    for row in found:
        form, size, key = keys[row.doc_id]
        spans = [rows[row.doc_id][1][s.start : s.end] for s in row.spans]
        assert set(spans) <= {key}
        hits[form, size] += len(spans)
    assert all(hits[form, size] >= 16 for form, (_, sizes) in forms.items() for size in sizes), hits


def test_quality_measures_match_brute_force(docs):
    for row in quality_rules.rate_quality(docs).collect():
        text = odd_texts()[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {k + i for k, w in enumerate(windows) if counts[w] > 1 for i in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)
        )
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.base_failed and row.kept)


def test_licences_survive_changed_words(spark):
    text = licenses.TEMPLATES[11][1].replace("free of charge", "gratis")
    texts = [f"intro {text} All rights reserved", "under CC-BY and the General Public License", "plain words", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.find_licenses(frame).collect()}
    assert [s.label for s in found[0].spans] == ["mit"] and [p.label for p in found[0].phrases] == ["reserved"]
    assert [(p.first, p.label) for p in found[1].phrases] == [(1, "cc-by"), (5, "gpl")]
    assert not found[2].spans and found[3].n_words == 0


def test_statements_get_the_licence_that_fits_best(spark):
    work = "This work is licensed under a Creative Commons"
    texts = {
        f"{work} Attribution 4.0 International License": ["cc-by"],
        f"{work} Attribution-NonCommercial 4.0 International License": ["cc-by-nc"],
        f"{work} Attribution-NoDerivatives 4.0 International License": ["cc-by-nd"],
        f"{work} Attribution-NonCommercial-ShareAlike 3.0 Unported License": ["cc-by-nc-sa"],
        "see https://creativecommons.org/licenses/by-nc-nd/4.0/ for terms": ["cc-by-nc-nd"],
        "made available under the terms of the Eclipse Public License 2.0": ["epl"],
        "This is free and unencumbered software released into the public domain.": ["unlicense"],
        "Distributed under the Boost Software License, Version 1.0.": ["boost"],
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software. Permission is granted to anyone to use this software "
        "for any purpose, including commercial applications, and to alter it and redistribute it freely": ["zlib"],
        "Released under the MIT License. Distributed under the Boost Software License, Version 1.0.": ["mit", "boost"],
        "Licensed under Creative Commons, released under the artistic lead and under the terms of the contract": [],
    }
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [s.label for s in r.spans] for r in licenses.find_licenses(frame).collect()}
    assert [found[k] for k in range(len(texts))] == list(texts.values())


def test_trees_learn_an_interaction():
    x = np.random.default_rng(0).random((4000, 5))
    y = ((x[:, 1] > 0.5) ^ (x[:, 3] > 0.3)).astype(float)
    model = train(x[:3000], y[:3000])
    assert ((model.probability(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97


def test_quality_scores_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scored = jobs.document_quality_scores(spark, folder).where("held_out")
    rows = scored.join(jobs.table(spark, folder, "labels"), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.9 * len(rows) > 0


def test_archive_round_trip_with_revisits(spark, tmp_path):
    long = "<p>é</p>WARC/1.1\r\n\r\n" * 80
    pages = [(1, "http://a.test/x y", long), (2, "http://a.test/\r\n", long), (3, None, long), (4, "u", None), (5, "u", "s"), (6, "u", "s")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    rows = {r.page_id: r for r in jobs.archived_pages(spark, str(tmp_path)).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items()} == {
        1: ("revisit", 3), 2: ("revisit", 3), 3: ("response", None), **{k: ("response", None) for k in (4, 5, 6)}
    }
    assert {rows[k].payload_bytes for k in (1, 2, 3)} == {len(long.encode())} and rows[4].payload_bytes == 0
    assert len({rows[k].payload_digest for k in (1, 2, 3)}) == 1


def test_archives_of_large_pages_are_cut_by_size(spark, tmp_path):
    html = [f"{k}" * (200_000 if k % 3 else 10) for k in range(40)]
    pages = spark.createDataFrame([(k, f"http://a.test/{k}", text) for k, text in enumerate(html)], "page_id long, url string, html string")
    folder = str(tmp_path / "warc")
    web_archive.write_archive(pages, folder, file_bytes=1 << 20)
    sizes = [len(gzip.decompress(file.read_bytes())) for file in (tmp_path / "warc").glob("*.gz")]
    assert len(sizes) > 5 and max(sizes) < 4 << 20 and web_archive.read_records(spark, folder).count() == 3 * len(html)
    captures = web_archive.read_captures(spark, folder).collect()
    assert {int(dict(r.metadata["fields"])["id"]): r.payload.decode() for r in captures} == dict(enumerate(html))


def test_sources_meet_their_targets(spark):
    rng = random.Random(6)
    rows = [(k, rng.choice(["a", "b", "c", None]), 0 if k % 50 == 0 else rng.randint(1, 400)) for k in range(2000)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mixing.mix_sources(frame).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixing.mix_sources(frame.repartition(5)).collect()))
    totals, taken = Counter(), Counter()
    source = {k: s for k, s, _ in rows}
    for r in found:
        totals[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    goals, open_ = {}, dict(zip(["a", "b", "c", None], [3, 1, 2, 3], strict=True))
    while open_:  # hand out by weight until no source is above twice its size
        rest = 1.5 * sum(totals.values()) - sum(goals.values())
        level = rest / sum(open_.values())
        full = [s for s, w in open_.items() if w * level > 2 * totals[s]]
        goals |= {s: 2 * totals[s] for s in full} if full else {s: w * level for s, w in open_.items()}
        open_ = {s: w for s, w in open_.items() if s not in goals}
    for r in found:
        assert r.target == pytest.approx(goals[source[r.doc_id]])
    assert all(abs(taken[s] - goals[s]) <= 0.01 * totals[s] + 1 for s in goals)


def test_pipeline_stages_keep_columns_and_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = jobs.table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() <= docs.count()


def test_stages_tell_rows_with_repeated_and_null_ids_apart(spark, data_root):
    # Texts and passwords are made up for the test.
    ids = [7, 7, 7, None, None, None, 8, 9]
    texts = [f"{prose(50 + k, 40)} password=madeup{k}word" for k in range(7)] + [None]
    frame = spark.createDataFrame([(i, t, "en", "a", 1) for i, t in zip(ids, texts, strict=True)], DOCS)
    folder = f"{data_root}/sf0.001"
    hidden = corpus_pipeline.hide_secrets(spark, frame, folder).collect()
    assert Counter(r.doc_id for r in hidden) == Counter(ids)
    assert {r.text for r in hidden} == {t and re.sub("password=.*", "[SECRET]", t) for t in texts}

    twice = corpus_pipeline.drop_near_duplicates(spark, frame.union(frame), folder).collect()
    assert Counter(r.text for r in twice if r.text) == Counter(t for t in texts if t)
    mixed = Counter(r.text for r in corpus_pipeline.mix_sources(spark, frame, folder).collect())
    assert max(mixed.values()) <= 2 and sum(mixed.values()) >= 10 and any(mixed[t] for t in texts[3:6])

    docs = jobs.table(spark, folder, "documents").where("text is not null").dropDuplicates(["text"])
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    good = Counter(r.text for r in corpus_pipeline.drop_low_quality(spark, docs.union(nameless), folder).collect())
    assert set(good.values()) == {2} and len(good) < docs.count()


def test_words_encoded_apart_equal_whole_texts():
    texts = [
        "ΟΔΟΣ ΟΔΟΣ. Σ ς", "éa É", "İstanbul, K Å ﬁ ǅ", "ßẞ ŉ 각", "it's IT'S a.b a. . , ..", "\x01 a\x01b",
        "<|endoftext|> a<|endoftext|>", " a b\u00a0c\u3000d", "日本語。 한국어, 𝒜 Ａ", "٣ 12,5 ²a ª ⅷ", "x\x85y\x1cz\n\n", "",
        "Q" * 70 + " " + "q" * 70 + ". " + "q" * 70, None, "Σ aİ, b", "a\u0958. b", "J\u030c, (a). b", "i\u0307, É. É",
    ]
    path = tokenizer_path(jobs.TOKENIZER)
    assert encoder(path, True).encode(texts) == encoder(path, False).encode(texts)


def test_a_word_is_encoded_once_for_all_its_capitals_and_closing_marks():
    words = WordEncoder(tokenizer_path(jobs.TOKENIZER))
    before = set(words.known)
    words.encode(["Watching watching, WATCHING. Été été.", "watching\nété,"])
    assert set(words.known) - before == {"watching", "été"}


def test_loosely_alike_documents_seldom_share_a_bucket():
    rng = np.random.default_rng(4)
    sketch = near_duplicates.Sketch()

    def share_a_bucket(common: int, own: int, pairs: int = 400) -> float:
        both = [rng.integers(0, 2**64, common + 2 * own, np.uint64) for _ in range(pairs)]
        x, y = (sketch.band_keys(sketch.registers([s[cut] for s in both])) for cut in (slice(common + own), slice(own, None)))
        return (x == y).any(1).mean()

    assert share_a_bucket(60, 70) < 0.05  # 30 % of the members in common
    assert share_a_bucket(170, 15) == 1  # 85 %
