"""Corpus operators against brute force, the original libraries and odd rows; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from matchlens.llm import (language_id, language_model, packing, personal_data, piece_tokens, queries, secret_scan,
                           simhash, toxicity, vector_links, version_sketch)

SYLLABLES = "ka to mi re no su la ve di po".split()


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)

    def words(n):
        return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(n))
    base = [words(draw.randint(5, 120)) for _ in range(60)]
    near = [text + " " + words(1) for text in base[:20]]
    return [*base, *near, *base[:5], None, "", " \n", "é" * 3000, "x", "Call +1 (265) 555-5428, a.b@mail.example.com"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, text, "extra") for i, text in enumerate(texts)], "doc_id bigint, text string, score string").repartition(3)


def test_near_duplicates_equal_brute_force(docs, texts):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs, 4, 4).collect()}
    bits = [simhash.fingerprint(text or "", 4) for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (bits[i] ^ bits[j]).bit_count() <= 4) for i in range(len(texts))]
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{b:016x}" for b in bits]


def test_chains_keep_every_close_pair():
    draw = np.random.default_rng(2)
    one = draw.integers(0, 1 << 63, dtype=np.uint64)
    others = np.array([one ^ np.uint64(sum(1 << int(b) for b in draw.choice(64, k, replace=False))) for k in range(1, 9) for _ in range(50)])
    found = set(np.concatenate([simhash.near(one, others, turn, 4) for turn in range(0, 10, 2)]).tolist())
    assert found == set(np.flatnonzero(np.bitwise_count(others ^ one) <= 4).tolist())


def test_pieces_equal_the_library(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        tokenizer = piece_tokens.PieceTokenizer(f.read())
    odd = ["", " ", "  a  b ", "▁a▁", "日本 😀\n\t", "a\x00b", "<s></s><0x41>", "aaaa" * 80, "﻿é", " " * 50 + "x"]
    for text in [*odd, *filter(None, texts)]:
        ids = library.encode(text)
        assert tokenizer.encode(text) == ids
        assert tokenizer.decode(ids) == library.decode(ids)


def test_batches_equal_the_library(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        tokenizer = piece_tokens.PieceTokenizer(f.read())
    batch = [*filter(None, texts), "日本語" * 500]
    for _ in range(2):
        for text, (ids, decoded) in zip(batch, tokenizer.encode_batch(batch), strict=True):
            assert ids == ",".join(map(str, library.encode(text))) and decoded == library.decode(library.encode(text))


def test_secrets_apart_from_fixed_matches_equal_brute_force():
    draw = random.Random(7)
    for _ in range(300):
        base = sorted((a, 0, a + draw.randint(1, 9)) for a in draw.choices(range(60), k=draw.randint(0, 8)))
        more = [(a, 3, a + draw.randint(1, 5)) for a in range(0, 60, 6)]
        assert secret_scan.apart_from(base, more) == [s for s in more if not any(s[0] < b[2] and b[0] < s[2] for b in base)]


def test_packing_places_every_piece_once(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = packing.pack(docs, path, end_id=2, capacity=64, with_ids=True).collect()
    sequences = {}
    for r in rows:
        assert r.length == len(r.ids) <= 64
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 64
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    assert len(sequences) <= 1.05 * -(-sum(r.length for r in rows) // 64) + 1


def test_packed_ids_equal_the_whole_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    rows = ["one<|endoftext|>two", "a" + " " * 1_200_000 + "b", "plain  text"]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")
    library, got = tokenizers.Tokenizer.from_file(path + ".json"), {}
    for r in packing.pack(table, path + ".tiktoken", end_id=2, with_ids=True).orderBy("doc_id", "piece").collect():
        got.setdefault(r.doc_id, []).extend(r.ids)
    assert got == {i: [*library.encode(text, add_special_tokens=False).ids, 2] for i, text in enumerate(rows)}


def test_one_row_of_repeated_and_null_ids_stays(spark):
    same, other = "ka to mi re no su la ve di po " * 3, "gorth brunk zwelp trask flim norv dask " * 3
    table = spark.createDataFrame([(1, same), (1, same), (2, same), (None, other), (None, other)], "doc_id bigint, text string")
    table = table.selectExpr("*", "'x' AS number", "'y' AS component_id")
    kept = corpus_pipeline.drop_near_duplicates(spark, table, "").collect()
    assert len(kept) == 2
    assert {tuple(r) for r in kept} == {(None, other, "x", "y"), (1, same, "x", "y")}


def test_language_of_long_documents_is_learned(spark):
    rows = [(i, "mire nosu lave " * 20, "x") for i in range(20)] + [(100 + i, "gorth brunk zwelp " * 400, "y") for i in range(20)]
    table = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    assert set(language_id.train(table).dictionaries) == {"x", "y"}


def test_language_model_base_score_is_exact(docs, texts):
    model, rare = language_model.train(docs, max_frequent=20)
    got = {r.doc_id: r for r in language_model.score(docs, model, rare).collect()}
    words = [[*(text or "").encode().lower().split(), 0] for text in texts]
    counts = {w: sum(ws.count(w) for ws in words) for ws in words for w in ws}
    total = sum(map(len, words))
    for i, ws in enumerate(words):
        expected = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        assert got[i].base_score == pytest.approx(expected)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), len(ws), total)
        assert got[i].score <= 0


def test_language_model_scores_are_the_same_with_a_joined_filter(docs):
    def scores(**options):
        model, rare = language_model.train(docs, **options)
        assert (model.counts is None) == bool(options)
        return sorted(map(tuple, language_model.score(docs, model, rare).drop("base_score").collect()))
    broadcast, joined = scores(), scores(max_bytes=0)
    assert [r[:-1] for r in joined] == [r[:-1] for r in broadcast]
    assert [r[-1] for r in joined] == pytest.approx([r[-1] for r in broadcast])


def test_joined_filter_answers_once_for_each_group_of_segments(docs, monkeypatch):
    monkeypatch.setattr(language_model, "SEGMENT_CHARS", 16)
    model, _ = language_model.train(docs)
    assert model.segment_bits > 8
    block = docs.coalesce(1).select(F.lit(0).cast("bigint").alias("block"), "text")
    answers = language_model.look_up(block, model.segments, model.segment_bits).collect()
    assert 0 < len(answers) <= 64
    for row in answers:
        assert model.counts.levels(np.frombuffer(row["keys"], np.uint64)).tolist() == list(row["levels"])


def test_language_model_fits_its_weights_on_every_counted_text(spark):
    # Made-up texts: words of one group follow each other, and a few frequent words follow anything.
    rng = np.random.default_rng(2)
    texts = [" ".join(f"w{g}_{i}" if i else f"the{rng.integers(3)}" for i in rng.integers(0, 4, 12)) for g in rng.integers(0, 40, 900)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    model, _ = language_model.train(table)
    tokens = [language_model.hashed_tokens(text) for text in texts]
    codes = spark.createDataFrame([(bytearray(model.codes([t]).tobytes()),) for t in tokens], "codes binary")

    before, share, word = [], [], []
    for text in tokens:
        pairs = language_model.pair_keys(text)
        own = np.array([(pairs == p).sum() for p in pairs])
        first = model.counts.levels(np.append(language_model.END, text[:-1]))
        others = np.maximum(language_model.LEAST[model.counts.levels(pairs)] - own, 0)
        others = np.array([language_model.LEAST[np.abs(language_model.LEAST - n - 0.1).argmin()] for n in others])
        before.append(first)
        share.append(np.minimum(others / np.maximum(language_model.MIDDLE[first], 1), 1))
        word.append((language_model.MIDDLE[model.counts.levels(text)] + 1) / (model.tokens + model.vocabulary + 1))
    before, share, word = map(np.concatenate, (before, share, word))
    expected = np.full(len(language_model.LEAST), 0.1)
    for _ in range(30):
        mixed = expected[before] * share
        part = mixed / (mixed + (1 - expected[before]) * word)
        expected = np.array([(part[before == i].sum() + 0.1) / ((before == i).sum() + 2) for i in range(len(expected))])
    assert model.fitted_weights(codes) == pytest.approx(expected)


def test_language_model_reads_counts_back(spark, docs, texts):
    model, _ = language_model.train(docs)
    tokens = [language_model.hashed_tokens(text or "") for text in texts]
    for parts in (tokens, list(map(language_model.pair_keys, tokens))):
        keys, counts = np.unique(np.concatenate(parts), return_counts=True)
        expected = np.searchsorted(language_model.LEAST, counts, "right") - 1
        found = model.counts.levels(keys)
        assert (found >= expected).all() and (found == expected).mean() > 0.98
    unseen = np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64)
    assert (model.counts.levels(unseen) > 0).mean() < 0.02
    empty, rare = language_model.train(docs.limit(0))
    assert language_model.score(docs.limit(3), empty, rare).count() == 3


def test_personal_data_is_found_and_redacted(spark, docs, texts):
    judge = personal_data.train(spark)
    got = {r.doc_id: r for r in personal_data.redact(docs, judge).collect()}
    assert got[len(texts) - 1].text == "Call [PHONE], [EMAIL]"
    assert all(got[i].text == text for i, text in enumerate(texts[:-1]))
    odd = spark.createDataFrame([(0, "é 1.2.3.4.5.6.7.8 4111 1111 1111 1111 a@b.c_d@e.f 1.2.3.999")], "doc_id int, text string")
    spans = personal_data.find(odd, None).select(personal_data.written("all_spans")).first()[0]
    assert spans == "ip:2:9,ip:10:17,email:38:43,email:43:49"


def test_numbers_without_marks_are_found(spark):
    # All numbers are made up for the test.
    rows = ["Ask (337) 555-7349 today", "Ask 337.555.7349 today", "both 337-555-7349 415-555-0182 work", "three 337-555-7349 415-555-0182 212-555-0147",
            "since 2024-10-12 it is", "order 30718824 came", "in 1990 1995 2001 too", "paid 12.345.678 for it"]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")
    named = table.selectExpr("*", "1 AS more", "2 AS base_spans", "3 AS row")
    redacted = personal_data.redact(named, personal_data.train(spark)).collect()
    assert {tuple(r)[2:] for r in redacted} == {(1, 2, 3)}
    got = {r.doc_id: r.text for r in redacted}
    assert [got[i] for i in range(4)] == ["Ask [PHONE] today", "Ask [PHONE] today", "both [PHONE] [PHONE] work", "three [PHONE] [PHONE] [PHONE]"]
    assert [got[i] for i in range(4, 8)] == rows[4:]


def test_personal_data_counts_are_of_fixed_patterns(spark, tmp_path):
    # All numbers are made up for the test.
    rows = ["Ask (337) 555-7349 today", "Ask +1 (265) 555-5428 or 337.555.7349", None]
    spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.find_personal_data(spark, str(tmp_path)).collect()}
    assert [got[i].n_phone for i in range(3)] == [0, 1, 0]
    assert [got[i].spans for i in range(3)] == ["phone:4:18", "phone:4:21,phone:25:37", ""]
    assert [got[i].base_sha256 for i in range(3)] == [hashlib.sha256(base).hexdigest() for base in (b"", b"phone:4:21", b"")]


def test_versions_give_back_their_difference(spark):
    rows = [("a\nb\nc", "a\nb\nd"), ("", ""), ("a", ""), ("\n".join(map(str, range(200))), "\n".join(map(str, range(100, 300)))), (None, "x\nx")]
    table = spark.createDataFrame(rows, "a string, b string").select(*(version_sketch.digests(c).alias(c) for c in ("a", "b")))
    got = [r[0] for r in table.select(version_sketch.likeness(table.a, table.b)).collect()]
    assert got == pytest.approx([0.5, 1.0, 0.0, 1 / 3, 0.0])


def test_likeness_recovers_the_difference_once(spark):
    rows = [([1, 2], [2, 3]), ([1, 1], [1]), ([1, 1], []), ([1, None], [1]), (None, [1]), (None, None), ([], [])]
    table = spark.createDataFrame(rows, "a array<bigint>, b array<bigint>")

    def hashes(column):
        return table.select(column)._jdf.queryExecution().optimizedPlan().toString().count("xxhash64")
    assert hashes(version_sketch.likeness(table.a, table.b)) == hashes(version_sketch.difference(table.a, table.b)) > 0
    assert [r[0] for r in table.select(version_sketch.likeness(table.a, table.b)).collect()] == [
        pytest.approx(1 / 3), 0.5, None, 1.0, None, None, 1.0]


def test_half_kept_texts_share_paragraphs(spark):
    draw = random.Random(8)

    def text(n, ends):
        return "".join(draw.choices("abcdefgh " + ends, k=n))
    rows = []
    for ends in ("", ".", "\n", ". \n"):
        for n in (301, 302, 450, 1000, 30_000):
            one = text(n, ends)
            rows.append((one, one[:n - n // 2] + text(n // 2, ends)))
    table = spark.createDataFrame(rows, "a string, b string").select("a", "b", *(version_sketch.digests(F.col(c)).alias("d" + c) for c in "ab"))
    for r in table.withColumn("likeness", version_sketch.likeness(F.col("da"), F.col("db"))).collect():
        one, other = set(r.da), set(r.db)
        assert r.likeness == pytest.approx(len(one & other) / len(one | other)) and r.likeness > 0


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(40, 8))
    rows = np.concatenate([base, base[:15] + draw.normal(size=(15, 8)) * 0.05, base[:5], base[:1] * 3])
    labels = [i % 2 for i in range(len(rows))]
    table = [(i, row.tolist(), label) for i, (row, label) in enumerate(zip(rows, labels))]
    odd = [(100, None, 1), (101, [0.0] * 8, 1), (102, [float("nan")] * 8, 1), (103, rows[0].tolist(), None), (104, [1.0, None], 1)]
    got = {r.vec_id: r for r in vector_links.near_duplicates(
        spark.createDataFrame(table + odd, "vec_id bigint, embedding array<double>, label int")).collect()}
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    close = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels)
    assert [got[i].n_links for i in range(len(rows))] == (close.sum(1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(100, 105))


def test_secrets_are_found(spark, docs):
    assert secret_scan.train(docs).threshold >= 0.3
    draw = random.Random(5)
    ordinary = ["".join(draw.choices(SYLLABLES, k=draw.randint(2, 8))) for _ in range(4000)]
    made_up = ["".join(draw.choices(secret_scan.ALPHABET, k=30)) for _ in range(1000)]
    model = secret_scan.fit(made_up, ordinary)
    rows = [(0, "token = 'abcdef012345' é AKIA" + "Z9" * 8), (1, "see kQ7x-9ZpL2vR8tYw4NbJ6mHs now"), (2, "tokami renosula vedipotokamirenosula"), (3, None)]
    got = {r.doc_id: r for r in secret_scan.scan(spark.createDataFrame(rows, "doc_id int, text string"), model).collect()}
    assert got[0].spans == "assign:0:21,access:25:45"
    assert got[1].spans == "random:4:28"
    assert got[2].spans == got[3].spans == ""


def test_keys_in_the_training_texts_are_found(spark):
    draw = random.Random(6)
    keys = ["".join(draw.choices(secret_scan.ALPHABET[:62], k=32)) for _ in range(200)]  # made up for the test
    words = ["".join(draw.choices(SYLLABLES, k=draw.randint(2, 9))) for _ in range(3000)]
    rows = [(i, " ".join([*draw.choices(words, k=40), key, "=" * 30, *draw.choices(words, k=40)])) for i, key in enumerate(keys)]
    table = spark.createDataFrame(rows, "doc_id int, text string")
    got = {r.doc_id: r.spans for r in secret_scan.scan(table, secret_scan.train(table)).collect()}
    right = sum(got[i] == f"random:{text.index(keys[i])}:{text.index(keys[i]) + 32}" for i, text in rows)
    assert right >= 198


def test_classifiers_learn(spark):
    draw = random.Random(3)
    rows = []
    for i in range(400):
        lang = "xy"[i % 2]
        words = draw.choices(["mire", "nosu", "lave"] if lang == "x" else ["gorth", "brunk", "zwelp"], k=30)
        rows.append((i, " ".join([*words, *["scoundrel"] * (i % 5 == 0)]), lang, int(i % 5 == 0)))
    table = spark.createDataFrame(rows + [(900, None, "x", 0), (901, "12 !", None, None)], "doc_id int, text string, lang string, toxic int")
    langs = {r.doc_id: r.lang_pred for r in language_id.identify(table, language_id.train(table)).collect()}
    assert all(langs[i] == lang for i, _, lang, _ in rows) and langs[900] == langs[901] == "und"
    scored = {r.doc_id: r.predicted for r in toxicity.score(table, toxicity.train(table, table)).collect()}
    assert sum(scored[i] != toxic for i, _, _, toxic in rows) <= 4
    assert not language_id.identify(table.limit(0), language_id.train(table.limit(0))).count()
