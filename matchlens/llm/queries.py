"""Corpus jobs over a folder of Parquet tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm import (html_text, language_id, language_model, packing, personal_data, piece_tokens, resampling, secret_scan,
                           simhash, toxicity, vector_links, whitening)
from matchlens.llm.corpus import fold_of, read_documents


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language; fold 1 of 3 is never learned from."""
    docs = read_documents(spark, root, ("doc_id", "text", "lang"))
    held_out = fold_of("doc_id", 3) == 1
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score",
                                                    "margin", "accepted")


def encode_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document with the 32k merge-type piece vocabulary."""
    return piece_tokens.round_trip(read_documents(spark, root), vocabulary("piece_bpe_32k.model"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens, each document closed by id 2."""
    return packing.pack(read_documents(spark, root), vocabulary("byte_bpe_50k.tiktoken"), end_id=2, capacity=1024)


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's toxicity; fold 0 of 5 is never learned from."""
    docs = read_documents(spark, root, ("doc_id", "text", "lang"))
    held_out = fold_of("doc_id", 5) == 0
    model = toxicity.train(docs, spark.read.parquet(f"{root.rstrip('/')}/labels.parquet").where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Find secrets in every document."""
    docs = read_documents(spark, root)
    return secret_scan.scan(docs, secret_scan.train(docs))


def link_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose fingerprints over 4-word shingles differ in at most 4 bits."""
    return simhash.near_duplicates(read_documents(spark, root), shingle_words=4, max_bits=4)


def score_language_model(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a language model of all documents outside fold 2 of 7."""
    docs = read_documents(spark, root)
    held_out = fold_of("doc_id", 7) == 2
    model, rare = language_model.train(docs.where(~held_out))
    scored = language_model.score(docs, model, rare, counted=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def link_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Link embeddings of one label at a cosine of at least 0.98."""
    return vector_links.near_duplicates(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"), cosine=0.98)


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers in every document.

    The counts and the digest are of the fixed patterns' matches; `spans` lists the
    numbers found beside them too.
    """
    docs = read_documents(spark, root)
    found = personal_data.find(docs, personal_data.train(spark))
    counts = [personal_data.count_of("base_spans", k).alias(f"n_{kind}") for k, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.written("base_spans"), 256).alias("base_sha256"),
                        personal_data.written("all_spans").alias("spans"))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Whiten all embeddings along their four main components: one row per vector and component.

    `deviation` is the exact squared distance from the mean times the squared number
    of distinct vectors, and null where that doesn't fit.
    """
    vectors = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")
    model = whitening.fit(vectors, steps=256, components=4)
    gaps = F.zip_with("x", F.lit(list(model.sums)).cast("array<bigint>"),
                      lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(model.count).cast("bigint")), total))
    deviation = F.aggregate(gaps, F.lit(0).cast("bigint"), lambda done, gap: F.try_add(done, F.try_multiply(gap, gap)))
    shares = F.lit([float(v / model.total) if model.total else None for v in model.variances]).cast("array<double>")
    rows = whitening.whiten(vectors, model).select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("bigint").alias("n"), "deviation",
                       "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def extract_page_text(spark: SparkSession, root: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = spark.read.parquet(f"{root.rstrip('/')}/pages.parquet").select(F.struct("page_id", "url").alias("page"), "html")
    return html_text.extract(pages, id_column="page").select("page.*", "text", F.length("text").cast("bigint").alias("n_chars"))


def resample_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw a quarter of the documents so that they resemble the benchmark texts."""
    benchmark = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    return resampling.resample(read_documents(spark, root), benchmark, percent=25, min_words=20, seed=7).select(
        "doc_id", "n_features", "weight", "score", "rank")
