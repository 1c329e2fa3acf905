"""Prepares a folder's documents for language-model training, stage by stage.

Toxic documents and those without a clear language go, one document of each group
of near-duplicates stays, personal data is redacted, and what is left is packed
into training sequences.  Every stage but the last returns rows with the columns
of its input.  Null texts count as empty; an empty table passes through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm import language_id, packing, personal_data, simhash, toxicity
from matchlens.llm.corpus import store
from matchlens.llm.queries import vocabulary


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the folder's labels, finds toxic."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those between two languages."""
    return language_id.keep_identified(docs, language_id.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: that of the smallest id, null being the largest.

    Rows are told apart by a number of their own, as ids may be repeated or null.
    """
    rows = store(docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*docs.columns).alias("row")), "numbered")
    groups = simhash.near_duplicates(rows.select(F.col("number").alias("doc_id"), "row.text"), shingle_words=4, max_bits=4)
    groups = groups.select(F.col("doc_id").alias("number"), "component_id").join(rows.select("number", "row.doc_id"), "number")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "number"))["number"]
    kept = groups.groupBy("component_id").agg(first.alias("number")).select("number")
    return rows.join(kept, "number", "left_semi").select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return personal_data.redact(docs, personal_data.train(spark)).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 1,024 tokens, ids included."""
    return packing.pack(docs, vocabulary("byte_bpe_50k.tiktoken"), end_id=2, capacity=1024, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", keep_identified),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's rows are stored before the next reads them."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
