"""Documents drawn so that their n-grams come to resemble those of a target collection.

Words and word pairs are hashed into buckets.  How much commoner a bucket is in
the target than in the documents gives its gain, an array that every task scores
whole texts with.  A document's weight plus a random number of its own is its
score, and the highest scores are drawn.  The last of them is found by quickselect
across the cluster: random keys of the scored rows serve as pivots, and exact
counts of the rows before and up to each pivot narrow the search until a pivot is
the key sought.  Only the rows drawn are sorted and ranked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.llm.corpus import map_texts, store

PIVOTS = 16  # keys tried in a round of the selection
# Bytes of words: digits, lower-case letters and everything beyond ASCII; other bytes part them.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def features(text: str, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every word and of every two words in a row."""
    words = text.encode().translate(_WORD_BYTES).split()
    single = list(map(crc32, words))
    pairs = map(crc32, words[1:], map(crc32, repeat(b" "), single))
    return len(words), np.array([*single, *pairs], np.int64) % buckets


def _counted(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(features(text.as_py() or "", buckets)[1], minlength=buckets)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": found, "total": counts[found]})
    return run


def bucket_counts(docs: DataFrame, buckets: int, text_column: str = "text") -> np.ndarray:
    """How often each bucket occurs in all texts; the driver gets one row a bucket."""
    counted = docs.select(text_column).mapInArrow(_counted(buckets), "bucket bigint, total bigint")
    counts = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("total").alias("total")).collect():
        counts[row.bucket] = row.total
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares in target and source, rounded down."""
    top = (target + 1.0) * (source.sum() + len(source))
    bottom = (source + 1.0) * (target.sum() + len(target))
    return np.array([math.floor(1000 * math.log(a / b)) for a, b in zip(top.tolist(), bottom.tolist())], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id, `n_words`, `n_features` and `weight`, the mean gain of the features rounded down, or 0 without any."""
    def setup():
        def work(ids, texts):
            out = {id_column: ids, "n_words": [], "n_features": [], "weight": []}
            for text in texts:
                words, found = features(text, len(gain))
                out["n_words"].append(words)
                out["n_features"].append(len(found))
                out["weight"].append(int(gain[found].sum()) // len(found) if len(found) else 0)
            return out
        return work

    kind = docs.schema[id_column].dataType.simpleString()
    return map_texts(docs, f"`{id_column}` {kind}, n_words bigint, n_features bigint, weight bigint", setup, id_column, text_column)


def luck(id_column: str, seed: int) -> Column:
    """1000 times a Gumbel-distributed number that seed and id decide, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(share)))


def smallest_key(rows: DataFrame, key: str, count: int) -> tuple:
    """The count-th smallest value of a struct column, repeated values counted; rows must have as many.

    Every round reads the column once for a few random keys between the bounds so
    far and once for the exact counts around them.
    """
    kinds = [field.dataType for field in rows.schema[key].dataType.fields]
    names = rows.schema[key].dataType.names

    def value(pivot: tuple) -> Column:
        return F.struct(*(F.lit(part).cast(kind).alias(name) for part, kind, name in zip(pivot, kinds, names)))

    inside, turn = rows.select(key), 0
    while True:
        turn += 1
        found = inside.orderBy(F.xxhash64(key, F.lit(turn))).limit(PIVOTS).distinct().orderBy(key).collect()
        pivots = [tuple(row[0]) for row in found]
        counts = rows.agg(*(F.count_if(test) for pivot in pivots
                            for test in (F.col(key) < value(pivot), F.col(key) <= value(pivot)))).first()
        for pivot, before, upto in zip(pivots, counts[::2], counts[1::2], strict=True):
            if before >= count:
                inside = inside.where(F.col(key) < value(pivot))
                break
            if upto >= count:
                return pivot
            inside = inside.where(F.col(key) > value(pivot))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, buckets: int = 10_000, seed: int = 7,
             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, `n_words`, `n_features`, `weight`, `score`, `rank`.

    Of the documents with at least `min_words` words, `percent` in a hundred, rounded
    down, are drawn: those of the highest scores, ties going to the smaller id, a
    null id being the smallest.  `rank` numbers them from 1 in that order and is null
    for all others.  Repeated rows are drawn one by one.  A null text has no words.
    Both tables may be empty.
    """
    gain = gains(bucket_counts(docs, buckets, text_column), bucket_counts(target, buckets, text_column))
    scored = weigh(docs, gain, id_column, text_column).withColumn("score", F.col("weight") + luck(id_column, seed))
    scored = store(scored, "scored").withColumn("key", F.struct((-F.col("score")).alias("score"), F.col(id_column).alias("id")))
    eligible = F.col("n_words") >= min_words
    drawn = scored.where(eligible).count() * percent // 100
    columns = [id_column, "n_words", "n_features", "weight", "score"]
    if not drawn:
        return scored.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    last = smallest_key(scored.where(eligible), "key", drawn)
    kind = scored.schema["key"].dataType
    wins = eligible & (F.col("key") <= F.struct(*(F.lit(part).cast(field.dataType).alias(field.name)
                                                  for part, field in zip(last, kind.fields))))
    ranked = ranks(scored.where(wins), "key")
    # Of rows that repeat the last key, only as many as are missing are drawn.
    return scored.where(~wins).select(*columns, F.lit(None).cast("bigint").alias("rank")).unionAll(
        ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")))


def ranks(rows: DataFrame, key: str) -> DataFrame:
    """Number all rows from 1 in the order of a column, in a distributed sort; the new column is `rank`."""
    # A row's place holds its task in the upper bits and its position in the task's sorted rows in the lower 33.
    placed = store(rows.orderBy(key).withColumn("place", F.monotonically_increasing_id()), "sorted")
    task = F.shiftright("place", 33)
    sizes = {r.task: r.rows for r in placed.groupBy(task.alias("task")).agg(F.count("*").alias("rows")).collect()}
    starts, before = [], 0
    for own in sorted(sizes):
        starts.append((own, before))
        before += sizes[own]
    offsets = F.broadcast(rows.sparkSession.createDataFrame(starts, "task bigint, before bigint"))
    position = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn("task", task).join(offsets, "task").withColumn("rank", F.col("before") + position + 1)
