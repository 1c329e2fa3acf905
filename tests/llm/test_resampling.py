"""Importance resampling against a plain version over all rows; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from matchlens.llm import resampling


def _found(text, buckets):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [zlib.crc32(f.encode()) % buckets for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def _drawn(docs, target, percent, min_words, buckets):
    source, wanted = (Counter(b for text in texts for b in _found(text, buckets)[1]) for texts in ([t for _, t in docs], target))
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + buckets) / ((source[b] + 1) * (wanted.total() + buckets))))
            for b in range(buckets)]
    out = []
    for doc, text in docs:
        words, found = _found(text, buckets)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append([doc, words, len(found), weight, score, None])
    best = sorted((r for r in out if r[1] >= min_words), key=lambda r: (-r[4], r[0] is not None, r[0]))
    for rank, row in enumerate(best[:len(best) * percent // 100], 1):
        row[5] = rank
    return out


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((v is not None, v) for v in r))


def test_draw_equals_plain_version(spark):
    draw = random.Random(8)
    words = ["Ähre", "b2", "CAT", "dog", "été", "fox-trot", "g", "日本"]

    def text(n):
        return "".join(draw.choice(words) + draw.choice([" ", ", ", "\n", "_"]) for _ in range(n))
    docs = [(i, text(draw.randint(0, 40))) for i in range(700)]
    docs += [(None, text(30)), (900, None), (901, ""), (902, text(20_000))] + [docs[5]] * 3 + [(903, "cat dog " * 20)] * 60
    target = ["cat dog fox", None, "CAT dog"] * 5
    table = spark.createDataFrame([(*row, 1) for row in docs], "doc_id int, text string, score int").repartition(5)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (25, 90):
        got = resampling.resample(table, goal, percent, min_words=10, buckets=50)
        assert _sorted(got.collect()) == _sorted(_drawn(docs, target, percent, 10, 50))


def test_empty_tables_and_short_texts(spark):
    table = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id int, text string")
    assert [r["rank"] for r in resampling.resample(table, table.limit(0)).collect()] == [None, None]
    assert not resampling.resample(table.limit(0), table).count()


def test_selection_finds_every_key(spark):
    draw = random.Random(9)
    values = [(draw.randint(0, 9), draw.randint(0, 30)) for _ in range(300)]
    rows = spark.createDataFrame(values, "a int, b int").select(F.struct("a", "b").alias("key")).repartition(3).cache()
    for count in (1, 2, 150, 299, 300):
        assert resampling.smallest_key(rows, "key", count) == sorted(values)[count - 1]
