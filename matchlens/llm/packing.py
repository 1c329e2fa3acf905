"""Best-fit packing of token sequences, planned over a histogram of lengths.

Documents are tokenized once and cut into pieces no longer than a sequence.
Only the number of pieces of each length goes into the plan, so planning costs
the same for any number of documents.  The plan says which slots the pieces of
a length take, by their rank within that length; pieces find their slots by a
join on length and rank.
"""

from __future__ import annotations

import base64
import json
import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.llm.corpus import map_texts, store

# Splits a text before byte-pair merging: contractions, words, numbers, symbols and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# tiktoken's stack overflows on white space of about a million characters.
LONG_SPACE = 10_000


def plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over counts of lengths.

    Returns runs (length, first rank, count, first sequence, offset): pieces of
    that length with ranks from `first rank` on go to consecutive sequences from
    `first sequence` on, each at `offset`.  Each run closes a length or a group of
    equally filled sequences, so there are fewer than capacity² / 2 runs.
    """
    runs = []
    groups: dict[int, list[tuple[int, int]]] = defaultdict(list)  # (first sequence, count) by room left
    rooms: list[int] = []  # the keys of groups, sorted
    sequences = 0

    def add(room: int, first: int, count: int) -> None:
        if room not in groups:
            insort(rooms, room)
        groups[room].append((first, count))

    for length in sorted(histogram, reverse=True):
        placed = 0
        while placed < histogram[length]:
            rest = histogram[length] - placed
            at = bisect_left(rooms, length)
            if at == len(rooms):
                new = -(-rest // (capacity // length))
                add(capacity, sequences, new)
                sequences += new
                at = bisect_left(rooms, length)
            room = rooms[at]
            first, count = groups[room].pop()
            taken = min(rest, count)
            if taken < count:
                groups[room].append((first + taken, count - taken))
            if not groups[room]:
                del groups[room], rooms[at]
            runs.append((length, placed, taken, first, capacity - room))
            placed += taken
            if room > length:
                add(room - length, first, taken)
    return runs


def tokenize(docs: DataFrame, ranks_file: str, end_id: int, capacity: int = 1024,
             id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """Pieces of every document's ids, closed by `end_id`, and each piece's rank among equal lengths of its task.

    `ranks_file` lists a byte-level vocabulary, one base64 token and its rank a
    line; a JSON file of the same name beside it holds the whole tokenizer, which
    encodes the texts with added tokens or very long white space.  A document of more than `capacity` ids is cut from its end, so only its
    first piece may be shorter.  A null or empty text is `end_id` alone.
    """
    with open(ranks_file, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())
    whole = docs.sparkSession.sparkContext.broadcast(Path(ranks_file).with_suffix(".json").read_text("utf-8"))
    added = [re.escape(token["content"]) for token in json.loads(whole.value)["added_tokens"]]
    special = "|".join([*added, rf"\s{{{LONG_SPACE}}}"])

    def setup():
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.value.splitlines())}
        encode = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        is_special, tokenizer = re.compile(special).search, cache(lambda: tokenizers.Tokenizer.from_str(whole.value))
        seen, task = np.zeros(capacity + 1, dtype=np.int64), TaskContext.get().partitionId()

        def work(doc_ids, texts):
            out = defaultdict(list)
            for doc, text in zip(doc_ids, texts, strict=True):
                own_ids = tokenizer().encode(text, add_special_tokens=False).ids if is_special(text) else encode(text)
                ids = np.array([*own_ids, end_id], dtype="<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity) if piece else 0
                    own = ids[start:end]
                    for name, value in (("doc", doc), ("piece", piece), ("start", start), ("length", len(own)),
                                        ("ids_crc32", zlib.crc32(own.tobytes())), ("task", task),
                                        ("task_rank", int(seen[len(own)]))):
                        out[name].append(value)
                    if with_ids:
                        out["ids"].append(own.tolist())
                    seen[len(own)] += 1
            out[id_column] = out.pop("doc")
            return out
        return work

    kind = docs.schema[id_column].dataType.simpleString()
    schema = (f"`{id_column}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, task int, "
              "task_rank bigint" + ", ids array<bigint>" * with_ids)
    return map_texts(docs, schema, setup, id_column, text_column)


def pack(docs: DataFrame, ranks_file: str, end_id: int = 2, capacity: int = 1024,
         id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece: id, `piece`, `start`, `length`, `ids_crc32`, `sequence_id`, `offset`, and `ids` on request.

    Sequences hold up to `capacity` ids without gaps.  Repeated rows are packed
    as often as they occur; an empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = store(tokenize(docs, ranks_file, end_id, capacity, id_column, text_column, with_ids), "pieces")
    counts = pieces.groupBy("task", "length").count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("task", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    histogram = {r.length: r.total for r in counts.groupBy("length").agg(F.sum("count").alias("total")).collect()}
    slots = spark.createDataFrame(plan(histogram, capacity),
                                  "length bigint, first_rank bigint, count bigint, first_sequence bigint, offset bigint")
    rank = F.col("base") + F.col("task_rank")
    # The plan has a size bound of its own (see plan), whatever the number of documents.
    placed = (pieces.join(bases, ["task", "length"]).withColumn("rank", rank).join(F.broadcast(slots), "length")
              .where("rank >= first_rank and rank < first_rank + count"))
    return placed.select(id_column, "piece", "start", "length", "ids_crc32",
                         (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
                         "offset", *["ids"] * with_ids)
