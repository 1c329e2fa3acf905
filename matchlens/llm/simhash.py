"""Near-duplicate groups by 64-bit similarity fingerprints.

Each fingerprint bit is the majority of that bit over the hashes of all word
shingles.  Fingerprints of few differing bits are found by the pigeonring
principle: cut into segments on a ring, two fingerprints that differ in at most
d bits have a segment from which every chain of consecutive segments stays within
its proportional share of d.  With more segments than d, the first segment of that
chain is equal and the next differs in at most one bit, so one of its halves is
equal too.  Fingerprints are grouped by that key, chains are followed within a
group while they stay in budget, and only survivors get the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.components import components
from matchlens.llm.corpus import map_texts, store

BITS = 64
SEED = 42
# Fingerprints of one key compared in one task; a larger group is cut into blocks.
BLOCK = 20_000


def fingerprint(text: str, shingle_words: int) -> int:
    """Majority bits over the XXH64 of all shingles of lower-cased words; a text without words gives 0."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, k = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1)[:len(words) - k + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b - 1], SEED) for a, b in zip(starts, ends[k - 1:].tolist(), strict=True)),
                         np.uint64, len(starts))
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Id and signed 64-bit `bits` of every document; a null text is taken as empty."""
    def setup():
        def work(ids, texts):
            found = np.array([fingerprint(text, shingle_words) for text in texts], np.uint64)
            return {id_column: ids, "bits": found.view(np.int64)}
        return work

    kind = docs.schema[id_column].dataType.simpleString()
    return map_texts(docs, f"`{id_column}` {kind}, bits bigint", setup, id_column, text_column)


def segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of max_bits + 1 segments that cover all bits."""
    edges = np.linspace(0, BITS, max_bits + 2).astype(int).tolist()
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _mask(first: int, width: int) -> int:
    return ((1 << width) - 1) << first


def _keys(bits, max_bits: int):
    """The keys (segment * 2 + half, masked bits) under which a fingerprint meets its neighbours."""
    ring = segments(max_bits)
    keys = []
    for i, segment in enumerate(ring):
        first, width = ring[(i + 1) % len(ring)]
        for half, part in enumerate(((first, width // 2), (first + width // 2, width - width // 2))):
            mask = _mask(*segment) | _mask(*part)
            keys.append(F.struct(F.lit(2 * i + half).alias("turn"),
                                 bits.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)).alias("value")))
    return F.array(*keys)


def near(one: np.uint64, others: np.ndarray, turn: int, max_bits: int) -> np.ndarray:
    """Positions in `others` within `max_bits` of `one`, chains from segment turn // 2 checked first."""
    ring = segments(max_bits)
    left = np.arange(len(others))
    difference = others ^ one
    mask = 0
    for length in range(1, len(ring) + 1):
        mask |= _mask(*ring[(turn // 2 + length - 1) % len(ring)])
        budget = length * max_bits // len(ring)
        kept = np.bitwise_count(difference & np.uint64(mask)) <= budget
        left, difference = left[kept], difference[kept]
        if not len(left):
            break
    return left[np.bitwise_count(difference) <= max_bits]


def group_links(values: np.ndarray, turn: int, max_bits: int) -> list[tuple[int, int]]:
    """Links that join what is connected among `values`: each found value with the first of its group.

    The search walks outwards from a value and compares only with values not yet
    reached, so a dense group costs little more than one pass and gives no more
    links than it has values.
    """
    rest, links = values, []
    while len(rest) > 1:
        root, waiting, rest = rest[0], [rest[0]], rest[1:]
        while waiting and len(rest):
            found = near(waiting.pop(), rest, turn, max_bits)
            if len(found):
                reached = rest[found]
                rest = np.delete(rest, found)
                waiting.extend(reached)
                links.extend((root, value) for value in reached)
    return links


def _links_of_groups(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = batch.column(0).to_pylist()
            groups = batch.column(1)
            links = [pair for turn, group in zip(turns, groups, strict=True)
                     for pair in group_links(group.values.to_numpy(zero_copy_only=False).view(np.uint64), turn, max_bits)]
            ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_pydict({"a": ends[:, 0].copy(), "b": ends[:, 1].copy()})
    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: id, `fingerprint` (16 hex digits), `component_id`.

    `component_id` is the smallest id reachable over links between fingerprints of
    at most `max_bits` differing bits, the document itself included.  Texts
    without words share fingerprint 0 and are linked like any other.  Equal
    fingerprints are compared once, however many documents have them.
    """
    marked = store(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    distinct = marked.groupBy("bits").agg(F.min(id_column).alias("low"))
    keyed = distinct.select("bits", F.explode(_keys(F.col("bits"), max_bits)).alias("key")).select("bits", "key.*")
    keyed = store(keyed, "keys")
    # Groups above BLOCK are dealt in pairs of blocks, each pair to its own task.
    large = (keyed.groupBy("turn", "value").count().where(F.col("count") > BLOCK)
             .select("turn", "value", F.ceil(F.col("count") / (BLOCK // 2)).cast("int").alias("blocks")))
    dealt = keyed.join(large, ["turn", "value"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    groups = (dealt.select("turn", "value", "bits", F.explode(pairs).alias("pair"))
              .groupBy("turn", "value", "pair").agg(F.collect_list("bits").alias("group")).where(F.size("group") > 1))
    links = groups.select("turn", "group").mapInArrow(_links_of_groups(max_bits), "a bigint, b bigint")
    linked = components(links)
    # A component's id is the least document id over its fingerprints.
    named = distinct.join(linked, distinct.bits == linked.node, "left").select(
        "bits", "low", F.coalesce("component", "bits").alias("component"))
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    by_bits = named.join(lowest, "component").select("bits", "component_id")
    return marked.join(by_bits, "bits").select(
        id_column, F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
