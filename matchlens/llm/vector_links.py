"""Near-duplicate embeddings by product quantisation.

Vectors of length one lie in coarse inverted lists and carry a short code of
their residual and the length of what the code misses.  Every vector searches its
own list and all lists that can hold a vector close enough, ranks their members
by table look-up distances between itself and the codes, and compares the rest by
exact cosine.  Both bounds follow from the triangle inequality, so no link is
lost to the index, whatever sample it was fitted on.  Equal vectors are searched
once and counted as often as they occur.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.components import components
from matchlens.llm.corpus import sampled, store

# Members and searching vectors of a list compared in one task; longer lists are cut into blocks.
BLOCK = 4096
CODEWORDS = 16


def k_means(rows: np.ndarray, k: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """Centres of k groups; fewer rows than groups give one centre a row."""
    centres = rows[np.random.default_rng(seed).permutation(len(rows))[:k]].copy()
    for _ in range(rounds):
        own = nearest(rows, centres)
        counts = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def squared_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((rows**2).sum(1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(1), 0)


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([squared_distances(rows[i:i + 4096], centres).argmin(1) for i in range(0, len(rows), 4096)])


@dataclass(frozen=True)
class VectorIndex:
    """Coarse centres and, for each slice of the dimensions, the codewords of residuals."""

    centres: np.ndarray
    slices: list[slice]
    codewords: list[np.ndarray]

    @classmethod
    def fit(cls, rows: np.ndarray, lists: int) -> VectorIndex:
        centres = k_means(rows, lists)
        rest = rows - centres[nearest(rows, centres)]
        edges = np.linspace(0, rows.shape[1], min(8, rows.shape[1]) + 1).astype(int)
        slices = [slice(a, b) for a, b in zip(edges, edges[1:])]
        return cls(centres, slices, [k_means(rest[:, s], CODEWORDS) for s in slices])

    def encode(self, rows: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """List, code and missed length of every row, and the lists that may hold a row within `radius`."""
        distances = squared_distances(rows, self.centres)
        own = distances.argmin(1)
        rest = rows - self.centres[own]
        codes = np.stack([squared_distances(rest[:, s], words).argmin(1)
                          for s, words in zip(self.slices, self.codewords, strict=True)], 1)
        missed = np.linalg.norm(rest - self.decode(codes), axis=1)
        # A row of another list lies beyond the plane halfway between both centres.
        apart = np.sqrt(squared_distances(self.centres, self.centres))[own]
        reach = distances - distances[np.arange(len(rows)), own][:, None] <= 2 * radius * apart + 1e-9
        reach[np.arange(len(rows)), own] = True
        return own, codes.astype(np.uint8), missed, [np.flatnonzero(row) for row in reach]

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([words[codes[:, j]] for j, words in enumerate(self.codewords)], 1)

    def approximate(self, rows: np.ndarray, number: int, codes: np.ndarray) -> np.ndarray:
        """Distances from rows to coded members of one list, summed from tables of each row to all codewords."""
        rest, total = rows - self.centres[number], np.zeros((len(rows), len(codes)))
        for j, (s, words) in enumerate(zip(self.slices, self.codewords, strict=True)):
            total += squared_distances(rest[:, s], words)[:, codes[:, j]]
        return np.sqrt(total)


def _join(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of a[i] and b[i]; every group is named by its least member."""
    while True:
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        if (low == high).all():
            return roots
        np.minimum.at(roots, high, low)
        while (roots[roots] != roots).any():
            roots = roots[roots]


def _compare(models: dict, cosine: float):
    radius = float(np.sqrt(2 - 2 * cosine))

    def run(key: tuple, table: pa.Table) -> pa.Table:
        size, number = key[1].as_py(), key[2].as_py()
        searching = np.array(table["searching"].to_pylist(), bool)
        ids, weights = table["low"].to_numpy(), table["copies"].to_numpy()
        raw = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float64).reshape(-1, size)
        unit = raw / np.linalg.norm(raw, axis=1)[:, None]
        members, queries = np.flatnonzero(~searching), np.flatnonzero(searching)
        codes = np.frombuffer(b"".join(table["code"].take(pa.array(members)).to_pylist()), np.uint8).reshape(len(members), -1)
        missed = table["missed"].to_numpy()[members]
        names, at = np.unique(ids, return_inverse=True)
        roots, links = np.arange(len(names)), np.zeros(len(names), np.int64)
        for start in range(0, len(queries) if len(members) else 0, 256):
            part = queries[start:start + 256]
            rows, columns = np.nonzero(models[size].approximate(unit[part], number, codes) <= radius + missed + 1e-7)
            a, b = part[rows], members[columns]
            a, b = a[ids[a] != ids[b]], b[ids[a] != ids[b]]
            close = np.einsum("ij,ij->i", unit[a], unit[b]) >= cosine
            a, b = a[close], b[close]
            np.add.at(links, at[a], weights[b])
            roots = _join(roots, at[a], at[b])
        told = (links > 0) | (roots != np.arange(len(names)))
        return pa.table({"low": names[told], "links": links[told], "root": names[roots[told]]})
    return run


def _coded(models: dict, radius: float):
    schema = pa.schema([("low", pa.int64()), ("list", pa.int32()), ("code", pa.binary()), ("missed", pa.float64()),
                        ("probes", pa.list_(pa.int32())), ("vector", pa.binary()), ("label", pa.string()),
                        ("size", pa.int32()), ("copies", pa.int64())])

    def run(batches):
        for batch in batches:
            sizes = np.array(batch.column("size").to_pylist())
            for size in np.unique(sizes):
                for positions in np.array_split(np.flatnonzero(sizes == size), 1 + (sizes == size).sum() // 1024):
                    if not len(positions):
                        continue
                    part = batch.take(pa.array(positions))
                    raw = np.array(part.column("vector").to_pylist(), np.float64)
                    own, codes, missed, probes = models[size].encode(raw / np.linalg.norm(raw, axis=1)[:, None], radius)
                    yield pa.RecordBatch.from_pydict(
                        {"low": part.column("low"), "list": own.astype(np.int32), "code": [c.tobytes() for c in codes],
                         "missed": missed, "probes": [p.astype(np.int32) for p in probes], "vector": [v.tobytes() for v in raw],
                         "label": part.column("label"), "size": part.column("size"), "copies": part.column("copies")},
                        schema=schema)
    return run


def near_duplicates(vectors: DataFrame, cosine: float = 0.98, id_column: str = "vec_id", vector_column: str = "embedding",
                    label_column: str = "label", sample_rows: int = 20_000) -> DataFrame:
    """One row per vector: id, `n_links`, `component_id`, `kept`.

    Vectors of one label link at a cosine of at least `cosine`.  `component_id` is
    the smallest id reachable over links, `kept` marks the vector that has it.
    Vectors without a label, null or zero ones, and those with a null or infinite
    component link with nothing.  The index is fitted on about `sample_rows`
    vectors chosen by hash; all vectors are indexed.
    """
    values = F.col(vector_column).cast("array<double>")
    norm = F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x)
    usable = F.col(label_column).isNotNull() & (norm > 0) & (norm < float("inf"))
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("string").alias("label"),
                          values.alias("vector"), F.coalesce(usable, F.lit(False)).alias("usable"))
    keyed = rows.withColumns({"k1": F.xxhash64("label", "vector"), "k2": F.xxhash64(F.lit(1), "vector", "label")})
    distinct = store(keyed.where("usable").groupBy("k1", "k2").agg(
        F.min("id").alias("low"), F.count("*").alias("copies"), F.first("vector").alias("vector"), F.first("label").alias("label"))
        .withColumn("size", F.size("vector")), "vectors")
    models = {}
    for size, count in [(r.size, r["count"]) for r in distinct.groupBy("size").count().collect()]:
        picked = sampled(distinct.where(F.col("size") == size), "low", sample_rows, count).select("vector").toArrow()
        sample = np.array(picked["vector"].to_pylist(), np.float64).reshape(-1, size)
        sample /= np.linalg.norm(sample, axis=1)[:, None]
        models[size] = VectorIndex.fit(sample, int(np.clip(np.sqrt(count), 1, 1024)))
    coded = store(distinct.select("low", "copies", "vector", "label", "size").mapInArrow(
        _coded(models, float(np.sqrt(2 - 2 * cosine))), "low bigint, list int, code binary, missed double, probes array<int>, "
        "vector binary, label string, size int, copies bigint"), "coded")
    shared = ("low", "copies", "vector", "label", "size")
    members = coded.select(*shared, "list", "code", "missed", F.lit(False).alias("searching"))
    queries = coded.select(*shared, F.explode("probes").alias("list"), F.lit(None).cast("binary").alias("code"),
                           F.lit(0.0).alias("missed"), F.lit(True).alias("searching"))
    place = ["label", "size", "list"]
    everyone = members.union(queries)
    # Both sides of a long list are cut into blocks, and every pair of blocks meets once.
    lengths = everyone.groupBy(*place).agg(*(F.ceil(F.count_if(which) / BLOCK).cast("int").alias(name) for name, which in
                                             (("query_blocks", F.col("searching")), ("member_blocks", ~F.col("searching")))))
    slot = F.pmod(F.hash("low"), F.greatest(F.lit(1), F.when(F.col("searching"), F.col("query_blocks")).otherwise(F.col("member_blocks"))))
    others = F.when(F.col("searching"), F.col("member_blocks")).otherwise(F.col("query_blocks"))
    dealt = (everyone.join(lengths, place).where("member_blocks > 0")
             .withColumn("slot", slot).withColumn("other", F.explode(F.sequence(F.lit(0), others - 1)))
             .withColumn("query_block", F.when(F.col("searching"), F.col("slot")).otherwise(F.col("other")))
             .withColumn("member_block", F.when(F.col("searching"), F.col("other")).otherwise(F.col("slot"))))
    found = store(dealt.groupBy(*place, "query_block", "member_block").applyInArrow(
        _compare(models, cosine), "low bigint, links bigint, root bigint"), "found")
    linked = components(found.select(F.col("low").alias("a"), F.col("root").alias("b")))
    classes = (distinct.select("k1", "k2", "low", "copies").join(found.groupBy("low").agg(F.sum("links").alias("links")), "low", "left")
               .join(linked.withColumnRenamed("node", "low"), "low", "left")
               .select("k1", "k2", F.lit(True).alias("usable"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "low").alias("component_id")))
    out = keyed.select("id", "k1", "k2", "usable").join(classes, ["k1", "k2", "usable"], "left")
    return out.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                      F.coalesce("component_id", "id").alias("component_id")).withColumn("kept", F.col(id_column) == F.col("component_id"))
