"""Connected components of a graph of links, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.corpus import store


def _hook(edges: DataFrame, below_only: bool) -> DataFrame:
    """Link the neighbours of every node to the least of them (and the node itself).

    `edges` has a > b.  With `below_only` only smaller neighbours count and the
    node itself is linked as well; otherwise only larger neighbours are relinked.
    """
    around = edges if below_only else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.min("b").alias("low"))
    if below_only:
        pairs = around.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            least.select("a", F.col("low").alias("b")))
    else:
        pairs = around.join(least, "a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b"), F.col("a").alias("of")).where("a > of").drop("of")
    return pairs.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: rows (node, component).

    `links` holds pairs (a, b) in either order; null ends and self-links are
    ignored, repeated links do no harm.  The graph is rewritten in rounds until
    each node hangs on the least of its component; rounds grow with the logarithm
    of the graph's size.  Each round is stored, so a lost executor costs one round.
    """
    edges = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(),
                  "links")
    state = None
    while True:
        edges = store(_hook(_hook(edges, below_only=False), below_only=True), "links")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
