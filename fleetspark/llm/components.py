"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.work import Workspace


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(ws: Workspace, edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link.

    ``edges`` holds the columns ``a`` and ``b`` of one ordered type; direction,
    repeats, loops and nulls do not matter.  Large-star and small-star steps
    alternate until the edges no longer change, which takes about as many rounds
    as the logarithm of the longest chain.  Neighbourhoods are only reduced to
    their minimum, never collected.  Returns ``node`` and ``component``; the
    smallest node of a component is listed too.  No edges give no rows.
    """
    edges = ws.save(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "edges",
    )
    state = _state(edges)
    while state[0]:
        old = ws.latest()
        edges = ws.save(_small_star(_large_star(edges)), "edges")
        ws.drop(old)
        if state == (state := _state(edges)):
            break
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def _state(edges: DataFrame) -> tuple[int, int]:
    """Number and order-free fingerprint of the edges."""
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]
