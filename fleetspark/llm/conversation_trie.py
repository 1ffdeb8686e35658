"""The prefix trie of conversations: which beginnings are shared, by how many, and what sharing them saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.work import Workspace
from fleetspark.tables import ship_package

@dataclass
class Trie:
    """``nodes`` with one row per different beginning, and ``ends`` with the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Build the trie of all beginnings of conversations.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; turns are taken in order of
    ``turn``, null first, ties by content.  Null roles and texts are empty, turns of a null
    conversation belong to none and are left out.  ``conversations`` may list further
    ``conv_id``, which have no turns.  Other columns are ignored.

    Each beginning is known by a 128-bit hash.  Equal conversations become one weighted
    sequence first, so only different sequences are followed turn by turn; those that no
    other continues are the leaves.  Whole-subtree sums need no walk over the tree: a
    sequence adds its remaining turns to each of its beginnings, and every node is taken
    off once, by the sequence of its smallest member.

    ``nodes``: ``node`` (the hash), ``conv_id`` (smallest member), ``depth``, ``parent``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and ``saved`` (over the subtree, the characters
    of each last turn times its members but one).  ``ends``: ``conv_id`` and ``node``.
    No conversations give no nodes.
    """
    ws = Workspace(turns.sparkSession, "conversation-trie")
    none = F.lit(0).cast("long")
    root = F.struct(none.alias("a"), none.alias("b"))  # the beginning without turns
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    by_turn = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "digest")
    placed = turns.where("conv_id is not null").select(
        "conv_id", "turn", digest.alias("digest"), F.length(text).cast("long").alias("chars"),
    ).select("*", F.row_number().over(by_turn).cast("long").alias("depth"))
    hashed = placed.select("*", *(F.xxhash64(F.lit(seed), "depth", "digest").alias(h) for seed, h in enumerate("ab")))

    so_far = {h: F.bit_xor(h).over(by_turn.rowsBetween(Window.unboundedPreceding, 0)) for h in "ab"}
    walks = ws.save(hashed.select(
        "conv_id", "depth", "chars", F.struct(*(x.alias(h) for h, x in so_far.items())).alias("node"),
        F.struct(*(x.bitwiseXOR(F.col(h)).alias(h) for h, x in so_far.items())).alias("parent"),
        F.lead("depth").over(by_turn).isNull().alias("last")), "walks")

    ends = walks.where("last").select("conv_id", "node")
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select("conv_id").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(silent.select("conv_id", root.alias("node")))
    ends = ws.save(ends, "ends")
    sequences = ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"))
    # An anti-join with the proper prefixes that keeps these, marked: they are no leaves, but their weight counts.
    continued = walks.select(F.col("parent").alias("node")).distinct()
    sequences = sequences.join(continued.withColumn("leaf", F.lit(0)), "node", "left").select(
        "conv_id", "weight", F.coalesce("leaf", F.lit(1)).alias("leaf"))

    steps = walks.join(sequences, "conv_id").select("conv_id", "weight", "leaf", "depth", "chars", "node", "parent")
    start = sequences.select("*", none.alias("depth"), none.alias("chars"), root.alias("node"),
                             F.lit(None).cast(walks.schema["parent"].dataType).alias("parent"))
    steps = ws.save(steps.unionByName(start), "steps")
    owned = steps.groupBy("node").agg(F.min(F.struct("conv_id", "depth")).alias("o")).groupBy("o.conv_id").agg(F.min("o.depth").alias("owned"))
    onward = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    rest = F.sum("chars").over(onward) * F.col("weight") - F.coalesce(F.sum(F.when(F.col("depth") >= F.col("owned"), F.col("chars"))).over(onward), F.lit(0))
    nodes = ws.save(steps.join(owned, "conv_id", "left").withColumn("rest", rest).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves"), F.sum("rest").alias("saved")), "nodes")

    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(above, "parent", "left").join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    return Trie(nodes, ends)


def end_digests(ends: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 of its conversations' ids, ascending and joined by commas.

    The ids of a node run through one task in order, but are never held together.
    """
    ship_package(ends.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            a, b, ids = (batch.column(i).to_numpy() for i in range(3))
            cuts = np.flatnonzero((np.diff(a) != 0) | (np.diff(b) != 0)) + 1
            done = []
            for lo, hi in pairwise([0, *cuts.tolist(), len(ids)] if len(ids) else []):
                text = ",".join(map(str, ids[lo:hi].tolist())).encode()
                if node == (a[lo], b[lo]):
                    digest.update(b"," + text)
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a[lo], b[lo]), hashlib.sha256(text)
            yield digests(done)
        if node:
            yield digests([(*node, digest.hexdigest())])

    def digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
        a, b, text = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(text, pa.string())], ["a", "b", "digest"])

    rows = ends.select("node.a", "node.b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    return rows.mapInArrow(run, "a long, b long, digest string").select(F.struct("a", "b").alias("node"), "digest")
