"""Near-duplicate vectors: codes by iterative quantisation, multi-index Hamming tables, exact cosines."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.components import connected_components
from fleetspark.llm.work import Workspace
from fleetspark.tables import ship_package

#: Bits of a code, and tables that they are dealt to.
BITS, TABLES = 64, 4
#: Vectors that the rotation is learned from at most.
SAMPLE = 10_000
#: Vectors of one label whose tables are searched by one task; more are cut into parts, and parts are paired.
PART = 32_768
#: Vectors that are looked up at once; each has about eighty buckets in a table.
SLICE = 256
#: Pairs whose cosines are computed at once.
PAIRS = 1 << 16
#: Labels whose sizes are sent to all tasks at most.
MOST_KINDS = 100_000


@dataclass
class Quantiser:
    """Projects unit vectors to rotated coordinates whose signs are the bits of a code.

    The projection never lengthens a difference.  So vectors whose cosine is at
    least ``least`` differ by at most ``2 - 2 * least`` in the sum of squares, and in
    at least one table by at most their share of it.  A bit can only flip where
    the coordinates are small: of any such pair, one member reaches the other's
    code in that table by flipping bits whose squared coordinates add up to at most
    half of the share (:attr:`reach`).  No pair is lost.
    """

    centre: np.ndarray
    rotation: np.ndarray
    least: float

    @property
    def reach(self) -> int:
        return int((2 - 2 * self.least) / TABLES / 2 * (1 << 40)) + 64

    def coordinates(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Signs and squared coordinates (whole numbers) as vectors by tables by bits."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        z = (unit - self.centre) @ self.rotation
        shape = (len(z), TABLES, -1)
        return (z > 0).reshape(shape), np.round(z * z * (1 << 40)).astype(np.int64).reshape(shape)


def learn(sample: np.ndarray, width: int, least: float, rounds: int = 50) -> Quantiser:
    """Iterative quantisation: a rotation that brings the principal components close to their signs."""
    if not len(sample):
        sample = np.eye(1, width)
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centre = unit.mean(0)
    _, axes = np.linalg.eigh(np.cov(unit - centre, rowvar=False, bias=True).reshape(width, width))
    axes = axes[:, ::-1][:, :BITS]
    axes = np.pad(axes, ((0, 0), (0, -axes.shape[1] % TABLES)))
    reduced, size = (unit - centre) @ axes, axes.shape[1]
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(size, size)))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(reduced @ turn > 0, 1.0, -1.0).T @ reduced)
        turn = (u @ v).T
    return Quantiser(centre, axes @ turn, least)


def flips(squares: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Every set of bits whose squared coordinates add up to at most ``reach``, as row numbers and masks."""
    row = np.arange(len(squares))
    mask, total = np.zeros_like(row), np.zeros_like(row)
    for bit in range(squares.shape[1]):
        longer = total + squares[row, bit]
        more = longer <= reach
        row, mask, total = (np.concatenate(x) for x in ((row, row[more]), (mask, mask[more] | 1 << bit), (total, longer[more])))
    return row, mask


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    out = np.zeros((len(column), width))
    for i, values in enumerate(column):
        out[i, : len(values.values)] = values.values.to_numpy()
    return out


class _Tables:
    """Hamming tables of some vectors: for each table the codes in order, to look up all vectors of a code."""

    def __init__(self, codes: np.ndarray, bits: int):
        self.order = [np.argsort(c, kind="stable") for c in codes.T]
        self.starts = [np.concatenate(([0], np.cumsum(np.bincount(c, minlength=1 << bits)))) for c in codes.T]

    def of_codes(self, table: int, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``codes`` and the vectors found under each."""
        first = self.starts[table][codes]
        sizes = self.starts[table][codes + 1] - first
        at = np.repeat(np.arange(len(codes)), sizes)
        return at, self.order[table][np.arange(len(at)) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)]


def _join(top: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the groups of linked vectors; ``top`` leads from each vector to a smaller one of its group."""
    while True:
        while (up := top[top]).tobytes() != top.tobytes():
            top[:] = up
        i, j = top[i], top[j]
        apart = i != j
        if not apart.any():
            return
        i, j = i[apart], j[apart]
        np.minimum.at(top, np.maximum(i, j), np.minimum(i, j))


def linked_members(node: np.ndarray, copies: np.ndarray, part: np.ndarray, vectors: np.ndarray,
                   quantiser: Quantiser) -> tuple[np.ndarray, np.ndarray]:
    """How many vectors each one is linked to, and one vector that stands for all it is linked to, directly or not.

    Each vector looks under all codes within its reach.  What it finds is sifted by the
    distance of the whole codes and then by the cosine.  If ``part`` has two values, only
    vectors of different parts are compared.
    """
    signs, squares = quantiser.coordinates(vectors)
    bits = signs.shape[2]
    codes = signs @ (1 << np.arange(bits))
    whole = (codes.astype(np.uint64) << (np.arange(TABLES, dtype=np.uint64) * np.uint64(bits))).sum(1, dtype=np.uint64)
    # One of two linked vectors can flip all bits in which they differ for at most half of their distance.
    most = (np.cumsum(np.sort(squares.reshape(len(node), -1), axis=1), axis=1) <= quantiser.reach * TABLES).sum(1)
    norms = np.linalg.norm(vectors, axis=1)
    counts, top = np.zeros(len(node), np.int64), np.arange(len(node))
    parts = [np.flatnonzero(part == p) for p in np.unique(part)]
    for seekers, others in [(parts[0], parts[0])] if len(parts) == 1 else [(parts[0], parts[1]), (parts[1], parts[0])]:
        tables = _Tables(codes[others], bits)
        for a in (seekers[k : k + SLICE] for k in range(0, len(seekers), SLICE)):
            met = np.zeros((len(a), len(others)), bool)
            for t in range(TABLES):
                row, mask = flips(squares[a, t], quantiser.reach)
                at, found = tables.of_codes(t, codes[a[row], t] ^ mask)
                row = row[at]
                i, j = a[row], others[found]
                near = np.bitwise_count(whole[i] ^ whole[j]) <= np.maximum(most[i], most[j])
                met[row[near], found[near]] = True
            at, found = np.divmod(np.flatnonzero(met), len(others))
            for k in range(0, len(at), PAIRS):
                i, j = a[at[k : k + PAIRS]], others[found[k : k + PAIRS]]
                near = np.einsum("ij,ij->i", vectors[i], vectors[j]) / (norms[i] * norms[j]) >= quantiser.least
                i, j = i[near], j[near]
                # A pair in which each finds the other counts once.
                back = ((squares[j] * (signs[i] != signs[j])).sum(2) <= quantiser.reach).any(1)
                once = (node[i] < node[j]) | (~back & (node[i] != node[j]))
                i, j = i[once], j[once]
                counts += np.bincount(i, copies[j], len(node)).astype(np.int64) + np.bincount(j, copies[i], len(node)).astype(np.int64)
                _join(top, i, j)
    return counts, node[top]


def _links(vectors: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Verified links: ``node``, ``n`` (vectors linked to it) and ``root``, in one row for each pair of parts.

    The vectors of a label are cut into parts of about :data:`PART`, and each pair of parts is
    searched by one task, which builds the Hamming tables for itself: codes within reach are
    many times as large as the vectors, so they are neither stored nor shuffled.
    """
    sizes = vectors.groupBy("kind").agg(F.count("*").alias("size")).where("size > 1")
    parts = sizes.select("kind", F.ceil(F.col("size") / PART).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), "parts").cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    members = vectors.join(F.broadcast(parts) if parts.count() <= MOST_KINDS else parts, "kind").select(
        "kind", "node", "copies", "vector", own.alias("part"), F.explode(every).alias("other"))
    members = members.select("*", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))

    def run(table: pa.Table) -> pa.Table:
        node, copies, part, low, high = (table.column(c).to_numpy() for c in ("node", "copies", "part", "low", "high"))
        counts, roots = np.zeros(len(node), np.int64), node
        if len(node) > 1 and (low[0] == high[0] or len(np.unique(part)) == 2):
            counts, roots = linked_members(node, copies, part, _matrix(table.column("vector"), len(quantiser.centre)), quantiser)
        linked = counts > 0
        return pa.table({"node": node[linked], "n": counts[linked], "root": roots[linked]})

    return members.groupBy("kind", "low", "high").applyInArrow(run, "node long, n long, root long")


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``, and group linked vectors.

    Equal vectors are reduced to one before the search.  Codes come from a rotation
    learned on at most :data:`SAMPLE` vectors; every vector is coded, and every pair above ``least`` is
    retrieved and verified with the original vectors in double precision.

    Returns ``id``, ``n_links`` (other vectors linked directly) and ``component`` (smallest
    id reachable by links) for every row.  A vector without a label, null, all zero or with null or
    non-finite elements has no links and is its own component.  Only vectors of one length are
    compared.  Other columns are ignored; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    ws = Workspace(spark, "embedding-dedup")
    vector = F.col("vector")
    # Single precision stays as it is stored, which halves what is shuffled; cosines are computed in double precision.
    stored = "array<float>" if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast(stored).alias("vector"), F.col(label_col).alias("label"))
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.col("label").isNotNull() & vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    kind = F.when(usable, F.concat_ws(":", F.size("vector"), F.col("label")))
    rows = rows.select("id", "vector", kind.alias("kind"), F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2"))
    key = ["kind", "h1", "h2"]
    nodes = rows.where("kind is not null").groupBy(*key).agg(
        F.min("id").alias("first"), F.count("*").alias("copies"), F.any_value("vector").alias("vector"))
    nodes = ws.save(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    width = nodes.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = nodes.orderBy("h1", "h2").limit(SAMPLE).select("vector").toArrow().column(0).combine_chunks()
    quantiser = learn(_matrix(sample, width), width, least)
    links = ws.save(_links(nodes, quantiser), "links")
    groups = connected_components(ws, links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    named = nodes.join(groups, "node", "left").join(counts, "node", "left").select(
        *key, "first", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("group"))
    least_id = named.groupBy("group").agg(F.min("first").alias("component"))
    named = ws.save(named.join(least_id, "group").select(*key, "n_links", "component"), "named")
    return rows.select("id", *key).join(named, key, "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("component")).alias("component"))
