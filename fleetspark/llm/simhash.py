"""SimHash near-duplicates, found with BK-trees over shards of the fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.components import connected_components
from fleetspark.llm.work import Workspace
from fleetspark.tables import ship_package

#: Seed of the shingle hash.
SEED = 42
#: Shingles whose bits are counted at once.
BLOCK = 100_000


def simhash(text: bytes | None, shingle: int = 3) -> int:
    """64-bit SimHash of lower-cased white-space words; no words give zero.

    A bit is set when it is set in more than half of the shingle hashes,
    repeated shingles included.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    digest, total = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(ends), BLOCK):
        part = [digest(joined[s:e], SEED) for s, e in zip(starts[i : i + BLOCK], ends[i : i + BLOCK])]
        total += np.unpackbits(np.array(part, "<u8").view(np.uint8)).reshape(-1, 64).sum(0, np.int64)
    return int(np.packbits(2 * total > len(ends)).view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id`` and signed 64-bit ``fp`` of every row."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(t.as_py(), shingle) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["id", "fp"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


class BkTree:
    """A Burkhard-Keller tree of distinct fingerprints.

    The children of a node are keyed by their Hamming distance to it.  Whole sets
    of queries walk down together, along edges within ``radius`` of their own
    distance only.
    """

    def __init__(self, values: np.ndarray):
        self.values = values
        self.children: list[dict[int, int]] = [{} for _ in values]
        todo = [np.arange(len(values))]
        while todo:
            members = todo.pop()
            root, rest = members[0], members[1:]
            apart = np.bitwise_count(values[rest] ^ values[root])
            for d in np.unique(apart):
                branch = rest[apart == d]
                self.children[root][int(d)] = int(branch[0])
                todo.append(branch)

    def links(self, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each member with the members within ``radius`` of it."""
        todo = [(0, np.arange(len(self.values)))]
        while todo:
            node, queries = todo.pop()
            apart = np.bitwise_count(self.values[queries] ^ self.values[node]).astype(np.int64)
            yield node, queries[apart <= radius]
            for d, child in self.children[node].items():
                if len(near := queries[np.abs(apart - d) <= radius]):
                    todo.append((child, near))


def roots(values: np.ndarray, radius: int) -> np.ndarray:
    """For each distinct fingerprint, one member of its group of linked fingerprints."""
    parent = np.arange(len(values))

    def find(x: np.ndarray) -> np.ndarray:
        while not np.array_equal(up := parent[x], x):
            x = up
        return x

    for _, linked in BkTree(values).links(radius):
        tops = find(linked)
        parent[tops] = tops.min()
        parent[linked] = tops.min()
    return values[find(parent)]


def shard_masks(radius: int) -> list[int]:
    """Bit masks of the shards, as signed 64-bit numbers.

    The 64 bits are cut into ``radius + 4`` blocks.  Fingerprints that differ in at
    most ``radius`` bits agree on at least four blocks, so one mask of four blocks
    puts them into the same shard.  A shard leaves only the other blocks free: 22
    bits at a radius of two, which bounds its distinct fingerprints.
    """
    edges = np.linspace(0, 64, radius + 5).round().astype(int).tolist()
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, 4)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Edges ``a``, ``b`` that join all fingerprints linked within ``radius`` bits.

    Each shard yields one edge per member to a representative, not all pairs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for members in batch.column(0):
                values = members.values.to_numpy(zero_copy_only=False).view(np.uint64)
                top = roots(values, radius)
                a.append(values[top != values].view(np.int64))
                b.append(top[top != values].view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    keys = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(shard_masks(radius))))
    shards = (
        prints.select("fp", F.explode(keys).alias("key"))
        .groupBy("key.mask", "key.bits")
        .agg(F.collect_list("fp").alias("members"))
        .where(F.size("members") > 1)
    )
    return shards.select("members").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked within ``radius`` bits.

    Returns one row per input row: ``id``, ``fp`` (signed 64-bit) and ``component``,
    the smallest id reachable through links.  Equal fingerprints are reduced to one
    before the search, so groups of copies cost nothing there.  Null, empty and
    blank texts have fingerprint zero and are linked like any others; null ids never
    name a group unless all of its ids are null.  Other columns are ignored; an
    empty table gives no rows.
    """
    ws = Workspace(docs.sparkSession, "simhash")
    prints = ws.save(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first"))
    groups = connected_components(ws, linked_fingerprints(distinct, radius))
    named = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("group"))
    least = named.groupBy("group").agg(F.min("first").alias("component"))
    names = ws.save(named.join(least, "group").select("fp", "component"), "names")
    return prints.join(names, "fp").select("id", "fp", "component")
