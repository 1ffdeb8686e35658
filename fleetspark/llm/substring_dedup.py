"""Exact removal of long byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.hashing import SpanHashes
from fleetspark.llm.work import Workspace
from fleetspark.tables import ship_package

#: Window starts that are ranked at once.
BLOCK = 1 << 19
#: Window starts that one refinement block spans.
STEP = 16


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def anchors(data: bytes, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchor of every window of ``length`` bytes, as runs of windows with one anchor.

    A window's anchor is its string of ``gram`` bytes that comes first in a
    pseudo-random order, so equal windows have their anchor at the same place.
    Returns the anchors' positions and the first and last window start of each.
    """
    n, width = len(data) - length + 1, length - gram + 1
    if n < 1:
        none = np.empty(0, np.int64)
        return none, none, none
    order = SpanHashes(np.frombuffer(data, np.uint8)).of_grams(gram)
    places = []
    for i in range(0, n, BLOCK):
        part = order[i : min(i + BLOCK, n) + width - 1]
        # The low bits hold the position, so that the first of equal strings wins.
        part = (part & np.uint64(-(1 << 20) % (1 << 64))) | np.arange(len(part), dtype=np.uint64)
        places.append((_sliding_min(part, width) & np.uint64((1 << 20) - 1)).astype(np.int64) + i)
    at = np.concatenate(places)
    opens = np.flatnonzero(np.diff(at, prepend=-1))
    return at[opens], opens, np.append(opens[1:], n) - 1


def _hash(data: bytes, salt: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(data, salt) - (1 << 63)


KEYS = ("inner", "whole", "row", "at", "lo", "hi")
KEY_TYPES = ", ".join(f"{k} long" for k in KEYS)


def _batch(rows: list[tuple[int, ...]], names: tuple[str, ...]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def _anchor_keys(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """One row per anchor: hashes of the anchor and of all bytes that its windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = text.as_py() or b""
                for at, lo, hi in zip(*(x.tolist() for x in anchors(data, length, gram))):
                    rows.append((_hash(data[at : at + gram]), _hash(data[lo : hi + length]), row, at, lo, hi))
            yield _batch(rows, KEYS)

    return docs.mapInArrow(run, KEY_TYPES)


def _split(ws: Workspace, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tell repeated from undecided strings.

    ``whole`` stands for a string that some windows cover and ``inner`` for a part
    that all of them share.  If the whole string repeats, so do all of its windows.
    If only the part repeats, single windows may; then one row of each different
    string goes on, as a candidate and as a partner for the others.
    """
    keys = ws.save(keys, "keys")
    first = ws.latest()
    shared = keys.groupBy("inner").agg(F.count("*").alias("n")).where("n > 1").select("inner")
    # Saved before the join, which can then split the rows of one frequent key over tasks.
    keys = ws.save(keys.join(ws.save(shared, "inner"), "inner"), "shared")
    ws.drop(first)
    strings = ws.save(keys.groupBy("inner", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "at", "lo", "hi")).alias("one")), "strings")
    repeated = keys.join(strings.where("n > 1").select("inner", "whole"), ["inner", "whole"]).select("row", "lo", "hi")
    # Only strings that differ but share their inner part can still hold repeated windows.
    several = strings.groupBy("inner").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    return repeated, strings.join(ws.save(several.select("inner"), "inner"), "inner").select("one.*")


def _contexts(docs: DataFrame, undecided: DataFrame, length: int) -> DataFrame:
    """The bytes around the windows of each undecided anchor, from position ``from`` on."""
    spots = undecided.groupBy("row").agg(F.collect_list(F.struct("at", "lo", "hi")).alias("spots"))
    near = docs.join(spots, "row").select("row", "text", F.explode("spots").alias("s")).select("row", "s.*", "text")
    start = F.greatest(F.lit(0), F.col("lo") - STEP)
    return near.select("row", "at", "lo", "hi", start.alias("from"),
                       F.substring("text", (start + 1).cast("int"), (F.col("hi") - start + length + STEP).cast("int")).alias("bytes"))


def _block_keys(contexts: DataFrame, length: int) -> DataFrame:
    """Hashes for blocks of ``STEP`` window starts, aligned to the anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, at, lo, hi, start, data in zip(*(c.to_pylist() for c in batch.columns)):
                last = start + len(data) - length  # the last start of a whole window
                for i in range((at - hi) // STEP, (at - lo) // STEP + 1):
                    first, final = at - i * STEP - STEP + 1, at - i * STEP
                    inner = _hash(data[final - start : first + length - start], i)
                    if first >= start and final <= last:
                        rows.append((inner, _hash(data[first - start : final + length - start], i), row, at, first, final))
                    else:  # cut by an end of the document: no other string is equal to it
                        rows.append((inner, _hash(b"%d %d" % (row, at), i), row, at, max(first, lo), min(final, hi)))
            yield _batch(rows, KEYS)

    return contexts.mapInArrow(run, KEY_TYPES)


def _window_keys(contexts: DataFrame, length: int) -> DataFrame:
    """Hashes of the single windows of undecided blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, lo, hi, start, data in zip(*(c.to_pylist() for c in batch.columns)):
                for s in range(lo, hi + 1):
                    window = data[s - start : s - start + length]
                    rows.append((_hash(window), _hash(window, 1), row, s))
            yield _batch(rows, ("h1", "h2", "row", "lo"))

    return contexts.mapInArrow(run, "h1 long, h2 long, row long, lo long")


def repeated_spans(ws: Workspace, docs: DataFrame, length: int, gram: int) -> DataFrame:
    """Ranges of window starts (``row``, ``lo``, ``hi``) whose windows of ``length`` bytes repeat.

    ``docs`` has ``row`` and ``text`` (binary).
    """
    whole, undecided = _split(ws, _anchor_keys(docs, length, gram))
    contexts = ws.save(_contexts(docs, undecided, length), "contexts")
    part, undecided = _split(ws, _block_keys(contexts, length))
    left = undecided.withColumnsRenamed({"lo": "first", "hi": "final"}).join(contexts, ["row", "at"]).select(
        "row", F.greatest("first", "lo").alias("lo"), F.least("final", "hi").alias("hi"), "from", "bytes")
    windows = ws.save(_window_keys(left, length), "windows")
    twice = windows.groupBy("h1", "h2").agg(F.count("*").alias("n")).where("n > 1")
    single = windows.join(twice, ["h1", "h2"]).select("row", "lo", F.col("lo").alias("hi"))
    return whole.unionByName(part).unionByName(single)


def drop_repeated_substrings(docs: DataFrame, length: int = 400, gram: int = 50,
                             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    All copies go, the first one too; a copy may lie in the same document, and may
    overlap.  Strings are judged on the whole input.  Each window of ``length``
    bytes is tied to an anchor inside it, and the windows of one anchor are decided
    together: by the bytes that they cover, then in blocks, and one by one only where
    a repeated passage ends.  Strings are compared by two 64-bit hashes.

    Returns ``id``, ``n_bytes``, ``spans`` (the removed runs as an array of ``start``,
    ``end``) and ``kept`` (the remaining bytes, which may cut a character) for each row.  Null texts are
    empty; repeated rows are copies of each other.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ws = Workspace(spark, "substring-dedup")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    rows = ws.save_bucketed(rows.withColumn("row", F.monotonically_increasing_id()), "rows", "row")
    starts = repeated_spans(ws, rows.select("row", "text"), length, gram)
    starts = starts.groupBy("row").agg(F.collect_list("lo").alias("lo"), F.collect_list("hi").alias("hi"))
    marked = rows.join(starts, "row", "left").select("id", "text", "lo", "hi")
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, lo, hi in zip(*batch.columns[1:]):
                data = text.as_py() or b""
                sizes.append(len(data))
                found = merged(lo.values.to_numpy(), hi.values.to_numpy() + length) if lo.is_valid else []
                spans.append([{"start": a, "end": b} for a, b in found])
                cuts = [0, *(x for span in found for x in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], ["id", "n_bytes", "spans", "kept"])

    return marked.mapInArrow(run, f"id {kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs covered by half-open ranges; ranges that touch are one run."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    opens = np.flatnonzero(np.append(True, starts[1:] > ends[:-1]))
    return list(zip(starts[opens].tolist(), ends[np.append(opens[1:], len(starts)) - 1].tolist()))
