"""Benchmark texts inside documents, found by an embedding of edit distance into Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.hashing import mixed, words
from fleetspark.llm.work import Workspace
from fleetspark.tables import ship_package

#: Benchmark items that one pass over the documents looks for.
ITEMS = 20_000
#: Shortest item that may be edited, in words; shorter ones are looked up as they are.
LEAST_WORDS = 5
#: Words of the parts in which long items are searched for.
PART = 20
#: Lengths of items that share their windows differ at most by this factor.
SPREAD = 1.3
#: Random walks per length, sampled sets per walk, and places per set.
WALKS, SETS, PLACES = 4, 6, 3
#: Bytes of text that are searched at once.
CHUNK = 1 << 20


def tokens(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each word, and the words' starts and ends."""
    hashes, starts, ends = words(data)
    return hashes.of(starts, ends), starts, ends


def walk(text: np.ndarray, starts: np.ndarray, steps: int, seed: int) -> np.ndarray:
    """CGK embedding of the windows that start at ``starts``, as an array of steps by windows.

    Each step writes the word that a window's pointer is at, then moves the pointer
    on by a random bit that depends on the step and the word.  Copies with few
    edits fall back into step soon after each edit, so they agree in most places.
    """
    factors = np.random.default_rng(seed).integers(1 << 62, 1 << 63, steps, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    text = np.append(text, np.zeros(steps + 1, np.uint64))
    at, out = starts.copy(), np.empty((steps, len(starts)), np.uint64)
    for j in range(steps):
        out[j] = text[at]
        at += (out[j] * factors[j] >> np.uint64(63)).astype(at.dtype)
    return out


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Least number of word edits between ``item`` and any part of ``text``, and that part."""
    n = len(text)
    places = np.arange(n + 1)
    cost, begin = np.zeros(n + 1, np.int64), places.copy()
    for i, word in enumerate(item, 1):
        # The start of a part travels along in the low bits, so that minima carry it.
        packed = cost * (n + 1) + begin
        new = packed + n + 1
        new[1:] = np.minimum(new[1:], packed[:-1] + (text != word) * (n + 1))
        new = np.minimum.accumulate(new - places * (n + 1)) + places * (n + 1)
        cost, begin = np.divmod(new, n + 1)
    end = int(np.argmin(cost))
    return int(cost[end]), int(begin[end]), end


@dataclass
class Length:
    """Parts of items of similar length, with the signatures of their embeddings."""

    shortest: int
    longest: int
    members: list[tuple[int, int]] = field(default_factory=list)  # an item, and where in it the part begins
    signatures: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)

    @property
    def steps(self) -> int:
        """As many as the shortest part has words, so the pointer never leaves a part."""
        return self.shortest

    def signed(self, text: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """One number per window for each sampled set of places."""
        for w in range(WALKS):
            draw = np.random.default_rng(1000 + w)
            out = walk(text, starts, self.steps, w)
            for _ in range(SETS):
                mix = np.zeros(len(starts), np.uint64)
                for part in np.array_split(np.arange(self.steps), PLACES):
                    mix = mixed(mix ^ out[draw.choice(part)])
                yield mix


def phrases(text: np.ndarray, size: int) -> np.ndarray:
    """One number for every ``size`` words in a row."""
    out = text[: max(0, len(text) - size + 1)]
    for k in range(1, size):
        out = mixed(out * np.uint64(3) ^ text[k : k + len(out)])
    return out


class Index:
    """Benchmark items, ready for the search in documents.

    A copy with few edits has a part with no more edits per word than the whole.  So long
    items are found by any of their parts, each of which is easier to hit than the whole.
    """

    def __init__(self, texts: list[str], most_edits: float):
        self.items = [tokens(t.encode())[0] for t in texts]
        self.most_edits = most_edits
        self.lengths: list[Length] = []
        parts = []
        for i, item in enumerate(self.items):
            if len(item) >= LEAST_WORDS:
                cuts = np.linspace(0, len(item), max(1, round(len(item) / PART)) + 1).astype(int).tolist()
                parts += [(end - start, i, start) for start, end in pairwise(cuts)]
        for n, i, start in sorted(parts):
            if not self.lengths or n > SPREAD * self.lengths[-1].shortest:
                self.lengths.append(Length(n, n))
            self.lengths[-1].longest = n
            self.lengths[-1].members.append((i, start))
        self.known = np.zeros(1 << 22, bool)
        for item in self.items:
            self.known[item & np.uint64((1 << 22) - 1)] = True
        every, begin = np.concatenate([np.zeros(0, np.uint64), *self.items]), np.cumsum([0, *map(len, self.items)])
        for length in self.lengths:
            members = np.array(length.members)
            for s in length.signed(every, begin[members[:, 0]] + members[:, 1]):
                order = np.argsort(s)
                length.signatures.append((s[order], members[order]))
        self.short: dict[int, dict[int, list[int]]] = {}
        for i, item in enumerate(self.items):
            if 0 < len(item) < LEAST_WORDS:
                self.short.setdefault(len(item), {}).setdefault(int(phrases(item, len(item))[0]), []).append(i)

    def find(self, texts: list[bytes]) -> list[tuple[int, int, int, int, int, int]]:
        """``text`` (its number), ``item``, ``start``, ``end`` (bytes), ``edits`` and ``words`` of every match."""
        text, starts, ends = tokens(b"\n".join(texts))
        if not len(text):
            return []
        offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
        bounds = np.searchsorted(starts, offsets)  # the first word of each text
        owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
        stop = bounds[owner + 1]
        # Words that no item has are edits; windows with too many of them cannot match.
        strange = np.append(0, np.cumsum(~self.known[text & np.uint64((1 << 22) - 1)]))
        places = np.arange(len(text))
        near: set[tuple[int, int, int]] = set()
        for length in self.lengths:
            until = np.minimum(places + length.shortest, stop)
            missing = strange[until] - strange[:-1] + length.shortest - (until - places)
            windows = np.flatnonzero(missing <= int(self.most_edits * length.longest))
            for signature, (known, items) in zip(length.signed(text, windows), length.signatures):
                lo = np.searchsorted(known, signature)
                for k in np.flatnonzero(known[np.minimum(lo, len(known) - 1)] == signature):
                    same = items[lo[k] : np.searchsorted(known, signature[k], "right")]
                    near.update((int(owner[windows[k]]), i, int(windows[k]) - start) for i, start in same.tolist())
        out, done = [], {}
        for size, items in self.short.items():
            found = phrases(text, size)
            for at in np.flatnonzero(np.isin(found, np.array(list(items), np.uint64)) & (owner[: len(found)] == owner[size - 1 :])).tolist():
                o = int(owner[at])
                out += [(o, i, int(starts[at] - offsets[o]), int(ends[at + size - 1] - offsets[o]), 0, size) for i in items[int(found[at])]]
        for o, i, at in sorted(near):
            if at < done.get((o, i), 0):
                continue
            item = self.items[i]
            slack = int(self.most_edits * len(item))
            first, last = max(int(bounds[o]), at - slack), min(int(bounds[o + 1]), at + len(item) + slack)
            # Each word of the item that is missing here takes an edit, which rules most candidates out.
            if np.count_nonzero(~np.isin(item, text[first:last])) > slack:
                continue
            edits, begin, end = edit_distance(item, text[first:last])
            if edits <= slack and end > begin:
                out.append((o, i, int(starts[first + begin] - offsets[o]), int(ends[first + end - 1] - offsets[o]), edits, len(item)))
                done[o, i] = first + end
        return out


def find_benchmark_texts(docs: DataFrame, benchmark: DataFrame, most_edits: float = 0.2,
                         id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Find benchmark items in documents, up to ``most_edits`` word edits per word.

    Words are compared without case, punctuation and white space.  Windows of an
    item's size are embedded by random walks; a window becomes a candidate when
    it agrees with an item, or with a part of a long one, in a few sampled places of any walk.
    With 20 % of the words edited more than nine of ten items are found, exact copies always.
    Candidates are verified by their exact edit distance.  Items of fewer than five words
    allow no edit and are looked up as they are.

    The benchmark is searched for in blocks of bounded size, one after the other, each by one pass over the
    documents.  Returns ``id``, ``item``, ``start``, ``end`` (bytes in the text), ``edits`` and
    ``words`` for each place found.  Null texts hold nothing; null items and items
    without words are not searched for.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    fields = (f"id {rows.schema['id'].dataType.simpleString()}, item {items.schema['item'].dataType.simpleString()}, "
              "start long, end long, edits long, words long")
    found, stream, ws = spark.createDataFrame([], fields), items.toLocalIterator(), Workspace(spark, "benchmark")
    while block := list(islice(stream, ITEMS)):
        index = spark.sparkContext.broadcast(Index([r.text for r in block], most_edits))
        found = found.unionByName(ws.save(_search(rows, block, index, fields), "found"))
        index.destroy()
    return found


def _search(rows: DataFrame, block: list, index: Broadcast, fields: str) -> DataFrame:
    names = pa.array([r.item for r in block])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts, first = [], [], 0
            for i, text in enumerate(batch.column(1), 1):
                texts.append(text.as_py() or b"")
                if i == batch.num_rows or sum(map(len, texts)) > CHUNK:
                    found += [(first + o, *rest) for o, *rest in index.value.find(texts)]
                    texts, first = [], i
            owner, item, *rest = zip(*found) if found else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), names.take(pa.array(item, pa.int64())),
                 *(pa.array(c, pa.int64()) for c in rest)], ["id", "item", "start", "end", "edits", "words"])

    return rows.mapInArrow(run, fields)
