"""Toxicity scores from weak supervision: many voters, a label model and a linear classifier."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.hashing import mixed, words
from fleetspark.tables import ship_package

#: Lengths in bytes of the word beginnings that can be voters, besides whole words.
STEMS = (4, 5, 6)
#: Pattern voters: most letters are capitals; an exclamation mark every few words; masked words like ``f*ck``.
PATTERNS = ("shouting", "exclaiming", "masking")
#: Bytes of text that are read at once.
CHUNK = 1 << 20

_BYTE = np.arange(256)
_UPPER = (_BYTE >= ord("A")) & (_BYTE <= ord("Z"))
_LETTER = _UPPER | (_BYTE >= ord("a")) & (_BYTE <= ord("z"))


def lexicon_entries(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every word and word beginning of the texts: the text's number and a hash."""
    hashes, starts, ends = words(b"\n".join(texts))
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
    owners, entries = [owner], [hashes.of(starts, ends)]
    for n in STEMS:
        long = ends - starts > n
        owners.append(owner[long])
        entries.append(mixed(hashes.of(starts[long], starts[long] + n) + np.uint64(n)))
    return np.concatenate(owners), np.concatenate(entries)


def pattern_votes(texts: list[bytes]) -> np.ndarray:
    """Votes of :data:`PATTERNS`, as texts by patterns."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    letter = _LETTER[data]
    masked = np.zeros(len(data), bool)
    masked[1:] = (data[1:] == ord("*")) & letter[:-1]

    def count(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[bounds])

    blanks = count(data == ord(" ")) + 1
    return np.stack([2 * count(_UPPER[data]) > np.maximum(count(letter), 10), 5 * count(data == ord("!")) > blanks + 5, count(masked) > 0], 1)


@dataclass
class Classifier:
    """Weights of lexicon entries (sorted by hash) and patterns."""

    entries: np.ndarray
    weights: np.ndarray
    bias: float

    def votes(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Each voter that fires once per text: the text's number and the voter's."""
        owner, found = lexicon_entries(texts)
        if len(self.entries):
            at = np.minimum(np.searchsorted(self.entries, found), len(self.entries) - 1)
            hit = self.entries[at] == found
            pairs = np.unique(owner[hit] * len(self.weights) + at[hit])
        else:
            pairs = np.empty(0, np.int64)
        text, pattern = np.nonzero(pattern_votes(texts))
        pairs = np.append(pairs, text * len(self.weights) + pattern + len(self.entries))
        return np.divmod(np.sort(pairs), len(self.weights))

    def scores(self, texts: list[bytes]) -> np.ndarray:
        text, voter = self.votes(texts)
        return _sigmoid(self.bias + np.bincount(text, self.weights[voter], len(texts)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def label_model(votes: np.ndarray, toxic: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each row is toxic, given the votes (rows by voters, 0 or 1).

    A voter that does not fire abstains.  Expectation maximisation estimates how
    often each voter fires on toxic and on clean rows; the known labels ``toxic`` start the
    estimate and keep half of the weight in it.  Voters that still agree once the
    class is known are correlated, and share their evidence.
    """
    votes, positive = votes.astype(np.float64), toxic.astype(np.float64)
    prior = (toxic.sum() + 0.5) / (len(toxic) + 10)
    repeats = np.ones(votes.shape[1])
    for i in range(rounds):
        weight = (positive + toxic) / 2
        rate1 = (weight @ votes + 0.1) / (weight.sum() + 1)
        rate0 = ((1 - weight) @ votes + 0.1) / ((1 - weight).sum() + 1)
        if i % 5 == 0:
            rest = votes - np.outer(weight, rate1) - np.outer(1 - weight, rate0)
            scale = np.sqrt(np.maximum((rest**2).sum(0), 1e-9))
            alike = rest.T @ rest / np.outer(scale, scale)
            repeats = np.maximum(1, np.where(alike > 0.5, alike, 0).sum(1))
        positive = _sigmoid(np.log(prior / (1 - prior)) + votes @ (np.log(rate1 / rate0) / repeats))
    return positive


def fit_linear(votes: np.ndarray, target: np.ndarray, ridge: float = 0.1, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Weights and bias of a ridge-penalised logistic regression on soft labels (Newton's method)."""
    x = np.column_stack([votes, np.ones(len(votes))]).astype(np.float64)
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(rounds):
        p = _sigmoid(x @ w)
        slope = x.T @ (target - p) - penalty * w
        w += np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(penalty), slope)
    return w[:-1], float(w[-1])


def _chunks(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, list[bytes]]]:
    texts, first = [], 0
    for i, text in enumerate(batch.column(column), 1):
        texts.append(text.as_py() or b"")
        if i == batch.num_rows or sum(map(len, texts)) > CHUNK:
            yield first, texts
            texts, first = [], i


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, most_voters: int = 500,
          id_col: str = "doc_id", text_col: str = "text") -> Classifier:
    """Fit a classifier on at most ``most_rows`` labelled documents, drawn by the hash of their ids.

    ``labels`` has ``id`` and ``toxic`` (0 or 1; others are left out).  Words and word
    beginnings that are much more frequent in toxic documents become lexicon voters,
    up to ``most_voters``; they join :data:`PATTERNS`.  The label model turns the votes into
    probabilities, on which the linear classifier is fitted.  Without toxic labels
    every document gets the same low score.
    """
    spark = docs.sparkSession
    ship_package(spark)
    chosen = labels.where("id is not null and toxic in (0, 1)").orderBy(F.xxhash64("id"), "id").limit(most_rows)
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).join(
        F.broadcast(chosen.select("id", F.col("toxic").cast("long").alias("toxic"))), "id").select("toxic", "text")

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(0).to_numpy()
            for first, texts in _chunks(batch, 1):
                owner, entry = lexicon_entries(texts)
                pairs = np.unique(np.rec.fromarrays([entry, owner]))
                entry, at = np.unique(pairs.f0, return_inverse=True)
                bad = np.bincount(at, toxic[first + pairs.f1], len(entry)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(entry.view(np.int64)), pa.array(bad), pa.array(np.bincount(at, minlength=len(entry)))], ["entry", "bad", "n"])

    bad, n = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    counts = sample.mapInArrow(entries, "entry long, bad long, n long").groupBy("entry").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    best = counts.where((F.col("bad") >= 4) & (F.col("bad") > 0.8 * F.col("n"))).orderBy(F.desc("bad"), "entry").limit(most_voters)
    found = np.sort(np.array([r.entry for r in best.select("entry").collect()], np.int64).view(np.uint64))
    blank = Classifier(found, np.zeros(len(found) + len(PATTERNS)), 0.0)
    prior = (bad + 0.5) / (n + 10)
    if not len(found):
        return Classifier(found, blank.weights, float(np.log(prior / (1 - prior))))

    def fired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _chunks(batch, 1):
                text, voter = blank.votes(texts)
                rows = np.split(voter, np.searchsorted(text, np.arange(1, len(texts))))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first : first + len(texts)],
                                                  pa.array([r.tolist() for r in rows], pa.list_(pa.int64()))], ["toxic", "voters"])

    rows = sample.mapInArrow(fired, "toxic long, voters array<long>").collect()  # at most most_rows short lists
    votes = np.zeros((len(rows), len(blank.weights)), np.float32)
    for i, row in enumerate(rows):
        votes[i, row.voters] = 1
    weights, bias = fit_linear(votes, label_model(votes, np.array([r.toxic for r in rows])))
    return Classifier(found, weights, bias)


def toxicity(docs: DataFrame, classifier: Classifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1) of every row; null and empty texts get the score of a text without votes.

    Only the text is read; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [classifier.scores(texts) for _, texts in _chunks(batch, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores or [np.empty(0)]))], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double")
