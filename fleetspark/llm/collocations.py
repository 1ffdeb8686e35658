"""Collocations: phrases whose parts occur together far more often than they would by chance."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.phrase_index import PhraseIndex, numbering
from fleetspark.llm.work import Workspace
from fleetspark.tables import ship_package

#: Words that one index holds; longer texts are indexed in parts.
SHARD = 1 << 20
#: Bytes of text that are split into words at once.
CHUNK = 1 << 22

#: A-Z become lower case; the characters that end a piece become a line feed.
FOLDED = bytes(ord("\n") if chr(b) in ".,;:!?\n\v\f\r" else ord(chr(b).lower()) if b < 128 else b for b in range(256))


#: Stands between pieces and is no part of any text in UTF-8.
END = b"\xff"


def word_numbers(text: bytes, numbers: dict[bytes, int]) -> np.ndarray:
    """The number of every word of ``text`` in order, that of :data:`END` around pieces."""
    text, at, parts = text.translate(FOLDED), 0, [np.full(1, numbers[END], np.int32)]
    while at < len(text):
        cut = text.find(b" ", at + CHUNK)
        cut = len(text) if cut < 0 else cut
        words = text[at:cut].replace(b"\n", b" " + END + b" ").split()
        parts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
        at = cut
    return np.concatenate(parts)


def indexed_parts(text: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of ``text`` of bounded size with a sign; signed counts of phrases in the parts add up to those in the text.

    Neighbouring parts share the words in which a phrase can lie across the cut.  Phrases
    within these words are counted in both parts, so they are taken off once.
    """
    shared = longest - 1
    cuts = range(SHARD, len(text), SHARD)
    for at in range(0, len(text), SHARD):
        yield 1, text[at : at + SHARD + shared]
    if len(cuts) and shared:
        yield -1, np.concatenate([np.append(text[at : at + shared], 0) for at in cuts])


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 1, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Occurrences of every phrase of up to ``longest`` words, in each language in which it has ``least`` or more.

    A-Z are lower-cased; texts are cut into pieces at ``. , ; : ! ?`` and line ends, and
    these into words at spaces and tabs.  Each task indexes its texts in shards of about a million words
    and lists the phrases of a shard; Spark adds the counts up.  Phrases one word short of the
    longest are not sent: they occur as often as all their continuations together, the end of a piece being one.

    Returns ``lang``, ``phrase`` (joined by spaces) and ``count``; the phrase without words
    counts all words of the language.  Null texts are empty, a null language is called ``und``.
    Repeated rows count as often as they occur; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def listed(lang: str, parts: list[np.ndarray], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
        names = pa.array([b"", *islice(numbers, 1, None)], pa.binary()).cast(pa.string())

        def rows(head: pa.Array, last: pa.Array | str, counts: np.ndarray) -> pa.RecordBatch:
            last = pa.repeat(last, len(counts)) if isinstance(last, str) else last
            return pa.RecordBatch.from_arrays([pc.binary_join_element_wise(lang, head, "\t"), last, pa.array(counts)], ["head", "last", "count"])

        text = np.concatenate(parts)
        yield rows(pa.array([""]), "", np.array([np.count_nonzero(text)]))
        for sign, text in indexed_parts(text, longest):
            shorter = None
            for phrases in PhraseIndex(text, longest).all():
                length = phrases.words.shape[1]
                if shorter and length == longest:
                    ended = shorter.counts - np.bincount(phrases.extended, phrases.counts, len(shorter.counts)).astype(np.int64)
                    yield rows(heads.filter(pa.array(ended > 0)), "", sign * ended[ended > 0])
                    yield rows(heads.take(pa.array(phrases.extended)), names.take(pa.array(phrases.words[:, -1])), sign * phrases.counts)
                else:
                    heads = pc.binary_join_element_wise(*(names.take(pa.array(c)) for c in phrases.words.T), " ")
                    if length != longest - 1:
                        yield rows(heads, "", sign * phrases.counts)
                shorter = phrases

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: dict[str, tuple[list[np.ndarray], dict[bytes, int]]] = {}
        held = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                parts, numbers = texts.setdefault(lang, ([], numbering()))
                parts.append(word_numbers(text.as_py() or b"", numbers))
                held += len(parts[-1])
                if held >= SHARD:
                    for name, shard in texts.items():
                        yield from listed(name, *shard)
                    texts, held = {}, 0
        for name, shard in texts.items():
            yield from listed(name, *shard)

    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    # Phrases of a shard are all different, so adding up before the shuffle would not pay.
    shared = texts.mapInArrow(run, "head string, last string, count long").repartition("head")
    of_head = Window.partitionBy("head").orderBy("last")
    counts = shared.groupBy("head", "last").agg(F.sum("count").alias("count")).select(
        "*", F.sum("count").over(of_head.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("all"),
        F.row_number().over(of_head).alias("row"))
    whole = F.when((F.col("last") != "") & (F.col("count") >= least), F.struct(F.concat_ws(" ", "head", "last").alias("phrase"), "count"))
    head = F.when((F.col("row") == 1) & ((F.col("all") >= least) | F.col("head").endswith("\t")), F.struct(F.col("head").alias("phrase"), F.col("all").alias("count")))
    found = counts.select(F.explode(F.filter(F.array(whole, head), F.isnotnull)).alias("p")).select("p.*")
    return found.select(F.regexp_extract("phrase", r"(?s)\A(.*)\t", 1).alias("lang"), F.substring_index("phrase", "\t", -1).alias("phrase"), "count")


def firmness(a: str, l: str, r: str) -> Column:
    """``a * a / (l * r)`` in millionths, rounded down; exact for counts up to 10**13."""
    a, l, r = (f"cast({c} as decimal(19, 0))" for c in (a, l, r))
    return F.expr(f"(1000000 * {a} * {a}) div ({l} * {r})")


def best_ranked(found: DataFrame, most: int) -> DataFrame:
    """The first ``most`` collocations of each language by score, occurrences and phrase, with their ``rank``.

    Parts of a language are ranked first, so that no task sorts all phrases of one.
    """
    order = F.desc("score"), F.desc("a"), F.asc("phrase")
    parts = found.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    parts = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= most)
    ranked = parts.drop("part").withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= most)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Phrases of two to ``longest`` words that occur ``least`` times or more, scored by how firmly they hold together.

    A phrase that occurs ``a`` times is cut in two parts that occur ``l`` and ``r`` times;
    its score is ``a * a / (l * r)`` in millionths, rounded down, at the cut where that is
    lowest (at the first of several).  A phrase is left out if a longer one that contains it
    has ``covered`` per cent of its occurrences or more.

    Returns ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and
    ``score`` (see :func:`firmness`).  Texts and languages are read as in :func:`phrase_counts`; an empty table gives no rows.
    """
    ws = Workspace(docs.sparkSession, "collocations")
    counts = ws.save(phrase_counts(docs, longest, least, lang_col, text_col), "counts")
    sizes = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    phrases = counts.where("phrase <> ''").withColumn("length", F.size(F.split("phrase", " ")))

    words = F.split("phrase", " ")
    candidates = phrases.where("length > 1").withColumnRenamed("count", "a")
    cuts = candidates.select("lang", "phrase", "a", "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice(words, 1, F.col("k")), " ").alias("first"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("length")), " ").alias("rest"))
    scored = cuts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"]).join(
        phrases.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
    score = firmness("a", "l", "r").alias("score")
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    # Of all longer phrases around a phrase, one with a single further word is the most frequent.
    inner = F.array(F.slice(words, 1, F.col("length") - 1), F.slice(words, 2, F.col("length") - 1))
    longer = candidates.where("length > 2").select("lang", F.explode(inner).alias("part"), "a").groupBy(
        "lang", F.array_join("part", " ").alias("phrase")).agg(F.max("a").alias("longer"))
    free = best.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    return free.join(sizes, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
