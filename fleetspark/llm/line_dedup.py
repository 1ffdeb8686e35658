"""Removal of repeated runs of lines, found with a suffix array over line numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.work import Workspace, free_name, numbered


def _ranked(ws: Workspace, windows: DataFrame, key: list[str]) -> DataFrame:
    """Rank the windows that occur more than once; the others are left out.

    Ranks follow the sort order of ``key``: the distinct keys are sorted over the
    cluster and take increasing numbers.
    """
    ranks = windows.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").orderBy(*key)
    ranks = ws.save(ranks.select(*key, F.monotonically_increasing_id().alias("rank")), "ranks")
    return windows.join(ranks, key).drop(*(k for k in key if k != "need"))


def _line_starts(rows: DataFrame, row: str, text: str, min_chars: int) -> DataFrame:
    """Every line with two hashes and the lengths, in lines, of the windows that start at it.

    ``need`` lines from it on are the fewest that hold ``min_chars``.  The windows of
    ``need`` to ``most`` lines are the shortest ones that end at their last line: a
    line more, and the window could start one line later.  A line break counts as a
    character.  Lines too close to the end of their document have no ``need``.
    """
    lines = rows.select(F.col(row).alias("row"), F.posexplode(F.split(text, "\n")).alias("pos", "line")).select(
        "row", "pos", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"),
        (F.length("line") + 1).cast("long").alias("chars"))
    within = Window.partitionBy("row").orderBy("pos")
    lines = lines.withColumn("end", F.sum("chars").over(within)).withColumn("start", F.col("end") - F.col("chars"))
    by_start = Window.partitionBy("row").orderBy("start")
    ahead = by_start.rangeBetween(0, min_chars - 1)
    lines = lines.withColumns({"n": F.count("*").over(ahead), "enough": F.max("end").over(ahead) - F.col("start") >= min_chars})
    # A window may reach up to the line before the one that completes the next line's window.
    most = F.lead(F.col("n") + F.when(F.col("enough"), 0).otherwise(1)).over(by_start)
    return lines.withColumn("most", F.greatest("n", most)).select(
        "row", "pos", "h1", "h2", *(F.when(F.col("enough"), F.col(c)).alias(k) for c, k in (("n", "need"), ("most", "most"))))


def repeated_windows(ws: Workspace, rows: DataFrame, row: str, text: str, min_chars: int) -> DataFrame:
    """Windows of lines that occur more than once, each just long enough from its first line or to its last.

    Both kinds together cover every repeated run of ``min_chars`` or more to its last line.

    Prefix doubling ranks the runs of 1, 2, 4, ... lines from each line by pairs of
    the ranks before.  A window of ``need`` lines is ranked by the two overlapping
    runs of the largest power of two within it.  Lines drop out as soon as their run
    is unique; the doubling ends when no remaining line needs a longer run.
    Windows with one ``rank`` start suffixes that share at least ``min_chars``
    characters: they are one longest-common-prefix interval of the suffix array.
    Returns ``row``, ``pos``, ``need``, ``rank`` and ``width``.
    """
    width = 1
    runs = ws.save(_ranked(ws, _line_starts(rows, row, text, min_chars), ["h1", "h2"]), "runs")
    found = runs.where("need = 1").select("row", "pos", "need", "rank", F.lit(1).alias("width"))
    while runs.where(F.col("most") > width).limit(1).count():
        at = runs.select("row", F.col("pos").alias("next"), F.col("rank").alias("rank2"))
        inside = runs.where((F.col("most") > width) & (F.col("need") <= 2 * width))
        lengths = F.sequence(F.greatest("need", F.lit(width + 1)), F.least("most", F.lit(2 * width)))
        inside = inside.withColumn("need", F.explode(lengths))
        inside = inside.withColumn("next", (F.col("pos") + F.col("need") - width).cast("int")).join(at, ["row", "next"])
        inside = _ranked(ws, inside.withColumnRenamed("rank", "rank1"), ["need", "rank1", "rank2"])
        found = found.unionByName(ws.save(
            inside.select("row", "pos", "need", "rank", F.lit(2 * width).alias("width")), "found"))
        pairs = runs.withColumn("next", F.col("pos") + width).join(at, ["row", "next"])
        runs = ws.save(_ranked(ws, pairs.withColumnRenamed("rank", "rank1"), ["rank1", "rank2"]).drop("next"), "runs")
        width *= 2
    return found


def drop_repeated_runs(docs: DataFrame, min_chars: int = 200, text_col: str = "text") -> DataFrame:
    """Delete the later copies of runs of lines that repeat within or across documents.

    A run counts from ``min_chars`` characters on, line breaks included, so single
    short lines that many documents share stay.  The first copy in row order stays,
    and with it at least one copy of every line; where a run repeats within itself,
    one period of it stays.  Returns all columns and rows of ``docs`` with the text
    shortened, and ``n_lines_removed`` (named with more underscores if ``docs`` has
    that column).  A document whose lines are all copies gets an empty text.  Null
    texts stay null, with no lines removed.
    """
    ws = Workspace(docs.sparkSession, "line-dedup")
    row, runs, removed = (free_name(docs, c) for c in ("row", "runs", "n_lines_removed"))
    rows = numbered(ws, docs, row)
    found = repeated_windows(ws, rows, row, text_col, min_chars)
    first = found.groupBy("width", "rank").agg(F.min(F.struct("row", "pos")).alias("first"))
    later = found.join(first, ["width", "rank"]).where(F.struct("row", "pos") != F.col("first"))
    # Overlapping windows merge into maximal runs.
    before = Window.partitionBy("row").orderBy("pos", "end").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("row").orderBy("pos", "end").rowsBetween(Window.unboundedPreceding, 0)
    later = later.select("row", "pos", (F.col("pos") + F.col("need")).alias("end"))
    later = later.withColumn("opens", (F.col("pos") > F.coalesce(F.max("end").over(before), F.lit(-1))).cast("int"))
    later = later.withColumn("run", F.sum("opens").over(upto))
    spans = later.groupBy("row", "run").agg(F.min("pos").alias("from"), F.max("end").alias("to"))
    spans = spans.groupBy(F.col("row").alias(row)).agg(F.array_sort(F.collect_list(F.struct("from", "to"))).alias(runs))

    def between(lines: Column) -> Column:
        """The lines outside the runs, cut out gap by gap."""
        gaps = F.arrays_zip(F.concat(F.array(F.lit(0)), F.col(runs)["to"]).alias("a"), F.concat(F.col(runs)["from"], F.array(F.size(lines))).alias("b"))
        return F.flatten(F.transform(gaps, lambda g: F.slice(lines, g["a"] + 1, g["b"] - g["a"])))

    kept = F.transform(F.array(F.split(text_col, "\n")), between)[0]  # a list of one, so that the text is split only once
    lost = F.aggregate(runs, F.lit(0).cast("long"), lambda n, r: n + r["to"] - r["from"])
    return rows.join(spans, row, "left").select(
        *(F.when(F.col(runs).isNull(), F.col(c)).otherwise(F.array_join(kept, "\n")).alias(c) if c == text_col else F.col(f"`{c}`")
          for c in docs.columns),
        F.coalesce(lost, F.lit(0)).alias(removed))
