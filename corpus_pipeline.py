"""The corpus pipeline: from raw documents to packed training sequences.

Each stage reads what the one before it kept, as written Parquet.  All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm import decontaminate, jobs, line_dedup, packing, simhash, toxicity
from fleetspark.llm.work import Workspace, free_name, numbered
from fleetspark.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the toxicity classifier scores at the threshold or above."""
    rows, row = _numbered(spark, docs, "toxicity")
    scores = toxicity.toxicity(rows, jobs.toxicity_classifier(spark, docs, sf_dir), id_col=row)
    return _without(rows, scores.where(F.col("score") >= jobs.TOXIC), row)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of repeated runs of lines; the documents stay."""
    shorter = line_dedup.drop_repeated_runs(docs).select(*(F.col(f"`{c}`") for c in docs.columns))
    return shorter.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else shorter


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of SimHash near-duplicates."""
    rows, row = _numbered(spark, docs, "near-duplicates")
    groups = simhash.near_duplicates(rows, id_col=row, shingle=3, radius=2)
    return _without(rows, groups.where("id <> component"), row)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that hold a benchmark item."""
    rows, row = _numbered(spark, docs, "decontamination")
    found = decontaminate.find_benchmark_texts(rows, read_table(spark, sf_dir, "benchmark"), id_col=row)
    return _without(rows, found, row)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut documents into training sequences of at most 1024 tokens."""
    return jobs.piece_digests(packing.pack(docs))


def _numbered(spark: SparkSession, docs: DataFrame, job: str) -> tuple[DataFrame, str]:
    """``docs`` with a row number, so that a decision concerns a row even where ids repeat."""
    row = free_name(docs, "row")
    return numbered(Workspace(spark, job), docs, row), row


def _without(rows: DataFrame, rejected: DataFrame, row: str) -> DataFrame:
    return rows.join(rejected.select(F.col("id").alias(row)).distinct(), row, "left_anti").drop(row)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs, ws = read_table(spark, sf_dir, "documents"), Workspace(spark, "corpus")
    for name, stage in STAGES[:-1]:
        docs = ws.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
