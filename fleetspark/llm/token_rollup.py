"""Token totals that are maintained from signed changes."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm import tokenizer
from fleetspark.tables import ship_package

KEYS = ("source", "lang", "tokenizer")
MEASURES = ("documents", "tokens", "characters")


def token_counts(docs: DataFrame, version: str, vocabulary: str | None = None, id_col: str = "doc_id") -> DataFrame:
    """``id``, ``source``, ``lang``, ``tokenizer`` (the ``version``), ``tokens`` and ``characters`` of every document.

    ``vocabulary`` is the path of the tokenizer file that ``version`` names.  Null texts have no tokens.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary or tokenizer.default_vocabulary(), encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())  # one file of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.load(spec.value)
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(3)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([len(encoder.ids(t)) for t in texts], pa.int64()), pa.array([len(t) for t in texts], pa.int64())],
                ["id", "source", "lang", "tokens", "characters"])

    rows = docs.select(F.col(id_col).alias("id"), "source", "lang", "text")
    kind = rows.schema["id"].dataType.simpleString()
    counts = rows.mapInArrow(run, f"id {kind}, source string, lang string, tokens long, characters long")
    return counts.withColumn("tokenizer", F.lit(version))


def net_change(inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """Change of documents, tokens and characters by source, language and tokenizer version.

    Both tables come from :func:`token_counts`.  A revised document is deleted with its old
    counts and inserted with its new ones.  Null sources and languages are groups of their own.
    """
    parts = [d.select(*KEYS, F.lit(sign).cast("long").alias("documents"), (sign * F.col("tokens")).alias("tokens"), (sign * F.col("characters")).alias("characters"))
             for d, sign in ((inserted, 1), (deleted, -1)) if d is not None]
    signed = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return signed.groupBy(*KEYS).agg(*(F.sum(m).alias(m) for m in MEASURES))


class Rollup:
    """Committed changes in a shared folder; totals are their sum.

    Every batch has its own folder, with one folder for each attempt to write it.  An
    attempt counts once its write is complete, and only the first complete one of a
    batch does.  So a batch can be committed again after a failure, or by two jobs at once, without being
    counted twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def commit(self, batch: str, change: DataFrame) -> bool:
        """Add the net change of a batch; false if the batch had been committed before."""
        if not re.fullmatch(r"[\w.-]+", batch):
            raise ValueError("a batch name has letters, digits, '_', '.' and '-' only")
        if batch in self.committed():
            return False
        change.coalesce(1).write.parquet(f"{self.path}/{batch}/{uuid.uuid4().hex}")
        return True

    def committed(self) -> dict[str, str]:
        """Folder of the attempt that counts, by batch."""
        jvm = self.spark._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path}/*/*/_SUCCESS")
        found = pattern.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).globStatus(pattern) or []
        done = sorted((s.getModificationTime(), s.getPath().getParent().toString()) for s in found)
        return {path.split("/")[-2]: path for _, path in reversed(done)}

    def totals(self) -> DataFrame:
        """Documents, tokens and characters by source, language and tokenizer version; groups that became empty are left out."""
        folders = list(self.committed().values())
        fields = "source string, lang string, tokenizer string, documents long, tokens long, characters long"
        changes = self.spark.read.schema(fields).parquet(*folders) if folders else self.spark.createDataFrame([], fields)
        return changes.groupBy(*KEYS).agg(*(F.sum(m).alias(m) for m in MEASURES)).where(" or ".join(f"{m} <> 0" for m in MEASURES))
