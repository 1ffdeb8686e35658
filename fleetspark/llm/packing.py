"""Packing of token sequences without mixing documents: pieces of power-of-two length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm import tokenizer
from fleetspark.tables import ship_package

#: Token ids that one output batch holds at least, if there are so many.
BATCH_TOKENS = 1 << 20


def binary_lengths(n: int, longest: int) -> list[int]:
    """Powers of two, from large to small, that add up to ``n``; none exceeds ``longest``."""
    whole, rest = divmod(n, longest)
    return [longest] * whole + [1 << k for k in reversed(range(longest.bit_length())) if rest >> k & 1]


def pack(docs: DataFrame, vocabulary: str | None = None, longest: int = 1024, end_id: int = 0,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every document into pieces whose lengths are powers of two.

    A document's tokens end with ``end_id``.  Its length is written as a sum of
    powers of two up to ``longest`` (itself a power of two), and each summand is one
    piece and one training sequence.  No sequence crosses documents and none is
    padded; batches of one shape come from the rows of one ``length`` (see
    :func:`write_buckets`).  ``vocabulary`` is the path of a tokenizer file.

    Returns ``id``, ``start``, ``length``, ``ids`` (the tokens), ``doc_tokens`` and
    the unique number ``sequence``.  A null or empty text is the end token alone.
    Repeated rows are packed as often as they occur.  Other columns are ignored.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("longest must be a power of two")
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary or tokenizer.default_vocabulary(), encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())  # one file of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.load(spec.value)
        for batch in batches:
            keys, starts, lengths, totals, tokens, held = [], [], [], [], [], 0
            for i, text in enumerate(batch.column(1)):
                ids = np.append(encoder.ids(text.as_py() or ""), end_id)
                sizes = binary_lengths(len(ids), longest)
                keys += [i] * len(sizes)
                starts.append(np.cumsum([0, *sizes[:-1]]))
                lengths += sizes
                totals += [len(ids)] * len(sizes)
                tokens.append(ids.astype(np.int32))
                held += len(ids)
                if held >= BATCH_TOKENS or i == batch.num_rows - 1:
                    lists = pa.ListArray.from_arrays(np.cumsum([0, *lengths]).astype(np.int32), pa.array(np.concatenate(tokens)))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(keys)), pa.array(np.concatenate(starts)), pa.array(lengths, pa.int64()),
                         lists, pa.array(totals, pa.int64())], ["id", "start", "length", "ids", "doc_tokens"])
                    keys, starts, lengths, totals, tokens, held = [], [], [], [], [], 0

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    pieces = rows.mapInArrow(run, f"id {kind}, start long, length long, ids array<int>, doc_tokens long")
    return pieces.withColumn("sequence", F.monotonically_increasing_id())


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write pieces into one folder per length, from which batches of one shape are read."""
    pieces.write.partitionBy("length").parquet(path)
