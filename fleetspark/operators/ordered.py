"""Look-back over ordered groups that stays parallel when one group is huge.

``Window.partitionBy(key).orderBy(...)`` puts every row of a key in one task.
Telemetry is keyed by weather (five values) or by trip (one test drive holds
a tenth of all rows), so a plain window would leave one task with a large
share of the table.  :func:`with_previous` splits each key further into
blocks of consecutive ticks, computes the look-back inside each block, and
carries the last rows of each block into the next one through a small
per-block summary.  The result equals the plain window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark.tables import run_dir

# Block id given to rows whose tick is null; it sorts before every real block,
# as null ticks sort first in the sample order.
NULL_BLOCK = -(2**63)


def _null_safe(df: DataFrame, key: str, i: int) -> tuple[str, str, list[Column]]:
    dtype = df.schema[key].dataType
    if isinstance(dtype, T.StringType):
        fill = F.lit("")
    elif isinstance(dtype, T.BooleanType):
        fill = F.lit(False)
    else:
        fill = F.lit(0).cast(dtype)
    val, isnull = f"__k{i}_v", f"__k{i}_n"
    cols = [F.coalesce(F.col(key), fill).alias(val), F.col(key).isNull().alias(isnull)]
    return val, isnull, cols


# Keys with at most this many rows are looked back with one window per key;
# larger keys are split into tick blocks.  A window partition is buffered by
# one task (spilling to disk), so this bounds the work of any single task.
MAX_KEY_ROWS = 2_000_000


# Target rows per block when a key has to be split.
BLOCK_ROWS = 1_000_000


def largest_key_rows(df: DataFrame, keys: Sequence[str]) -> int:
    """Rows of the most frequent key (one partial-then-final aggregate over the key columns)."""
    top = df.groupBy(*keys).count().agg(F.max("count")).first()[0]
    return int(top or 0)


def choose_block_ticks(df: DataFrame, keys: Sequence[str], block_ticks, auto_block: int = 256) -> int | None:
    """Resolve ``block_ticks="auto"``: no blocks when every key has at most ``MAX_KEY_ROWS`` rows, else ``auto_block`` ticks."""
    if block_ticks != "auto":
        return block_ticks
    return auto_block if has_large_key(df, keys) else None


def has_large_key(df: DataFrame, keys: Sequence[str]) -> bool:
    # No key can be larger than the whole input; a row count of a stored
    # table is answered from file footers, much cheaper than grouping.
    return df.count() > MAX_KEY_ROWS and largest_key_rows(df, keys) > MAX_KEY_ROWS


def even_blocks(df: DataFrame, keys: Sequence[str], order: Sequence[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``df`` with ``__blk``: blocks of about ``block_rows`` rows that follow ``order`` within each key.

    Cut points are sampled over all key and order columns, so neither a crowded
    tick nor the rows without a tick make a large block.  The blocks are written to the shared
    folder, as another sample could cut elsewhere.
    """
    spark = df.sparkSession
    parts = -(-max(df.count(), 1) // block_rows)
    ranged = df.repartitionByRange(parts, *keys, *(F.col(c).asc_nulls_first() for c in order))
    path = run_dir(spark, "look-back")
    ranged.withColumn("__blk", F.spark_partition_id().cast("bigint")).write.parquet(path)
    return spark.read.parquet(path)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    tick: str = "timestamp",
    block_ticks: int | str | None = "auto",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add the values of ``columns`` in the two preceding rows of each key.

    ``order`` names the ordering columns, each ascending with nulls first
    (NaN sorts last), starting with ``tick``.  Adds ``__first`` (no preceding
    row), ``__pos`` (the row's position in the key as a sortable (block, row)
    struct), and ``__p1_<c>`` / ``__p2_<c>`` for every column ``c`` (null when
    that row does not exist).  ``block_ticks=None`` uses one window per key,
    ``"even"`` blocks of about ``block_rows`` rows and a number blocks of
    ``floor(tick / block_ticks)``.  ``"auto"`` takes one window per key unless a key is
    large, and even blocks then.
    """
    keys = list(keys)
    sort = [F.col(c).asc_nulls_first() for c in order]
    if block_ticks == "auto":
        block_ticks = "even" if has_large_key(df, keys) else None
    if block_ticks is None:
        w = Window.partitionBy(*keys).orderBy(*sort)
        rn = F.row_number().over(w)
        out = df.withColumn("__first", rn == 1).withColumn(
            "__pos", F.struct(F.lit(0).cast("bigint").alias("blk"), rn.alias("rn"))
        )
        for c in columns:
            out = out.withColumn(f"__p1_{c}", F.lag(c, 1).over(w))
            out = out.withColumn(f"__p2_{c}", F.lag(c, 2).over(w))
        return out
    if block_ticks != "even" and block_ticks < 2:
        raise ValueError("block_ticks must be at least 2")

    part_cols: list[str] = []
    extra: list[Column] = []
    for i, k in enumerate(keys):
        val, isnull, cols = _null_safe(df, k, i)
        part_cols += [val, isnull]
        extra += cols
    part_cols.append("__blk")
    if block_ticks == "even":
        base = even_blocks(df, keys, order, block_rows).select("*", *extra)
    else:
        block = F.when(F.col(tick).isNull(), F.lit(NULL_BLOCK)).otherwise(
            F.floor(F.col(tick) / F.lit(block_ticks))
        )
        base = df.select("*", *extra, block.alias("__blk"))

    w = Window.partitionBy(*part_cols).orderBy(*sort)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = base.select(
        "*",
        F.row_number().over(w).alias("__rn"),
        F.count(F.lit(1)).over(whole).alias("__cnt"),
        *[F.lag(c, 1).over(w).alias(f"__l1_{c}") for c in columns],
        *[F.lag(c, 2).over(w).alias(f"__l2_{c}") for c in columns],
    )

    # The last two rows of every block, as structs that are non-null when the
    # row exists (the marker field keeps an all-null row distinguishable).
    # Exactly one row of a block matches, so taking the first non-null needs
    # no ordering (values such as variants are not orderable).  Aggregating
    # over struct values would fall back to a sort-based aggregate, so the
    # tails come from the windowed rows instead.
    def tail(back: int) -> Column:
        row = F.struct(F.lit(1).alias("e"), *[F.col(c).alias(c) for c in columns])
        return F.first(F.when(F.col("__cnt") - F.col("__rn") == back, row), ignorenulls=True)

    blocks = marked.where(F.col("__cnt") - F.col("__rn") < 2).groupBy(*part_cols).agg(
        tail(0).alias("__t1"), tail(1).alias("__t2"), F.max("__cnt").alias("__n")
    )
    bw = Window.partitionBy(*part_cols[:-1]).orderBy("__blk")
    carry = blocks.select(
        *part_cols,
        F.lag("__t1", 1).over(bw).alias("__c1"),
        F.when(F.lag("__n", 1).over(bw) >= 2, F.lag("__t2", 1).over(bw))
        .otherwise(F.lag("__t1", 2).over(bw))
        .alias("__c2"),
    )
    joined = marked.join(carry, on=part_cols, how="left")

    rn = F.col("__rn")
    out_cols = [F.col(c) for c in df.columns]
    out_cols.append(((rn == 1) & F.col("__c1").isNull()).alias("__first"))
    out_cols.append(F.struct(F.col("__blk").alias("blk"), rn.alias("rn")).alias("__pos"))
    for c in columns:
        p1 = F.when(rn >= 2, F.col(f"__l1_{c}")).otherwise(F.col("__c1")[c])
        p2 = (
            F.when(rn >= 3, F.col(f"__l2_{c}"))
            .when(rn == 2, F.col("__c1")[c])
            .otherwise(F.col("__c2")[c])
        )
        out_cols += [p1.alias(f"__p1_{c}"), p2.alias(f"__p2_{c}")]
    return joined.select(*out_cols)


def with_prior_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: str,
    tick: str,
    block_ticks: int | str | None = "auto",
    auto_block: int = 3600 * 1_000_000,
) -> DataFrame:
    """Add ``__prior_max``: the largest ``value`` among the earlier rows of the same key.

    Rows are split into blocks of ``block_ticks`` along ``tick`` (the leading
    order column); the maximum inside a block comes from a window over the
    block, the maximum of all earlier blocks from a small per-block summary.
    ``block_ticks`` None uses one window per key; ``"auto"`` decides by the
    size of the largest key.
    """
    keys = list(keys)
    block_ticks = choose_block_ticks(df, keys, block_ticks, auto_block)
    if block_ticks is None:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.select("*", F.max(value).over(w).alias("__prior_max"))
    part_cols: list[str] = []
    extra: list[Column] = []
    for i, k in enumerate(keys):
        val, isnull, cols = _null_safe(df, k, i)
        part_cols += [val, isnull]
        extra += cols
    block = F.when(F.col(tick).isNull(), F.lit(NULL_BLOCK)).otherwise(
        F.floor(F.col(tick) / F.lit(block_ticks))
    )
    base = df.select("*", *extra, block.alias("__blk"))
    blk_cols = part_cols + ["__blk"]
    w = Window.partitionBy(*blk_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = base.select("*", F.max(value).over(w).alias("__in"))
    summary = base.groupBy(*blk_cols).agg(F.max(value).alias("__bmax"))
    sw = Window.partitionBy(*part_cols).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*blk_cols, F.max("__bmax").over(sw).alias("__carry"))
    joined = inside.join(carry, on=blk_cols, how="left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.greatest(F.col("__in"), F.col("__carry")).alias("__prior_max"),
    )
