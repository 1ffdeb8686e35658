"""Relational tables over JDBC: partitioned reads, batched appends and a row cursor.

Connection settings (URL, user, password, driver) are passed by the caller
as a dict; nothing is read from the environment.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession


def read_table(
    spark: SparkSession,
    conn: dict,
    table: str,
    partition_by: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Full scan of a table; with ``partition_by`` and bounds it is read by parallel range queries."""
    reader = spark.read.format("jdbc").options(**conn).option("dbtable", table)
    if partition_by is not None:
        reader = (
            reader.option("partitionColumn", partition_by)
            .option("lowerBound", lower).option("upperBound", upper)
            .option("numPartitions", partitions)
        )
    return reader.load()


def cut_points_sql(table: str, column: str, partitions: int) -> str:
    """Query for the least value of each of ``partitions`` equally large shares of the rows, in order of ``column``."""
    shares = f"SELECT {column} AS c, NTILE({partitions}) OVER (ORDER BY {column}) AS share FROM {table} WHERE {column} IS NOT NULL"
    return f"SELECT MIN(c) AS c FROM ({shares}) shares GROUP BY share"


def range_predicates(column: str, cuts: Iterable) -> list[str]:
    """Conditions of which every row meets exactly one: the ranges between the cut points, the first with the nulls."""
    # The least cut point has no rows below it.
    points = [sql_literal(c) for c in sorted(set(cuts))[1:]]
    if not points:
        return ["1 = 1"]
    between = [f"{column} >= {a} AND {column} < {b}" for a, b in pairwise(points)]
    return [f"{column} < {points[0]} OR {column} IS NULL", *between, f"{column} >= {points[-1]}"]


def read_table_evenly(spark: SparkSession, conn: dict, table: str, column: str, partitions: int = 8) -> DataFrame:
    """Full scan of a table by range queries that return about equally many rows, however the values are spread.

    The database sorts ``column`` once, so it should have an index.  Rows that share one value stay together.
    """
    cuts = spark.read.format("jdbc").options(**conn).option("query", cut_points_sql(table, column, partitions)).load()
    options = {k: v for k, v in conn.items() if k != "url"}
    # One cut point for each partition.
    predicates = range_predicates(column, (r[0] for r in cuts.collect() if r[0] is not None))
    return spark.read.jdbc(conn["url"], table, predicates=predicates, properties=options)


def append_table(df: DataFrame, conn: dict, table: str, batch_size: int = 10_000) -> None:
    """Append rows in batched inserts; the table is created when missing.  Errors fail the job."""
    df.write.format("jdbc").options(**conn).option("dbtable", table).option(
        "batchsize", batch_size
    ).mode("append").save()


# Declared column types of the service-log table; messages take the database's own unbounded text type.
LOG_TABLE_TYPES = (
    "timestamp VARCHAR(64), version VARCHAR(16), logger_name VARCHAR(255), "
    "thread_name VARCHAR(255), level VARCHAR(16), level_value INT"
)


def write_log_table(df: DataFrame, conn: dict, table: str, column_types: str = LOG_TABLE_TYPES) -> None:
    """Append to the log table, creating it with declared column types when missing."""
    df.write.format("jdbc").options(**conn).option("dbtable", table).option(
        "createTableColumnTypes", column_types
    ).mode("append").save()


def sql_literal(value) -> str:
    """A cursor value as SQL text: numbers as they are, dates, times and text quoted."""
    if isinstance(value, (int, float, Decimal)) and not isinstance(value, bool):
        return str(value)
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    raise TypeError(f"no cursor can have the type {type(value).__name__}")


def new_rows_sql(table: str, cursor: str, after, upto) -> str:
    """Subquery for the rows with ``after < cursor <= upto``; a null ``after`` sets no lower limit, a null ``upto`` takes no row."""
    if upto is None:
        where = "1 = 0"
    else:
        where = f"{cursor} <= {sql_literal(upto)}" + ("" if after is None else f" AND {cursor} > {sql_literal(after)}")
    return f"(SELECT * FROM {table} WHERE {where}) new_rows"


def read_new_rows(
    spark: SparkSession, conn: dict, table: str, cursor: str, after=None, upto=None, partitions: int = 8
) -> DataFrame:
    """Rows with ``after < cursor <= upto`` (``upto`` defaults to the current maximum).

    The first pass has no ``after``; an empty table gives no rows.  The cursor
    column must grow in commit order.  The caller stores ``upto`` as the next
    ``after`` only once the rows have been written downstream.
    """
    if upto is None:
        upto = (
            spark.read.format("jdbc").options(**conn)
            .option("query", f"SELECT MAX({cursor}) AS m FROM {table}").load().first()[0]
        )
    df = spark.read.format("jdbc").options(**conn).option("dbtable", new_rows_sql(table, cursor, after, upto))
    if isinstance(after, int) and isinstance(upto, int) and upto > after:
        df = (
            df.option("partitionColumn", cursor).option("lowerBound", after + 1)
            .option("upperBound", upto + 1).option("numPartitions", partitions)
        )
    return df.load()
