"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.tables import run_dir


class Workspace:
    """Parquet tables below a fresh folder of ``spark.checkpoint.dir``.

    A saved table cuts the lineage: executors that are lost later cannot force
    the steps before it to run again, and generated row numbers stay as they are.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = run_dir(spark, job)
        self._paths: list[str] = []

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the written table."""
        path = self._next(name)
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def save_bucketed(self, df: DataFrame, name: str, key: str) -> DataFrame:
        """Write ``df`` in buckets of ``key``; joins on it then leave this side in place."""
        n, table = int(self.spark.conf.get("spark.sql.shuffle.partitions")), f"{name}_{uuid.uuid4().hex}"
        writer = df.repartition(n, key).write.bucketBy(n, key).sortBy(key)
        writer.option("compression", "zstd").option("path", self._next(name)).saveAsTable(table)
        out = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")  # only the name goes; the files stay
        return out

    def _next(self, name: str) -> str:
        self._paths.append(f"{self.root}/{len(self._paths)}-{name}")
        return self._paths[-1]

    def latest(self) -> int:
        """Position of the table saved last, for :meth:`drop`."""
        return len(self._paths) - 1

    def drop(self, position: int) -> None:
        """Delete a table that this workspace wrote and that nothing reads any more."""
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self._paths[position])
        path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def numbered(ws: Workspace, docs: DataFrame, row: str) -> DataFrame:
    """``docs`` saved with a unique row number, so that repeated or null ids stay apart."""
    return ws.save(docs.withColumn(row, F.monotonically_increasing_id()), "rows")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
