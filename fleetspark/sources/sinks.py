"""Writers: plain table writes, JSON exports and merged current-state tables.

All writes go through Spark's file commit protocol, so a failed or retried
task never leaves partial files in a committed folder.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write ``df`` to ``path``; overwrite makes a re-run replace, not duplicate, the rows."""
    df.write.mode(mode).format(fmt).save(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Export as JSON lines with null fields written out."""
    df.write.mode(mode).option("ignoreNullFields", False).json(path)


def write_objects(df: DataFrame, uri: str, fmt: str = "json", mode: str = "append") -> None:
    """Write to an object store URI (``s3a://bucket/prefix``); endpoint and keys come from the session."""
    df.write.mode(mode).format(fmt).save(uri)


def seed_or_append(
    spark: SparkSession, seed: DataFrame, new: DataFrame, path: str, fmt: str = "json"
) -> DataFrame:
    """Create the dataset from the seed rows if it is missing, otherwise append the new rows.

    Returns the dataset as it stands afterwards.
    """
    try:
        existing = spark.read.schema(seed.schema).format(fmt).load(path)
        existing.limit(1).collect()
        present = True
    except Exception as err:  # a missing path is reported as an analysis error
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        present = False
    (new if present else seed).write.mode("append").format(fmt).save(path)
    return spark.read.schema(seed.schema).format(fmt).load(path)


class StateTable:
    """A current-state table under one folder, split into parts by a hash of its keys.

    Every version is a small manifest that names the data folder of each part.  A merge
    reads and rewrites only the parts that its updates fall into, and the next manifest
    takes over the folders of all others.  The manifest is written last, so an
    interrupted merge leaves no trace in the state.  The first merge fixes the number of
    parts; folders of earlier versions stay for those who still read them.
    """

    def __init__(self, spark: SparkSession, path: str, parts: int = 64):
        self.spark = spark
        self.path = path
        self.parts = parts

    def _fs(self, path: str):
        """The Hadoop path and its file system."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return path, path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

    def _latest(self) -> int:
        """Number of the last version whose write was completed; -1 before the first one."""
        pattern, fs = self._fs(f"{self.path}/version=*/_SUCCESS")
        done = fs.globStatus(pattern) or []
        return max((int(s.getPath().getParent().getName().split("=")[1]) for s in done), default=-1)

    def _manifest(self) -> dict | None:
        """``parts`` (their number), ``schema`` and ``folders`` by part of the current version."""
        top = self._latest()
        return None if top < 0 else json.loads(self.spark.read.text(f"{self.path}/version={top}").first().value)

    def _read(self, manifest: dict, parts: Collection[str] | None = None) -> DataFrame:
        schema = T.StructType.fromJson(manifest["schema"])
        folders = [f"{self.path}/{f}" for p, f in manifest["folders"].items() if parts is None or p in parts]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame | None:
        """The current state, or None before the first merge."""
        manifest = self._manifest()
        return None if manifest is None else self._read(manifest)

    def _commit(self, rows: DataFrame, parts: int, kept: dict[str, str]) -> DataFrame:
        """Write ``rows``, which have their part in ``__part``, and make them and the ``kept`` folders the state."""
        data = f"data/{uuid.uuid4().hex}"
        rows.hint("rebalance", "__part").write.partitionBy("__part").parquet(f"{self.path}/{data}")
        folder, fs = self._fs(f"{self.path}/{data}/__part=*")
        written = [s.getPath().getName() for s in fs.globStatus(folder) or []]
        manifest = {"parts": parts, "schema": rows.drop("__part").schema.jsonValue(),
                    "folders": kept | {name.split("=")[1]: f"{data}/{name}" for name in written}}
        self._publish(manifest)
        return self._read(manifest)

    def _publish(self, manifest: dict) -> None:
        text = self.spark.createDataFrame([(json.dumps(manifest),)], "value string").coalesce(1)
        text.write.mode("overwrite").text(f"{self.path}/version={self._latest() + 1}")

    def replace(self, state: DataFrame) -> DataFrame:
        """Make ``state`` the current state, and return it as written."""
        return self._commit(state.withColumn("__part", F.lit(0)), 1, {})

    def _merge(self, updates: DataFrame, keys: Sequence[str], merged: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
        """Replace the parts that ``updates`` fall into by what ``merged`` makes of their rows and the updates."""
        manifest = self._manifest()
        parts = manifest["parts"] if manifest else self.parts
        part = F.pmod(F.hash(*keys), F.lit(parts))
        updates = updates.withColumn("__part", part).persist()
        try:
            # At most one row for each part.
            touched = {str(r[0]) for r in updates.select("__part").distinct().collect()} if manifest else set()
            if manifest and not touched:
                return self._read(manifest)
            current = self._read(manifest, touched) if manifest else self.spark.createDataFrame([], updates.drop("__part").schema)
            kept = {p: f for p, f in manifest["folders"].items() if p not in touched} if manifest else {}
            return self._commit(merged(current, updates.drop("__part")).withColumn("__part", part), parts, kept)
        finally:
            updates.unpersist()

    def upsert_rows(self, updates: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
        """Insert new keys and replace a key's row when the update is newer in ``order``.

        Rows with a null order are taken as the oldest.
        """

        def latest(current: DataFrame, new: DataFrame) -> DataFrame:
            rows = current.unionByName(new)
            return rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), F.struct(order)).alias("r")).select("r.*")

        return self._merge(updates, keys, latest)

    def add_rows(self, updates: DataFrame, group: Sequence[str], identity: Sequence[str]) -> DataFrame:
        """Add rows to their groups; one that the group already holds, by ``identity``, is replaced."""

        def together(current: DataFrame, new: DataFrame) -> DataFrame:
            same = [*group, *identity]
            older = current.join(new.select(*(F.col(c).alias(f"__{c}") for c in same)).distinct(),
                                 [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in same], "left_anti")
            return older.unionByName(new)

        return self._merge(updates, group, together)

    def replace_groups(self, updates: DataFrame, group: Sequence[str], stamp: str) -> DataFrame:
        """Replace all rows of a group by the update's rows when the update is not older.

        Rows absent from a newer list are thereby deleted; groups missing
        from the update keep their rows.
        """

        def newer(current: DataFrame, new: DataFrame) -> DataFrame:
            tagged = current.withColumn("__src", F.lit(0)).unionByName(new.withColumn("__src", F.lit(1)))
            winner = tagged.groupBy(*group).agg(F.max(F.struct(F.col(stamp), F.col("__src")))["__src"].alias("__win"))
            cond = [tagged[g].eqNullSafe(winner[g]) for g in group]
            cond.append(tagged["__src"] == winner["__win"])
            return tagged.join(winner, cond, "left_semi").drop("__src")

        return self._merge(updates, group, newer)
