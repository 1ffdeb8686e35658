"""Access to the raw tables and to the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import Column, DataFrame, SparkSession


#: Largest table that is spread over the cores by a shuffle.
SPREAD_BYTES = 1 << 30


def read_table(spark: SparkSession, base_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base_dir``.

    Tables are stored as ``<base_dir>/<name>.parquet`` (a file or a folder of
    part files).  Column pruning and filters reach the Parquet scan.
    ``spread`` is for tables whose rows need heavy per-row parsing: see
    :func:`spread_rows`.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    return spread_rows(df) if spread else df


def spread_rows(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster when the scan yields fewer splits than there are cores.

    A small table stored as one file is read by one task; per-row parsing
    (JSON, bit fields) would then use one core.  Inputs of more than
    ``SPREAD_BYTES`` are returned unchanged, so no shuffle is added at scale.
    """
    if df.isStreaming or df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() > SPREAD_BYTES:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


#: Rows that :func:`deal_rows` gives to a task.
TASK_ROWS = 250_000


def deal_rows(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Deal rows to tasks of about :data:`TASK_ROWS` by ``keys``, one task for each core at least.

    Compressed columns make a split of a file hold many millions of rows.  Steps that
    sort or group all rows of a task then need memory for them; dealt rows bound it.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // TASK_ROWS))
    return df.repartition(parts, *keys)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``.

    Jobs that run Python on executors (pandas UDFs, stateful stream grading)
    pickle functions by module path.  The package is zipped once and added
    with ``addPyFile`` (as ``--py-files`` would), so workers can import it
    whatever their working directory or installed packages.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="fleetspark-pkg-"), "fleetspark.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream checkpoints and sink output below
    this folder, so that every executor can reach them and they survive the
    loss of any one machine.  On a cluster the setting must be present.  In
    local mode, where one machine is the whole cluster, a fresh folder is
    created and named in the session when the setting is missing.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    path = tempfile.mkdtemp(prefix="fleetspark-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd"))
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the shared folder; returns that folder."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd"))
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return os.path.join(shared_dir(spark), "fleetspark", f"{job}-{uuid.uuid4().hex}")
