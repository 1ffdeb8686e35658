"""Nested documents as flat records: one row per document, one field per path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.jsontext import flattened_documents
from fleetspark.tables import ship_package

#: Most different paths that one export file format may have.
MOST_PATHS = 50_000


def flat_documents(files: DataFrame) -> DataFrame:
    """Every object document of every JSON array body, with its leaves and the paths that more than one of them has.

    Returns ``file_name``, ``position``, ``leaves`` (path and value, in order of path) and ``colliding``.
    """
    ship_package(files.sparkSession)
    docs = flattened_documents(files).withColumn("leaves", F.array_sort("leaves"))
    paths = F.col("leaves.path")
    again = F.filter(paths, lambda p, i: (i > 0) & (F.get(paths, i - 1) == p))
    return docs.withColumn("colliding", F.array_distinct(again))


def flat_records(documents: DataFrame, strict: bool = False) -> DataFrame:
    """``file_name``, ``position`` and ``fields``, a map from path to value in order of path.

    Takes :func:`flat_documents`.  A document in which two leaves have the same path would
    lose a value: it is left out (see :func:`collisions`), or fails the job if ``strict``.
    A document without fields has an empty map.
    """
    whole = F.size("colliding") == 0
    fields = F.when(whole, F.map_from_entries("leaves"))
    if strict:
        place = F.concat_ws(" ", F.lit("paths collide in"), "file_name", F.col("position").cast("string"), F.array_join("colliding", ", "))
        return documents.select("file_name", "position", fields.otherwise(F.raise_error(place)).alias("fields"))
    return documents.where(whole).select("file_name", "position", fields.alias("fields"))


def collisions(documents: DataFrame) -> DataFrame:
    """Documents set aside by :func:`flat_records`, one row for each path that collides."""
    return documents.select("file_name", "position", F.explode("colliding").alias("path"))


def write_wide(records: DataFrame, target: str, most_paths: int = MOST_PATHS) -> None:
    """Write records as JSON lines in which every record has every path found in any of them, absent ones as null.

    Paths are found in the records themselves, so new ones need no change here.  Only the
    list of different paths is collected, and refused beyond ``most_paths``.
    """
    paths = records.select(F.explode(F.map_keys("fields")).alias("path")).distinct().limit(most_paths + 1)
    names = sorted(r.path for r in paths.collect())
    if len(names) > most_paths:
        raise ValueError(f"the records have more than {most_paths} different paths")
    absent = F.transform(F.array_except(F.lit(names) if names else F.array().cast("array<string>"), F.map_keys("fields")),
                         lambda p: F.struct(p.alias("key"), F.lit(None).cast("string").alias("value")))
    every = F.map_from_entries(F.array_sort(F.concat(F.map_entries("fields"), absent)))
    records.withColumn("fields", every).write.mode("overwrite").option("ignoreNullFields", False).json(target)
