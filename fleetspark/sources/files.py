"""File and object-store sources.

Paths may be local folders or any Hadoop URI (``s3a://``, ``hdfs://``);
object-store endpoints and credentials come from the session configuration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark.operators.logs import trim_white

# Fields of one service-log line, under their wire names.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("@timestamp", T.StringType()),
        T.StructField("@version", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("logger_name", T.StringType()),
        T.StructField("thread_name", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("level_value", T.IntegerType()),
    ]
)


def read_json_logs(
    spark: SparkSession, path: str, glob: str = "*.log", schema: T.StructType | None = LOG_SCHEMA,
    recursive: bool = False,
) -> DataFrame:
    """One row per JSON line of the matching files under ``path`` (a file or a folder).

    Lines that are not JSON objects land in ``_corrupt_record``.  Repeated
    lines in different files are all kept.
    """
    reader = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", recursive)
    if schema is not None:
        schema = T.StructType(schema.fields + [T.StructField("_corrupt_record", T.StringType())])
        reader = reader.schema(schema).option("columnNameOfCorruptRecord", "_corrupt_record")
    return reader.json(path)


def read_log_lines(spark: SparkSession, path: str, glob: str = "*.log", recursive: bool = True) -> DataFrame:
    """Raw log lines as the log jobs expect them: file_path, line_no (1-based), line.

    Line numbers come from each file's text, so a file is read by one task;
    log files are rotated daily and stay small.
    """
    files = (
        spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", recursive)
        .text(path, wholetext=True)
        .select(F.col("_metadata.file_path").alias("file_path"), F.col("value"))
    )
    # A final newline ends the last line rather than starting an empty one.
    body = F.regexp_replace(F.col("value"), r"\r?\n$", "")
    lines = files.select("file_path", F.posexplode(F.split(body, r"\r?\n")).alias("i", "line"))
    return lines.select("file_path", (F.col("i") + 1).cast("int").alias("line_no"), "line")


def read_text(spark: SparkSession, path: str, whole: bool = False) -> DataFrame:
    """Lines stripped of surrounding white space, or each file as one string (``whole``)."""
    df = spark.read.text(path, wholetext=whole)
    return df.select(F.col("_metadata.file_path").alias("file_path"), trim_white(F.col("value")).alias("text"))


def read_json_documents(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """One row per element of each file's top-level JSON array.

    With a schema the elements are typed; without one each is kept as a variant together
    with the file it came from.  A file whose root is no array fails the job.
    """
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file_name"), "value")
    refused = F.raise_error(F.concat(F.lit("the root is no JSON array: "), "file_name"))
    if schema is not None:
        kind = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
        elements = F.when(F.col("value").rlike(r"^\s*\["), F.from_json("value", T.ArrayType(kind))).otherwise(refused)
        return files.select(F.inline(elements))
    root = F.try_variant_get(F.try_parse_json("value"), "$", "array<variant>")
    return files.select("file_name", F.posexplode(F.coalesce(root, refused)).alias("position", "doc"))


def list_objects(spark: SparkSession, uri: str, glob: str | None = None) -> DataFrame:
    """Keys, modification times and sizes of every object under ``uri`` (recursive).

    Only metadata columns are selected, so object contents are never read.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(uri).select("path", "modificationTime", "length")


def read_json_objects(
    spark: SparkSession, uri: str, schema: T.StructType | str | None = None, glob: str = "*.json"
) -> DataFrame:
    """Every ``.json`` object under ``uri`` read as JSON lines, recursively."""
    reader = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(uri)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """CSV with a header; types are inferred (an extra pass) unless a schema is given."""
    reader = spark.read.option("header", True)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)
