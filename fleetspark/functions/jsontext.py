"""JSON helpers: decoding and encoding columns, and flattening documents.

Flattening keeps number text exactly as written ('10.0' stays '10.0'),
which Spark's JSON readers do not do, so it runs in Python over Arrow
batches of whole documents; everything around it stays in the JVM.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Leaves of documents that Python holds before it passes them on; one document is never cut.
MOST_LEAVES = 20_000


class _Number(str):
    """A JSON number kept as the text it was written with."""


class _Object(list):
    """A JSON object as its (key, value) pairs, repeated keys included."""


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _load(text: str):
    return json.loads(
        text,
        parse_int=_Number,
        parse_float=_Number,
        parse_constant=_refuse,
        object_pairs_hook=_Object,
    )


def _walk(value, path: str, out: list) -> None:
    if isinstance(value, _Object):
        if not value:
            out.append((path, "{}"))
        for key, child in value:
            _walk(child, f"{path}_{key}" if path else key, out)
    elif isinstance(value, list):
        if not value:
            out.append((path, "[]"))
        for i, child in enumerate(value):
            _walk(child, f"{path}_{i}" if path else str(i), out)
    elif value is None:
        out.append((path, None))
    elif isinstance(value, bool):
        out.append((path, "true" if value else "false"))
    else:
        out.append((path, str(value)))


def document_leaves(text: str | None) -> list[tuple[int, list[tuple[str, str | None]]]]:
    """Position and (path, value) leaves of every object element of a JSON array text."""
    if text is None:
        return []
    try:
        root = _load(text)
    except ValueError:
        return []
    if not isinstance(root, list) or isinstance(root, _Object):
        return []
    documents = []
    for position, element in enumerate(root):
        if isinstance(element, _Object):
            # Leaves are the document's nested values; an empty document has none.
            leaves: list = []
            for key, child in element:
                _walk(child, key, leaves)
            documents.append((position, leaves))
    return documents


def flatten_array_text(text: str | None) -> list[dict]:
    """Leaves of every object element of a JSON array text, as (position, path, value)."""
    return [{"position": i, "path": p, "value": v} for i, leaves in document_leaves(text) for p, v in leaves]


def document_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """File name, position and leaves of every object document, from batches of file names and JSON array texts."""
    for batch in batches:
        names, positions, ends, paths, values = [], [], [0], [], []

        def packed() -> pa.RecordBatch:
            leaves = pa.StructArray.from_arrays([pa.array(paths, pa.string()), pa.array(values, pa.string())], ["path", "value"])
            return pa.RecordBatch.from_arrays(
                [pa.array(names, batch.schema.field(0).type), pa.array(positions, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), leaves)], ["file_name", "position", "leaves"])

        for file_name, body in zip(*batch.columns):
            for position, leaves in document_leaves(body.as_py()):
                names.append(file_name.as_py())
                positions.append(position)
                paths += (path for path, _ in leaves)
                values += (value for _, value in leaves)
                ends.append(len(paths))
                if len(paths) + len(names) >= MOST_LEAVES:
                    yield packed()
                    names, positions, ends, paths, values = [], [], [0], [], []
        yield packed()


def flattened_documents(files: DataFrame) -> DataFrame:
    """Every object document of the JSON array texts in ``body``: ``file_name``, ``position`` and ``leaves`` (path and value).

    Python passes documents on a few thousand leaves at a time, so its memory does
    not depend on how many texts come in one batch.
    """
    name = files.schema["file_name"].dataType.simpleString()
    return files.select("file_name", "body").mapInArrow(
        document_batches, f"file_name {name}, position int, leaves array<struct<path: string, value: string>>")


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``, each evaluated exactly once per row.

    Filters on a plain projection are pushed below it by substituting the
    column's expression, so an expensive parse used in a filter and in the
    output would run twice.  Producing the columns from a one-element
    generator stops that substitution.
    """
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select("*", F.inline(packed))


def _wrapped(text: Column) -> Column:
    """The value followed by a checksum of its text, as one JSON array.

    Spark's parser stops after the first value and ignores what follows it.  Only if
    ``text`` is one whole value is the checksum the second element.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def is_json(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value, with white space around it at most."""
    checksum = F.try_variant_get(_wrapped(text), "$[1]", "bigint")
    return F.coalesce(checksum == F.xxhash64(text), F.lit(False))


def parse_whole(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the column ``text`` as a variant, null unless it is exactly one JSON value."""
    once = evaluate_once(df, __wrapped=_wrapped(F.col(text)))
    whole = F.try_variant_get("__wrapped", "$[1]", "bigint") == F.xxhash64(text)
    value = F.when(whole, F.try_variant_get(F.col("__wrapped"), "$[0]", "variant"))
    return evaluate_once(once, **{name: value}).drop("__wrapped")


@F.pandas_udf(T.StructType([T.StructField("kind", T.StringType()), T.StructField("elements", T.ArrayType(T.StringType()))]))
def read_slowly(bodies: pd.Series) -> pd.DataFrame:
    """Root type of each JSON text, and the elements of arrays as texts of their own.

    For valid texts that a variant cannot hold whole: very large ones, and those
    with repeated keys, of which the last one counts.  Invalid and null texts give nulls.
    """
    rows = []
    for body in bodies:
        try:
            root = None if body is None else json.loads(body, parse_constant=_refuse)
            kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
            kind = None if body is None else kinds.get(type(root), "number")
        except ValueError:
            root, kind = None, None
        rows.append((kind, [json.dumps(e, ensure_ascii=False) for e in root] if kind == "array" else None))
    return pd.DataFrame(rows, columns=["kind", "elements"])


def decode_json(df: DataFrame, schema: T.StructType | str, column: str = "value") -> DataFrame:
    """Bytes or text -> JSON -> typed fields, as ``data``."""
    text = F.col(column).cast("string")
    return df.withColumn("data", F.from_json(text, schema))


def encode_json(columns: list[Column]) -> Column:
    """One JSON object per row with nulls written out, as UTF-8 bytes."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).cast("binary")


def json_kind(v: Column) -> Column:
    """The JSON type of a variant: object, array, string, number, boolean or null."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .otherwise("number")
    )


def json_kind_of_text(text: Column, parsed: Column) -> Column:
    """The JSON type of ``text`` (already trimmed) given its parsed variant (null when invalid).

    Reads only the first character, where ``json_kind`` walks the whole value.
    """
    first = F.substring(text, 1, 1)
    return (
        F.when(parsed.isNull(), F.lit(None))
        .when(first == "{", "object")
        .when(first == "[", "array")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean")
        .when(first == "n", "null")
        .otherwise("number")
    )


def container_kind(v: Column) -> Column:
    """'object', 'array', 'null' or 'scalar' for a variant, looking at its top level only."""
    return (
        F.when(v.isNull(), F.lit(None))
        .when(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), "object")
        .when(F.try_variant_get(v, "$", "array<variant>").isNotNull(), "array")
        .when(F.is_variant_null(v), "null")
        .otherwise("scalar")
    )


INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def is_json_integer(v: Column) -> Column:
    """True when the variant holds an integer written without a fraction."""
    return F.schema_of_variant(v).isin(INTEGER_KINDS)
