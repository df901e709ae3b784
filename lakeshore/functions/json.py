"""JSON column functions: strict decoding, encoding and literal conversion."""

from __future__ import annotations

import ast
import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_FIELD = "_corrupt_record"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_corrupt_field(schema: str | T.StructType) -> T.StructType:
    """The struct schema plus a text field that receives undecodable input."""
    struct = as_struct(schema)
    return T.StructType(list(struct.fields) + [T.StructField(CORRUPT_FIELD, T.StringType())])


def as_struct(schema: str | T.StructType) -> T.StructType:
    """A struct type from a DDL string such as ``"id bigint, name string"``."""
    return T.DataType.fromDDL(schema) if isinstance(schema, str) else schema


def decode_object(c, schema: str | T.StructType) -> Column:
    """Decode JSON text (or UTF-8 bytes) to a struct; NULL unless a JSON object.

    Truncated JSON, arrays and scalars give NULL instead of a half-filled
    struct. A field whose value does not fit its declared type is NULL while
    the rest of the object is kept. Fields absent from ``schema`` are ignored.
    """
    text = _col(c).cast("string")
    return _trusted(_parsed(text, schema), is_json(text), text, schema)


def _parsed(text: Column, schema: str | T.StructType) -> Column:
    return F.from_json(text, with_corrupt_field(schema), {"columnNameOfCorruptRecord": CORRUPT_FIELD})


def _trusted(parsed: Column, whole: Column, text: Column, schema: str | T.StructType) -> Column:
    """The parsed struct where ``whole`` says that the text is one JSON value, and that is an object."""
    clean = F.struct(*[parsed[f.name].alias(f.name) for f in as_struct(schema).fields])
    # a flagged row is kept when the flag came from a type mismatch, not from the syntax;
    # the syntax check runs only for flagged rows
    usable = parsed.isNotNull() & whole & (parsed[CORRUPT_FIELD].isNull() | is_json_object(text))
    return F.when(usable, clean)


def with_decoded_object(df: DataFrame, c: str, schema: str | T.StructType, name: str) -> DataFrame:
    """Add ``decode_object(c, schema)`` as a column that is worked out once for each row.

    The optimizer copies a column's expression to every place that uses it, and
    parsing JSON for each of them costs far more than the rest of a job. It leaves
    generated columns alone, so both steps are one-element arrays that are exploded.
    """
    text = F.col(c).cast("string")
    steps = F.struct(_parsed(text, schema).alias("parsed"), is_json(text).alias("whole"))
    parsed = df.withColumn("_json", F.explode(F.array(steps)))
    decoded = _trusted(F.col("_json.parsed"), F.col("_json.whole"), text, schema)
    return parsed.select(*[F.col(x) for x in df.columns if x != name], F.explode(F.array(decoded)).alias(name))


def is_json_object(c) -> Column:
    """True when the text parses as a JSON object; false otherwise, NULL for NULL."""
    text = _col(c).cast("string")
    probe = F.from_json(text, with_corrupt_field("_probe string"), {"columnNameOfCorruptRecord": CORRUPT_FIELD})
    return F.when(text.isNotNull(), probe.isNotNull() & probe[CORRUPT_FIELD].isNull() & is_json(text))


def is_json(c) -> Column:
    """True when the whole text is one JSON value; false otherwise, NULL for NULL.

    The parser stops after the first value, so the text is parsed inside a list
    and inside an object: text after the value breaks at least one of them.
    Keys may repeat.
    """
    text = _col(c).cast("string")
    strict = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": CORRUPT_FIELD}
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", strict)
    held = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), with_corrupt_field("v string"), strict)
    return F.when(text.isNotNull(), F.coalesce(F.size(listed) == 1, F.lit(False)) & held[CORRUPT_FIELD].isNull())


def encode(c) -> Column:
    """JSON text of a struct, array or map column; NULL stays NULL."""
    return F.to_json(_col(c))


def _python_literal_to_json(text: str | None) -> str | None:
    if text is None:
        return None
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return None
    if not _is_plain(value):
        return None
    try:
        converted = json.dumps(value, ensure_ascii=False, allow_nan=False)
        converted.encode()
        return converted
    except UnicodeEncodeError:  # half of a surrogate pair stays an escape
        return json.dumps(value, allow_nan=False)
    except ValueError:
        return None


def _is_plain(value) -> bool:
    if value is None or isinstance(value, (bool, int, float, str)):
        return True
    if isinstance(value, list):
        return all(_is_plain(v) for v in value)
    if isinstance(value, dict):
        return all(isinstance(k, str) and _is_plain(v) for k, v in value.items())
    return False


@F.pandas_udf(T.StringType())
def python_literal_to_json(texts: pd.Series) -> pd.Series:
    """Python literal text (dicts, lists, strings, numbers, True/False/None) to JSON.

    NULL when the text is not such a literal. Arrow-batched; apply it only to
    rows that are not JSON already.
    """
    return texts.map(_python_literal_to_json)
