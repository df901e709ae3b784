"""File sources: Parquet, JSON, delimited text and file listings."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.sinks.files import CSV_TEXT


# An empty field is NULL and a quoted empty one is the empty text. For the reader to tell
# them apart, NULL needs a mark that no text holds: a character for private use.
NO_VALUE = "\ue000"


def _missing(exc: Exception) -> bool:
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


def parquet_scan(spark: SparkSession, path: str, schema: str | None = None, base_path: str | None = None) -> DataFrame:
    """Read a Parquet table, folder or glob.

    Pass ``base_path`` when ``path`` is a glob below a partitioned table, so
    the partition columns above the glob are kept.
    """
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path)


def parquet_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or ``None`` when it does not exist yet."""
    try:
        df = parquet_scan(spark, path, schema)
        df.schema  # resolves the relation, listing the folder
        return df
    except AnalysisException as exc:
        if _missing(exc):
            return None
        raise


def json_scan(spark: SparkSession, path: str, schema: str, multiline: bool = False) -> DataFrame:
    """Read JSON with a declared schema; a top-level array yields a row per element."""
    return spark.read.schema(schema).option("multiLine", multiline).json(path)


def csv_scan(spark: SparkSession, path: str, sep: str = ";", header: bool = True, schema: str | None = None,
             line_breaks: bool = True) -> DataFrame:
    """Read delimited text; every column is a string unless a schema is declared.

    Surrounding blanks and line breaks inside quoted text are kept. An empty
    field reads as NULL, a quoted empty one (``""``) as the empty text. A file is
    read by one task, since a line break in it may not end a row. Where no text holds
    any, ``line_breaks=False`` lets many tasks share a large file.
    """
    reader = (
        spark.read.option("sep", sep).option("header", header)
        .options(**CSV_TEXT).option("multiLine", line_breaks).option("nullValue", NO_VALUE)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
    )
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)


def file_listing(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """One row per file under ``path``: ``path``, ``name``, ``length``, ``modificationTime``.

    Reads only file metadata (no content), so header-only or empty files are
    listed like any other.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path).select("path", "length", "modificationTime")
    return files.withColumn("name", F.regexp_extract("path", r"([^/]+)$", 1))
