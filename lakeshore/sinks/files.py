"""File sinks for the lake: Parquet, CSV, JSON lines and sorted tables.

Every function takes any Hadoop URI. Partitioned writes are clustered by the
partition columns with Spark's ``REBALANCE`` hint first: each task then
writes few files per partition instead of one file per (task, partition)
pair, and adaptive execution splits a partition value that holds a large
share of the rows over several tasks instead of pinning it to one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


# Timestamp text in landed JSON: ISO 8601 with microseconds and zone offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


# Text in delimited files is kept as it is: outer blanks stay, quotes are
# doubled inside quoted values, and a line break inside quotes ends no row.
CSV_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"', "lineSep": "\n"}


def _clustered(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.hint("rebalance", *cols) if cols else df


def parquet_overwrite(df: DataFrame, path: str, compression: str = "snappy") -> None:
    """Replace the whole table at ``path`` (no partitions)."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)


def parquet_append(df: DataFrame, path: str, compression: str = "snappy") -> None:
    """Append rows to an unpartitioned table."""
    df.write.mode("append").option("compression", compression).parquet(path)


def parquet_append_partitions(df: DataFrame, path: str, cols: Sequence[str], compression: str = "snappy") -> None:
    """Append rows into ``col=value`` partition folders."""
    _clustered(df, cols).write.mode("append").option("compression", compression).partitionBy(*cols).parquet(path)


def parquet_replace_partitions(df: DataFrame, path: str, cols: Sequence[str], compression: str = "snappy") -> None:
    """Replace only the partitions present in ``df``; other partitions stay.

    Uses dynamic partition overwrite, so a rerun of a day replaces that day
    and never duplicates it.
    """
    (
        _clustered(df, cols).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy(*cols)
        .parquet(path)
    )


def parquet_replace_table_partitioned(df: DataFrame, path: str, cols: Sequence[str]) -> None:
    """Replace the whole table, laid out in partitions of ``cols``."""
    (
        _clustered(df, cols).write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*cols)
        .parquet(path)
    )


def csv_write(df: DataFrame, path: str, cols: Sequence[str] = (), mode: str = "append",
              header: bool = True, sep: str = ",", dynamic: bool = True) -> None:
    """Write delimited text, optionally partitioned; ``mode='overwrite'`` with
    ``dynamic`` replaces only the partitions present in ``df``."""
    writer = _clustered(df, cols).write.mode(mode).option("header", header).option("sep", sep)
    writer = writer.options(**CSV_TEXT)
    writer = writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    writer = writer.option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    if cols:
        writer = writer.partitionBy(*cols)
    writer.csv(path)


def json_lines_replace_partitions(df: DataFrame, path: str, cols: Sequence[str]) -> None:
    """Write JSON lines (one object per line), replacing the partitions present.

    Timestamps keep microseconds (``JSON_TIMESTAMP_FORMAT``).
    """
    (
        _clustered(df, cols).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .partitionBy(*cols)
        .json(path)
    )


def text_replace_partitions(df: DataFrame, path: str, cols: Sequence[str]) -> None:
    """Write one text column as lines, replacing the partitions present."""
    (
        _clustered(df, cols).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .text(path)
    )


def sorted_partitioned_table(df: DataFrame, path: str, partition_by: Sequence[str], order_by: Sequence[str],
                             mode: str = "overwrite") -> None:
    """Store a table partitioned by ``partition_by`` and sorted by ``order_by``
    inside every file.

    Rows are clustered by the partition columns (adaptive execution may
    split a large partition value over several tasks) and sorted by the
    partition columns first, then the order keys: sorting by the order keys
    alone would be undone when the writer regroups rows by partition. Each
    task writes its own sorted file per partition value. Mode ``overwrite``
    replaces the whole table, so a partition absent from ``df`` goes.
    """
    parts = list(partition_by)
    (
        _clustered(df, parts)
        .sortWithinPartitions(*parts, *order_by)
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy(*parts)
        .parquet(path)
    )
