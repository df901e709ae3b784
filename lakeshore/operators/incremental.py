"""Incremental loading and table maintenance.

The watermark of an incremental load (the target's greatest time or date) is
read as a one-row aggregate and applied as a typed literal, so the filter
pushes down into the source scan instead of joining source and target.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.text import normalized_hash
from lakeshore.operators.aggregates import global_max

EMPTY_TARGET_DATE = _dt.date(1970, 1, 1)


def target_max(target: DataFrame | None, col: str, partition_col: str | None = None):
    """Greatest ``col`` in the target, or ``None`` when it is missing or empty.

    With ``partition_col`` (a date partition derived from ``col``) the newest
    partition is found first and only it is scanned for the maximum.
    """
    if target is None:
        return None
    if partition_col is not None:
        newest = global_max(target.select(partition_col), partition_col)
        if newest is None:
            return global_max(target.select(col), col)
        return global_max(target.where(F.col(partition_col) == F.lit(newest)).select(col), col)
    return global_max(target.select(col), col)


def newer_than(source: DataFrame, col: str, bound) -> DataFrame:
    """Source rows strictly newer than ``bound``; all rows when ``bound`` is None.

    Rows equal to the bound, older than it or NULL are left out of a
    bounded load; a first load keeps them all, NULLs included.
    """
    if bound is None:
        return source
    return source.where(F.col(col) > F.lit(bound))


def days_after(source: DataFrame, date_col: str, last_loaded) -> DataFrame:
    """Rows whose day is after the target's last day.

    ``None`` and 1970-01-01 both mean the target is empty: every day loads.
    """
    if last_loaded is None or last_loaded == EMPTY_TARGET_DATE:
        return source
    return source.where(F.col(date_col) > F.lit(last_loaded))


def cursor_dates(cursors: DataFrame, datasets: Sequence[str], initial: _dt.date,
                 name_col: str = "table_name", date_col: str = "max_date") -> DataFrame:
    """Last loaded date per requested dataset, or ``initial`` where none is recorded."""
    spark = cursors.sparkSession
    wanted = spark.createDataFrame([(d,) for d in datasets], f"{name_col} string")
    latest = cursors.groupBy(name_col).agg(F.max(date_col).alias("_d"))
    return wanted.join(latest, name_col, "left").select(
        name_col, F.coalesce(F.col("_d"), F.lit(initial)).alias(date_col)
    )


def upsert_by_key(current: DataFrame, writes: DataFrame, key: str, sequence_col: str) -> DataFrame:
    """Insert or replace rows by ``key``; among writes the greatest ``sequence_col`` wins.

    The last write wins even when it carries an older value in any other
    column; keys without writes keep their current row.
    """
    cols = current.columns
    latest = writes.groupBy(key).agg(F.max_by(F.struct(*[c for c in cols if c != key]), F.col(sequence_col)).alias("_w"))
    latest = latest.select(key, *[F.col(f"_w.{c}").alias(c) for c in cols if c != key])
    untouched = current.join(latest.select(key), key, "left_anti")
    return untouched.unionByName(latest)


def backfill_days(cursors: DataFrame, end: _dt.date, inclusive: bool = False,
                  name_col: str = "table_name", date_col: str = "max_date") -> DataFrame:
    """One row per dataset and day from its cursor day up to ``end``.

    The cursor's own day is included (it is fetched again); ``end`` is
    excluded unless ``inclusive``. A cursor on or after the end gives no
    rows, never a reversed range.
    """
    last = F.lit(end) if inclusive else F.date_sub(F.lit(end), 1)
    ranged = cursors.where(F.col(date_col) <= last)
    return ranged.select(name_col, F.explode(F.sequence(F.col(date_col), last)).alias("day"))


def earliest_named_date(files: DataFrame, pattern: str, default: _dt.date, name_col: str = "name") -> DataFrame:
    """Smallest date captured by group 1 of ``pattern`` over file names, or ``default``.

    ``pattern`` must match the whole name, e.g. ``^cards_(\\d{4}-\\d{2}-\\d{2})\\.csv$``.
    """
    day = F.try_to_date(F.regexp_extract(F.col(name_col), pattern, 1), "yyyy-MM-dd")
    matched = files.where(F.col(name_col).rlike(pattern)).select(day.alias("d"))
    return matched.agg(F.coalesce(F.min("d"), F.lit(default)).alias("earliest_date"))


def new_keys_only(source: DataFrame, target: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is absent from the target; a missing target is empty.

    A key that is partly loaded already is skipped whole. A NULL key in the
    source fails the job when the rows are computed (no extra pass over the
    data); NULL keys in the target match nothing.
    """
    keys = list(keys)
    checked = source.select(*[
        F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NULL key {c} in the rows to load"))).otherwise(F.col(c)).alias(c)
        if c in keys else F.col(c)
        for c in source.columns
    ])
    if target is None:
        return checked
    return checked.join(target.select(*keys).distinct(), keys, "left_anti").select(*source.columns)


def apply_assignments(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """``UPDATE ... SET ... WHERE condition`` as one projection.

    Every assignment and the condition read the row as it was before the
    update, so a row changes at most once.
    """
    return df.select(*[
        F.when(condition, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
        for c in df.columns
    ])


def without_newest(df: DataFrame, order: Sequence[str], key: str) -> DataFrame:
    """The table without its single newest row.

    Newest means the greatest ``order`` tuple with NULLs below every value,
    so NULL times are chosen only when all are NULL; put the key last in
    ``order`` to break ties. The newest key is found with a one-row
    aggregate, then removed with an anti join.
    """
    newest = df.agg(F.max_by(F.col(key), F.struct(*[F.col(c) for c in order])).alias(key))
    newest = newest.where(F.col(key).isNotNull())
    return df.join(F.broadcast(newest), key, "left_anti")


def hashed_lookup(patterns: DataFrame, pattern_col: str, hash_col: str = "place_hash") -> DataFrame:
    """Add the normalised hash of each pattern; refuse duplicate hashes.

    Raises ``ValueError`` when two patterns normalise alike, before anything
    is written.
    """
    hashed = patterns.withColumn(hash_col, normalized_hash(pattern_col))
    dupes = hashed.where(F.col(hash_col).isNotNull()).groupBy(hash_col).count().where("count > 1")
    clash = dupes.limit(1).collect()
    if clash:
        raise ValueError(f"patterns normalise to the same key: {clash[0][hash_col]}")
    return hashed


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per physical partition, to see how rows spread after a repartition."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))


def stored_profile(table: DataFrame, partition_col: str) -> DataFrame:
    """Rows and data files of every partition of a stored table, and the rows of its fullest file."""
    by_file = table.groupBy(partition_col, F.input_file_name().alias("_file")).agg(F.count("*").alias("_rows"))
    return by_file.groupBy(partition_col).agg(
        F.sum("_rows").alias("row_count"), F.count("*").alias("files"), F.max("_rows").alias("largest_file_rows")
    )


def row_count_audit(df: DataFrame, date_col: str, mart_name: str, run_time) -> DataFrame:
    """Audit rows: mart name, date, row count per date and the run time as text."""
    counts = df.groupBy(date_col).agg(F.count(F.lit(1)).alias("total_rows"))
    return counts.select(
        F.lit(mart_name).alias("datamart_name"),
        F.col(date_col).cast("string").alias("load_date"),
        "total_rows",
        F.lit(run_time.strftime("%Y-%m-%d %H:%M:%S.%f")).alias("created_at"),
    )
