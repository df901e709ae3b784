"""Aggregations.

Per-key selections ("latest row per key", "rows at the earliest time") are
written as grouped aggregates rather than window functions: a grouped
aggregate combines partially on the map side, so a key that holds a third of
all rows is reduced inside every input task before the shuffle, while a
window would sort that key's whole group inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.numeric import hash_bucket


def _cols(cols) -> list[Column]:
    cols = [cols] if isinstance(cols, (str, Column)) else list(cols)
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence, payload: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is greatest.

    ``order`` lists columns (or expressions) compared left to right; put a
    unique tie-breaker last to make the choice deterministic. NULL order
    values sort below every value. Returns the key columns followed by
    ``payload`` (all other columns by default).
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys] if payload is None else list(payload)
    order_struct = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(_cols(order))])
    picked = F.max_by(F.struct(*[F.col(c) for c in payload]), order_struct).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence, payload: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is smallest (NULLs first)."""
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys] if payload is None else list(payload)
    order_struct = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(_cols(order))])
    picked = F.min_by(F.struct(*[F.col(c) for c in payload]), order_struct).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """Keep one row per key deterministically: the one with the smallest ``order``.

    Unlike ``dropDuplicates`` the surviving row does not depend on task
    scheduling.
    """
    return earliest_per_key(df, keys, order).select(*df.columns)


def rows_at_group_min(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Every row whose ``col`` equals the minimum of its key group; ties kept.

    Rows with a NULL key or NULL ``col`` never qualify. The minimum is a
    partial aggregate and the join back is on ``keys + [col]``, so a hot key
    spreads over as many shuffle partitions as it has distinct values.
    """
    keys = list(keys)
    valid = df.where(F.col(col).isNotNull())
    for k in keys:
        valid = valid.where(F.col(k).isNotNull())
    firsts = valid.groupBy(*keys).agg(F.min(col).alias(col))
    return valid.join(firsts, on=keys + [col], how="inner").select(*df.columns)


def global_max(df: DataFrame, col: str):
    """Greatest value of ``col`` as a Python value (NULL for an empty input).

    A one-row aggregate: only the scalar reaches the driver.
    """
    return df.agg(F.max(col).alias("m")).first()["m"]


def salted_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    sum_col: str,
    salt_cols: Sequence[str],
    buckets: int = 10,
    count_name: str = "count",
    sum_name: str = "sum",
    sum_type: str | None = None,
) -> DataFrame:
    """Non-NULL count of ``count_col`` and sum of ``sum_col`` per key, in two stages.

    Stage one groups by key and a salt hashed from ``salt_cols``; stage two
    adds the partials. The salt splits a hot key over ``buckets`` reducers,
    and because it is a hash rather than ``rand()`` a retried task rebuilds
    the same partials. The result equals the plain aggregate; a sum over
    only NULLs stays NULL.
    """
    keys = list(keys)
    salted = df.withColumn("_salt", hash_bucket(salt_cols, buckets))
    partial = salted.groupBy(*keys, "_salt").agg(
        F.count(count_col).alias("_n"),
        F.sum(sum_col).alias("_s"),
    )
    total = F.sum("_s")
    if sum_type:
        total = total.cast(sum_type)
    return partial.groupBy(*keys).agg(F.sum("_n").cast("bigint").alias(count_name), total.alias(sum_name))


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, percents: dict[str, int], width: int) -> DataFrame:
    """For each key group, the smallest ``value`` that at least so many percent of its values don't exceed.

    ``percents`` maps result columns to percentages; NULL values don't count. Equal values
    are counted together before the shuffle. Counts by stretches of ``width`` then
    tell in which stretch each result lies, and only the values there are sorted,
    so a group of any size needs little memory.
    """
    keys = list(keys)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, F.floor(F.col(value) / width).alias("_part"), value).agg(F.count("*").alias("_n"))
    parts = counts.groupBy(*keys, "_part").agg(F.sum("_n").alias("_n"))
    group = Window.partitionBy(*keys)
    placed = parts.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_part").alias("_within"), "_n",
                          F.sum("_n").over(group.orderBy("_part")).alias("_upto"), F.sum("_n").over(group).alias("_total"))
    ranks = F.array(*[F.struct(F.lit(name).alias("name"), F.call_function("div", F.col("_total") * p + 99, F.lit(100)).alias("rank"))
                      for name, p in percents.items()])
    wanted = placed.withColumnRenamed("_n", "_here").withColumn("_want", F.explode(ranks))
    wanted = wanted.where("_upto - _here < _want.rank AND _want.rank <= _upto")
    same = F.col("_part") == F.col("_within")
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"_{key}"))
    running = F.sum("_n").over(Window.partitionBy(*keys, "_want.name").orderBy(value))
    reached = counts.join(wanted, same).withColumn("_enough", F.col("_upto") - F.col("_here") + running >= F.col("_want.rank")).where("_enough")
    return reached.groupBy(*keys).agg(*[F.min(F.when(F.col("_want.name") == name, F.col(value))).alias(name) for name in percents])
