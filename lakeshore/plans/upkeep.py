"""Upkeep of lake tables: merging small files, repairing loads, erasing users.

All jobs work on tables in day partitions (``lakeshore.sinks.days``). They first find
the days that need a change and write only those again, so a daily run over a
table of many years costs little more than the days it changes. Running a job
again finds nothing left to do.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.operators.joins import bounded_broadcast
from lakeshore.sinks.days import Day, DayTable

ROWS_PER_FILE = 1_000_000
ROWS_PER_TASK = 2_000_000  # compared by one task


def on_days(column: str, days: Collection[Day]) -> Column:
    """Whether a row's day is one of ``days``; NULL is the day of rows without one."""
    known = [day for day in days if day is not None]
    found = F.col(column).isin(known) if known else F.lit(False)
    return F.coalesce(found, F.lit(False)) | F.col(column).isNull() if None in days else found


def compact(table: DayTable, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Merge the files of days that hold more of them than their rows need.

    A day gets one file for each ``rows_per_file`` rows begun. Days with as few
    files already stay as they are. Returns a row for every day: its rows, and its
    files before and after.
    """
    spark, column = table.spark, table.column
    before = table.file_counts()
    rows = {r[column]: r["count"] for r in table.read().groupBy(column).count().collect()}
    goal = {day: max(1, -(-rows.get(day, 0) // rows_per_file)) for day in before}
    crowded = [day for day, files in before.items() if files > goal[day]]
    after = before
    if crowded:
        sizes = spark.createDataFrame([(day, goal[day]) for day in crowded], "goal_day date, goal int")
        current = table.read(crowded)
        sized = current.join(F.broadcast(sizes), current[column].eqNullSafe(sizes["goal_day"]))
        # rows of one part meet in one task, which writes one file
        part = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.col("goal")) if max(goal.values()) > 1 else F.lit(0)
        gathered = sized.withColumn("part", part).repartition(column, "part").select(current.columns)
        table.replace(gathered, crowded, clustered=True)
        after = table.file_counts()
    report = [(day, rows.get(day, 0), files, after.get(day, 0)) for day, files in before.items()]
    return spark.createDataFrame(report, f"{column} date, row_count bigint, files_before bigint, files_after bigint")


def differing_days(table: DayTable, source: DataFrame) -> dict[Day, int]:
    """Days whose rows differ between table and source, found by row counts and checksums.

    Each comes with its number of rows in both together.
    """
    columns = sorted(c for c in source.columns if c != table.column)
    # NULLs don't change a hash, so they are hashed as flags too
    checksum = F.sum(F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(38,0)"))
    day = F.col(table.column).alias("day")
    sides = [df.groupBy(day).agg(F.count("*").alias("rows"), checksum.alias("checksum")) for df in (source, table.read())]
    both = sides[0].unionByName(sides[1]).groupBy("day", "rows", "checksum").count()
    different = both.where(F.col("count") < 2).groupBy("day").agg(F.sum("rows").alias("rows"))
    return {r["day"]: r["rows"] for r in different.collect()}


def reconcile(table: DayTable, source: DataFrame) -> DataFrame:
    """Make the table hold exactly the rows of ``source``, exact repeats included.

    Late rows that an incremental load missed are added, and rows loaded twice or
    gone from the source are removed. Only days that differ are compared row by row
    and written again. Returns each distinct row whose number differed, with that
    number in the source and in the table before the repair.
    """
    days = differing_days(table, source)
    columns = [c for c in source.columns if c != table.column]
    wanted = source.where(on_days(table.column, days))
    side = lambda df, *here: df.select(*columns, *[F.lit(n).cast("bigint").alias(name) for n, name in zip(here, ("source_rows", "lake_rows"))])
    both = side(wanted, 1, 0).unionByName(side(table.read(days), 0, 1))
    # nearly every row is distinct, so counting before the shuffle would only keep whole files in memory
    tasks = max(table.spark.sparkContext.defaultParallelism, -(-sum(days.values()) // ROWS_PER_TASK))
    counts = both.repartition(tasks, *columns).groupBy(*columns).agg(
        F.sum("source_rows").alias("source_rows"), F.sum("lake_rows").alias("lake_rows"))
    different = session.materialize(counts.where("source_rows <> lake_rows"))
    if days:
        table.replace(wanted, days)
    return different


def erase(table: DayTable, requests: DataFrame, key: str) -> DataFrame:
    """Remove every row whose ``key`` is among the requests; rows with a NULL key stay.

    Returns, for each day that lost rows, how many it lost and kept. Only these days
    are written again, and days left without rows vanish.
    """
    asked = bounded_broadcast(requests.select(F.col(key).alias("asked")).where("asked IS NOT NULL").distinct())
    rows = table.read()
    marked = rows.join(asked, rows[key] == asked["asked"], "left")
    counts = marked.groupBy(F.col(table.column).alias("partition_date")).agg(
        F.count("asked").alias("rows_removed"), (F.count("*") - F.count("asked")).alias("rows_kept"))
    lost = session.materialize(counts.where("rows_removed > 0"))
    days = [r["partition_date"] for r in lost.select("partition_date").collect()]
    if days:
        rows = table.read(days)
        table.replace(rows.join(asked, rows[key] == asked["asked"], "left_anti"), days)
    return lost


def erase_everywhere(tables: dict[str, DayTable], requests: DataFrame, key: str = "user_id") -> DataFrame:
    """Erase the requested users from every named table; one report for all."""
    reports = [erase(table, requests, key).select(F.lit(name).alias("table_name"), "partition_date", "rows_removed", "rows_kept")
               for name, table in tables.items()]
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out
