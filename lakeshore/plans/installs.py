"""App installs: lake loads and install reporting.

The operational ``app_installs`` table has no key; rows are appended as
users install. The lake copy is partitioned by install date and loaded
incrementally: each run appends the rows newer than the lake's latest
install time. A missing or empty lake table means a first, full load.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.functions.text import normalize_key
from lakeshore.functions.time import event_date
from lakeshore.operators.aggregates import global_max, rows_at_group_min
from lakeshore.operators.incremental import newer_than, stored_profile
from lakeshore.sinks.days import DayTable
from lakeshore.sinks.files import CSV_TEXT
from lakeshore.sources.files import csv_scan
from lakeshore.tables import APP_INSTALLS_SCHEMA, read_table

# Jobs that take (spark, folder of input tables); see lakeshore.cli.
FOLDER_JOBS = (
    "installs_initial_load",
    "first_install_per_user",
    "installs_per_os",
    "installs_os_normalized",
    "installs_daily_counts",
    "installs_csv_layout_export",
    "install_partition_profile",
)

LAKE_COLUMNS = ["user_id", "os", "ts", "event_date"]
LAYOUTS = ("single", "partitioned", "per_partition")


def with_event_date(installs: DataFrame) -> DataFrame:
    """Install rows with ``event_date``, the calendar date of ``ts``."""
    return installs.select("user_id", "os", "ts", event_date("ts").alias("event_date"))


def install_lake(spark: SparkSession, path: str) -> DayTable:
    """The lake copy of the installs, in partitions of ``event_date``."""
    return DayTable(spark, path, "event_date", APP_INSTALLS_SCHEMA)


def load_increment(spark: SparkSession, source: DataFrame, target_path: str) -> DataFrame:
    """Append to the lake the source rows newer than the lake's latest ``ts``.

    Strictly newer: rows equal to the latest time, older or NULL are not
    appended. A missing or empty target loads every row, NULL times
    included; nothing is newer than a target whose times are all NULL.
    Returns the appended rows, computed once before the write.
    """
    table = install_lake(spark, target_path)
    days = table.days()
    dated = [day for day in days if day is not None]
    bound = global_max(table.read([max(dated)]), "ts") if dated else None
    newer = source.where(F.lit(False)) if days and not dated else newer_than(source, "ts", bound)
    increment = session.materialize(with_event_date(newer))
    table.append(increment)
    return increment


def installs_initial_load(spark: SparkSession, tables: str, target_path: str | None = None) -> DataFrame:
    """First load into a lake table that does not exist yet: every install."""
    session.prepare(spark)
    target = target_path or session.new_location(spark, "lake-app-installs")
    return load_increment(spark, read_table(spark, tables, "app_installs"), target)


def install_partition_profile(spark: SparkSession, tables: str, target_path: str | None = None) -> DataFrame:
    """Load the install table and profile its partitions as stored, to check the layout the loader writes."""
    target = target_path or session.new_location(spark, "lake-app-installs")
    installs_initial_load(spark, tables, target)
    return stored_profile(spark.read.parquet(target), "event_date")


def first_installs(installs: DataFrame) -> DataFrame:
    """Each user's rows at their earliest install time; ties and repeats kept."""
    return rows_at_group_min(installs.select("user_id", "os", "ts"), ["user_id"], "ts")


def first_install_per_user(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's first install rows (ties kept), ignoring NULL users and times."""
    session.prepare(spark)
    return first_installs(read_table(spark, tables, "app_installs"))


def installs_per_os(spark: SparkSession, tables: str) -> DataFrame:
    """Installs per ``os`` value as stored, most frequent first (ties by os, NULL last)."""
    session.prepare(spark)
    counts = read_table(spark, tables, "app_installs").groupBy("os").agg(F.count(F.lit(1)).alias("installs"))
    return counts.orderBy(F.col("installs").desc(), F.col("os").asc_nulls_last())


def installs_os_normalized(spark: SparkSession, tables: str) -> DataFrame:
    """Installs per operating system after trimming spaces and folding case.

    ``os_key`` is the normalised value (NULL stays one group); ``variants``
    counts the distinct spellings stored for it, to size the dirty values.
    """
    session.prepare(spark)
    installs = read_table(spark, tables, "app_installs")
    return installs.groupBy(normalize_key("os").alias("os_key")).agg(
        F.count(F.lit(1)).alias("installs"),
        F.count_distinct("os").alias("variants"),
    )


def installs_daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Installs and distinct installing users per install date (NULL ts is one group)."""
    session.prepare(spark)
    installs = read_table(spark, tables, "app_installs")
    return installs.groupBy(event_date("ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("installs"),
        F.count_distinct("user_id").alias("users"),
    )


def has_line_breaks(df: DataFrame) -> bool:
    """Whether any text holds a line break, so that lines of its CSV export aren't always rows."""
    texts = [F.col(name).rlike("[\\r\\n]") for name, kind in df.dtypes if kind == "string"]
    return bool(texts) and not df.where(reduce(or_, texts)).isEmpty()


def export_layout(df: DataFrame, path: str, layout: str, partition_col: str = "event_date") -> None:
    """Write comma CSV with header in one of three layouts.

    ``single``: one file, so by definition one task writes every row;
    ``partitioned``: a folder per partition value, files as the tasks produce
    them; ``per_partition``: a folder per value holding exactly one file, so
    one task writes each value. Blanks are written as stored.
    """
    writer_df = df
    if layout == "single":
        writer_df = df.repartition(1)
        cols: tuple = ()
    elif layout == "partitioned":
        cols = (partition_col,)
    elif layout == "per_partition":
        writer_df = df.repartition(F.col(partition_col))
        cols = (partition_col,)
    else:
        raise ValueError(f"unknown layout {layout!r}")
    (
        (writer_df.write.partitionBy(*cols) if cols else writer_df.write)
        .mode("overwrite")
        .option("header", True)
        .options(**CSV_TEXT)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )


def read_layout(spark: SparkSession, path: str, day: _dt.date, line_breaks: bool = True) -> DataFrame:
    """Read one exported layout back with declared types, keeping one day.

    For the partitioned layouts the day filter prunes to one folder. Without
    ``line_breaks`` in the text, several tasks share a large file.
    """
    df = csv_scan(spark, path, sep=",", header=True, schema=APP_INSTALLS_SCHEMA + ", event_date date", line_breaks=line_breaks)
    return df.where(F.col("event_date") == F.lit(day))


def installs_csv_layout_export(spark: SparkSession, tables: str, day: _dt.date = _dt.date(2026, 2, 14),
                               export_root: str | None = None) -> DataFrame:
    """Export installs in three CSV layouts and read ``day`` back from each."""
    session.prepare(spark)
    root = export_root or session.new_location(spark, "export-app-installs")
    installs = with_event_date(read_table(spark, tables, "app_installs"))
    line_breaks = has_line_breaks(installs)
    parts = []
    for layout in LAYOUTS:
        path = f"{root}/{layout}"
        export_layout(installs, path, layout)
        parts.append(read_layout(spark, path, day, line_breaks).select(F.lit(layout).alias("layout"), *LAKE_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

INSTALLS_INITIAL_LOAD_SQL = """
SELECT user_id, os, ts, CAST(ts AS DATE) AS event_date FROM app_installs
"""

FIRST_INSTALL_PER_USER_SQL = """
SELECT a.user_id, a.os, a.ts
FROM app_installs a
JOIN (SELECT user_id, min(ts) AS ts FROM app_installs
      WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id) f
  ON a.user_id = f.user_id AND a.ts = f.ts
"""

INSTALLS_PER_OS_SQL = """
SELECT os, CAST(count(*) AS BIGINT) AS installs FROM app_installs GROUP BY os
ORDER BY installs DESC, os ASC NULLS LAST
"""

INSTALLS_DAILY_COUNTS_SQL = """
SELECT CAST(ts AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS installs,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM app_installs GROUP BY CAST(ts AS DATE)
"""

INSTALLS_CSV_LAYOUT_EXPORT_SQL = """
SELECT l.layout, a.user_id, a.os, a.ts, CAST(a.ts AS DATE) AS event_date
FROM app_installs a, (VALUES ('single'), ('partitioned'), ('per_partition')) AS l(layout)
WHERE CAST(a.ts AS DATE) = DATE '2026-02-14'
"""

INSTALLS_OS_NORMALIZED_SQL = """
SELECT lower(trim(os, ' ')) AS os_key, CAST(count(*) AS BIGINT) AS installs,
       CAST(count(DISTINCT os) AS BIGINT) AS variants
FROM app_installs GROUP BY lower(trim(os, ' '))
"""
