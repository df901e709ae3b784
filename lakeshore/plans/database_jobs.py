"""Jobs whose source or target is an operational database or warehouse over JDBC.

They compose the same transforms as the file-based jobs with the JDBC
source and sink: a full refresh of a table into the lake, the incremental
install load (its watermark filter runs in the database), the enriched
earthquake load into a warehouse table, and the daily bronze snapshot.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeshore import session
from lakeshore.operators.incremental import EMPTY_TARGET_DATE, days_after
from lakeshore.plans.applications import bronze_snapshot
from lakeshore.plans.earthquakes import enriched_events, full_refresh
from lakeshore.plans.installs import load_increment
from lakeshore.sinks.jdbc import jdbc_append
from lakeshore.sources.jdbc import jdbc_query_scan, jdbc_scan
from lakeshore.tables import read_table


def full_refresh_from_database(spark: SparkSession, url: str, user: str, password: str, table: str, lake_path: str,
                               partition_column: str | None = None) -> DataFrame:
    """Replace the lake copy of a database table (read in parallel ranges when keyed)."""
    session.prepare(spark)
    return full_refresh(jdbc_scan(spark, url, table, user, password, partition_column=partition_column), lake_path)


def incremental_installs_from_database(spark: SparkSession, url: str, user: str, password: str, table: str,
                                       lake_path: str, partition_column: str | None = "user_id") -> DataFrame:
    """Append installs newer than the lake's latest time; the filter runs in the database.

    The table is read in parallel ranges of ``partition_column``.
    """
    session.prepare(spark)
    return load_increment(spark, jdbc_scan(spark, url, table, user, password, partition_column=partition_column), lake_path)


def warehouse_last_day(spark: SparkSession, url: str, user: str, password: str, table: str):
    """The warehouse's greatest ``load_date``, computed in the warehouse."""
    row = jdbc_query_scan(spark, url, f"SELECT MAX(load_date) AS d FROM {table}", user, password).first()
    return row[0] if row is not None else None


def enriched_earthquakes_to_warehouse(spark: SparkSession, url: str, user: str, password: str, table: str,
                                      tables: str) -> DataFrame:
    """Append enriched events of days after the warehouse's last day to a JDBC table.

    ``tables`` is the folder that holds the landed pages and the region patterns.
    """
    session.prepare(spark)
    last = warehouse_last_day(spark, url, user, password, table)
    events = enriched_events(read_table(spark, tables, "quake_pages"), read_table(spark, tables, "place_regions"))
    rows = session.materialize(days_after(events, "load_date", last if last != EMPTY_TARGET_DATE else None))
    jdbc_append(rows, url, table, user, password)
    return rows


def bronze_snapshot_from_database(spark: SparkSession, url: str, user: str, password: str, table: str,
                                  bronze_path: str, run_day: _dt.date, json_columns: Sequence[str] = (),
                                  partition_column: str | None = None) -> DataFrame:
    """Copy a database table into its bronze partition for ``run_day``."""
    session.prepare(spark)
    return bronze_snapshot(jdbc_scan(spark, url, table, user, password, partition_column=partition_column), bronze_path, run_day, json_columns)
