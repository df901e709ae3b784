"""JDBC sources: whole tables, filtered tables and remote queries.

Reads are split into ranges of a numeric, date or timestamp column so that
many executors fetch in parallel; the range bounds come from a one-row
``min``/``max`` query run in the database. Filters written with typed
literals are pushed into the database's ``WHERE`` clause (the plan shows
them under ``PushedFilters``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

DEFAULT_FETCH_SIZE = 1000


def _reader(spark: SparkSession, url: str, user: str | None, password: str | None, fetch_size: int, driver: str | None):
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    if user is not None:
        reader = reader.option("user", user)
    if password is not None:
        reader = reader.option("password", password)
    if driver:
        reader = reader.option("driver", driver)
    return reader


def column_bounds(spark: SparkSession, url: str, table: str, column: str, user=None, password=None, driver=None):
    """``(min, max)`` of ``column`` computed by the database (one row)."""
    query = f'SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}'
    row = _reader(spark, url, user, password, DEFAULT_FETCH_SIZE, driver).option("query", query).load().first()
    return row[0], row[1]


def jdbc_scan(spark: SparkSession, url: str, table: str, user: str | None = None, password: str | None = None,
              partition_column: str | None = None, num_partitions: int = 8, fetch_size: int = DEFAULT_FETCH_SIZE,
              driver: str | None = None) -> DataFrame:
    """Read a whole table; with ``partition_column``, as ``num_partitions`` parallel ranges."""
    reader = _reader(spark, url, user, password, fetch_size, driver).option("dbtable", table)
    if partition_column:
        lo, hi = column_bounds(spark, url, table, partition_column, user, password, driver)
        if lo is not None and hi is not None and lo != hi:
            reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lo))
                      .option("upperBound", str(hi)).option("numPartitions", num_partitions))
    return reader.load()


def jdbc_filtered_scan(spark: SparkSession, url: str, table: str, predicate: Column, **kwargs) -> DataFrame:
    """Read the rows of a table matching ``predicate``, evaluated in the database.

    Build ``predicate`` from columns and typed literals (``F.lit(datetime)``)
    so that it translates to SQL and pushes down.
    """
    return jdbc_scan(spark, url, table, **kwargs).where(predicate)


def jdbc_query_scan(spark: SparkSession, url: str, query: str, user: str | None = None, password: str | None = None,
                    fetch_size: int = DEFAULT_FETCH_SIZE, driver: str | None = None) -> DataFrame:
    """Read the result of a query run in the database (for example an aggregate)."""
    return _reader(spark, url, user, password, fetch_size, driver).option("query", query).load()
