"""Loan applications: bronze snapshots, silver summaries and application history.

The operational ``applications`` table is copied weekly into bronze as a full
snapshot per ``dt``. From the snapshots the jobs here build:

- the silver summary of applications per product, bank and status, from the
  latest snapshot (one product per bank, every product, or all snapshots);
- the current state of every application and its status transitions;
- a cleaned metadata column, since older snapshots hold Python-literal text.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.functions.json import is_json, python_literal_to_json
from lakeshore.operators.aggregates import global_max, salted_aggregate
from lakeshore.operators.joins import bounded_broadcast
from lakeshore.sinks.files import parquet_overwrite, parquet_replace_partitions
from lakeshore.tables import read_table

# Jobs that take (spark, folder of input tables); see lakeshore.cli.
FOLDER_JOBS = (
    "applications_summary",
    "applications_summary_all_snapshots",
    "applications_summary_by_product",
    "application_latest_state",
    "application_status_transitions",
    "application_metadata_normalized",
    "products_bronze_snapshot",
)

SUMMARY_COLUMNS = ["product_id", "bank_name", "status", "total_applications", "total_amount"]
AMOUNT_TYPE = "decimal(25,2)"
# Partial (map-side) aggregation already combines a hot key before the
# shuffle for counts and sums, so salting is off by default; pass
# ``salt_buckets`` to split the final merge of each key over that many tasks.
SALT_BUCKETS = 0


# --------------------------------------------------------------------------
# Building blocks


def snapshot_rows(snapshots: DataFrame, dt=None) -> DataFrame:
    """Snapshot rows with each ``(dt, app_id)`` once; only ``dt`` when given.

    Equal ``(dt, app_id)`` rows are copies of one another, so dropping
    duplicates on that pair is exact. A ``dt`` literal pushes down to the
    scan and prunes ``dt=`` partitions.
    """
    if dt is not None:
        snapshots = snapshots.where(F.col("dt") == F.lit(dt))
    return snapshots.dropDuplicates(["dt", "app_id"])


def kept_products(products: DataFrame, one_per_bank: bool = True) -> DataFrame:
    """Products that applications may join: per bank the lowest product id, or all.

    Banks compare exactly (case and blanks matter; NULL is one bank).
    """
    if one_per_bank:
        return products.groupBy("bank_name").agg(F.min("product_id").alias("product_id"))
    return products.select("product_id", "bank_name").dropDuplicates(["product_id"])


def summarize(applications: DataFrame, products: DataFrame, one_per_bank: bool = True,
              salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Count applications and sum requested amounts per product, bank and status.

    Applications whose product is NULL, unknown or not kept drop out. The
    product list is bounded, so it is broadcast after a size check. The
    aggregate combines partially on the map side; with ``salt_buckets`` it
    runs in two hash-salted stages instead.
    """
    kept = bounded_broadcast(kept_products(products, one_per_bank))
    joined = applications.select("app_id", "product_id", "status", "requested_amount").join(kept, "product_id")
    if salt_buckets <= 1:
        return joined.groupBy("product_id", "bank_name", "status").agg(
            F.count("app_id").alias("total_applications"),
            F.sum("requested_amount").cast(AMOUNT_TYPE).alias("total_amount"),
        ).select(*SUMMARY_COLUMNS)
    return salted_aggregate(
        joined,
        keys=["product_id", "bank_name", "status"],
        count_col="app_id",
        sum_col="requested_amount",
        salt_cols=["app_id"],
        buckets=salt_buckets,
        count_name="total_applications",
        sum_name="total_amount",
        sum_type=AMOUNT_TYPE,
    ).select(*SUMMARY_COLUMNS)


def latest_snapshot_day(snapshots: DataFrame):
    """The greatest ``dt`` present (a one-row aggregate)."""
    return global_max(snapshots.select("dt"), "dt")


def write_summary(summary: DataFrame, silver_path: str) -> DataFrame:
    """Overwrite the silver summary table and return it as stored."""
    parquet_overwrite(summary, silver_path)
    return summary.sparkSession.read.parquet(silver_path)


# --------------------------------------------------------------------------
# Jobs over a table folder


def applications_summary(spark: SparkSession, tables: str, silver_path: str | None = None) -> DataFrame:
    """Silver summary from the latest snapshot, keeping one product per bank."""
    session.prepare(spark)
    snapshots = read_table(spark, tables, "application_snapshots")
    latest = latest_snapshot_day(snapshots)
    summary = summarize(snapshot_rows(snapshots, latest), read_table(spark, tables, "loan_products"))
    return write_summary(summary, silver_path or session.new_location(spark, "silver-applications-summary"))


def applications_summary_all_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Summary over every snapshot: an application counts once per snapshot holding it."""
    session.prepare(spark)
    snapshots = read_table(spark, tables, "application_snapshots")
    return summarize(snapshot_rows(snapshots), read_table(spark, tables, "loan_products"))


def applications_summary_by_product(spark: SparkSession, tables: str) -> DataFrame:
    """Summary from the latest snapshot keeping every product of every bank."""
    session.prepare(spark)
    snapshots = read_table(spark, tables, "application_snapshots")
    latest = latest_snapshot_day(snapshots)
    return summarize(snapshot_rows(snapshots, latest), read_table(spark, tables, "loan_products"), one_per_bank=False)


def application_latest_state(spark: SparkSession, tables: str) -> DataFrame:
    """Current values of every application with first/last sighting and snapshot count.

    One grouped aggregate: the latest row is a ``max_by`` on ``dt``, and the
    distinct-snapshot count is planned as a partial aggregate on
    ``(app_id, dt)`` merged after a single shuffle on ``app_id``.
    """
    session.prepare(spark)
    snaps = read_table(spark, tables, "application_snapshots")
    values = ["product_id", "user_id", "requested_amount", "status", "created_date"]
    agg = snaps.groupBy("app_id").agg(
        F.max_by(F.struct(*values), F.col("dt")).alias("_row"),
        F.min("dt").alias("first_seen"),
        F.max("dt").alias("last_seen"),
        F.count_distinct("dt").alias("snapshots"),
    )
    return agg.select("app_id", *[F.col(f"_row.{c}").alias(c) for c in values], "first_seen", "last_seen", "snapshots")


def application_status_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Every status change between consecutive snapshots of an application."""
    session.prepare(spark)
    return status_transitions(read_table(spark, tables, "application_snapshots"))


def status_transitions(snapshots: DataFrame) -> DataFrame:
    """Status changes between consecutive snapshots; NULL equals NULL.

    Copies of a snapshot row collapse in a map-side aggregate first, so the
    window over one application holds at most one row per snapshot.
    """
    snaps = snapshots.groupBy("app_id", "dt").agg(F.any_value("status", ignoreNulls=False).alias("status"))
    w = Window.partitionBy("app_id").orderBy("dt")
    prev = snaps.select(
        "app_id", "dt", "status",
        F.lag("dt").over(w).alias("prev_dt"),
        F.lag("status").over(w).alias("prev_status"),
    )
    changed = prev.where(F.col("prev_dt").isNotNull() & ~F.col("status").eqNullSafe(F.col("prev_status")))
    return changed.select(
        "app_id",
        F.col("dt").alias("changed_on"),
        F.col("prev_status").alias("from_status"),
        F.col("status").alias("to_status"),
    )


def _spelled_null(text):
    return text.isNull() | (text == "None")


def literal_conversion(c):
    """JSON text of metadata written as a Python literal; NULL for other rows.

    Only rows that are neither NULL, the text ``None``, nor JSON already are
    handed to the Python conversion.
    """
    text = F.col(c) if isinstance(c, str) else c
    return python_literal_to_json(F.when(~_spelled_null(text) & ~is_json(text), text))


def metadata_format(text, converted):
    """Format of metadata text, tested in order.

    'null' for NULL or the text ``None``; 'json' when the text parses as
    JSON; 'python' when ``converted`` (see ``literal_conversion``) is set;
    else 'invalid'.
    """
    return (
        F.when(_spelled_null(text), F.lit("null"))
        .when(is_json(text), F.lit("json"))
        .when(converted.isNotNull(), F.lit("python"))
        .otherwise(F.lit("invalid"))
    )


def normalized_metadata(snapshots: DataFrame) -> DataFrame:
    """``dt``, ``app_id``, ``format`` and ``metadata_json`` (valid JSON or NULL) per row."""
    # stage the conversion once so the format and the value read the same column
    staged = snapshots.select("dt", "app_id", "metadata", literal_conversion("metadata").alias("_converted"))
    staged = staged.withColumn("format", metadata_format(F.col("metadata"), F.col("_converted")))
    return staged.select(
        "dt", "app_id", "format",
        F.when(F.col("format") == "json", F.col("metadata"))
        .when(F.col("format") == "python", F.col("_converted")).alias("metadata_json"),
    )


def application_metadata_normalized(spark: SparkSession, tables: str) -> DataFrame:
    """Metadata of every snapshot row rewritten as valid JSON."""
    session.prepare(spark)
    return normalized_metadata(snapshot_rows(read_table(spark, tables, "application_snapshots")))


def json_text_or_null(c):
    """Valid JSON text for a JSON-ish text column; NULL for NULL, ``None`` and ``null``."""
    text = F.col(c) if isinstance(c, str) else c
    converted = literal_conversion(text)
    return (
        F.when(is_json(text), F.when(F.btrim(text) != "null", text))
        .otherwise(F.when(converted != "null", converted))
    )


# --------------------------------------------------------------------------
# Bronze snapshots


def bronze_snapshot(df: DataFrame, bronze_path: str, run_day: _dt.date, json_columns=()) -> DataFrame:
    """Copy a table into the bronze partition ``dt=run_day`` as Snappy Parquet.

    JSON columns are stored as valid JSON text: Python-literal text is
    converted, and NULL, ``None`` or JSON ``null`` become NULL. Only the run
    day's partition is replaced, so a rerun never duplicates it. Returns
    that partition as stored.
    """
    out = df
    for c in json_columns:
        out = out.withColumn(c, json_text_or_null(c))
    out = out.withColumn("dt", F.lit(run_day).cast("date"))
    parquet_replace_partitions(out, bronze_path, ["dt"])
    return df.sparkSession.read.parquet(bronze_path).where(F.col("dt") == F.lit(run_day))


def products_bronze_snapshot(spark: SparkSession, tables: str, run_day: _dt.date = _dt.date(2026, 3, 30),
                             bronze_path: str | None = None) -> DataFrame:
    """Copy the loan products table into its bronze partition for ``run_day``."""
    session.prepare(spark)
    products = read_table(spark, tables, "loan_products")
    out = bronze_path or session.new_location(spark, "bronze-loan-products")
    stored = bronze_snapshot(products, out, run_day)
    return stored.select("product_id", "bank_name", "product_type", "interest_rate", "dt")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

APPLICATIONS_SUMMARY_SQL = """
WITH snap AS (
  SELECT DISTINCT dt, app_id, product_id, status, requested_amount
  FROM application_snapshots
  WHERE dt = (SELECT max(dt) FROM application_snapshots)
), kept AS (
  SELECT bank_name, min(product_id) AS product_id FROM loan_products GROUP BY bank_name
)
SELECT k.product_id, k.bank_name, s.status,
       CAST(count(*) AS BIGINT) AS total_applications,
       CAST(sum(s.requested_amount) AS DECIMAL(25,2)) AS total_amount
FROM snap s JOIN kept k ON s.product_id = k.product_id
GROUP BY k.product_id, k.bank_name, s.status
"""

APPLICATIONS_SUMMARY_ALL_SNAPSHOTS_SQL = """
WITH snap AS (
  SELECT DISTINCT dt, app_id, product_id, status, requested_amount FROM application_snapshots
), kept AS (
  SELECT bank_name, min(product_id) AS product_id FROM loan_products GROUP BY bank_name
)
SELECT k.product_id, k.bank_name, s.status,
       CAST(count(*) AS BIGINT) AS total_applications,
       CAST(sum(s.requested_amount) AS DECIMAL(25,2)) AS total_amount
FROM snap s JOIN kept k ON s.product_id = k.product_id
GROUP BY k.product_id, k.bank_name, s.status
"""

APPLICATIONS_SUMMARY_BY_PRODUCT_SQL = """
WITH snap AS (
  SELECT DISTINCT dt, app_id, product_id, status, requested_amount
  FROM application_snapshots
  WHERE dt = (SELECT max(dt) FROM application_snapshots)
)
SELECT p.product_id, p.bank_name, s.status,
       CAST(count(*) AS BIGINT) AS total_applications,
       CAST(sum(s.requested_amount) AS DECIMAL(25,2)) AS total_amount
FROM snap s JOIN loan_products p ON s.product_id = p.product_id
GROUP BY p.product_id, p.bank_name, s.status
"""

APPLICATION_LATEST_STATE_SQL = """
WITH snap AS (SELECT DISTINCT * FROM application_snapshots),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY dt DESC) AS rn,
         min(dt) OVER (PARTITION BY app_id) AS first_seen,
         max(dt) OVER (PARTITION BY app_id) AS last_seen,
         count(*) OVER (PARTITION BY app_id) AS snapshots
  FROM snap
)
SELECT app_id, product_id, user_id, requested_amount, status, created_date,
       first_seen, last_seen, CAST(snapshots AS BIGINT) AS snapshots
FROM ranked WHERE rn = 1
"""

APPLICATION_STATUS_TRANSITIONS_SQL = """
WITH snap AS (SELECT DISTINCT app_id, dt, status FROM application_snapshots),
seq AS (
  SELECT app_id, dt, status,
         lag(dt) OVER (PARTITION BY app_id ORDER BY dt) AS prev_dt,
         lag(status) OVER (PARTITION BY app_id ORDER BY dt) AS prev_status
  FROM snap
)
SELECT app_id, dt AS changed_on, prev_status AS from_status, status AS to_status
FROM seq
WHERE prev_dt IS NOT NULL AND status IS DISTINCT FROM prev_status
"""

PRODUCTS_BRONZE_SNAPSHOT_SQL = """
SELECT product_id, bank_name, product_type, interest_rate, DATE '2026-03-30' AS dt FROM loan_products
"""
