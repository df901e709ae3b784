"""Load monitoring: a mart over the audit log that every mart run appends to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.plans.cards import DEBIT_CARD_MART_SQL, card_mart
from lakeshore.sinks.files import sorted_partitioned_table
from lakeshore.tables import read_table

# Jobs that take (spark, folder of input tables); see lakeshore.cli.
FOLDER_JOBS = (
    "load_monitoring_mart",
    "mart_audit_reconciliation",
)

MONITORING_COLUMNS = ["datamart_name", "load_date", "total_rows", "created_at"]
CARD_MART_NAME = "debit_cards"


def latest_log_rows(audit: DataFrame) -> DataFrame:
    """Latest log time per mart, load date and row count.

    Reruns of a date with a different count stay visible as separate rows.
    Log times are compared as timestamps (then as text) and returned as the
    text stored.
    """
    order = F.struct(F.col("created_at").try_cast("timestamp_ntz"), F.col("created_at"))
    return audit.groupBy("datamart_name", "load_date", "total_rows").agg(
        F.max_by(F.col("created_at"), order).alias("created_at"))


def load_monitoring_mart(spark: SparkSession, tables: str, mart_path: str | None = None) -> DataFrame:
    """Rebuild the monitoring mart in full, partitioned by mart and ordered by log time."""
    session.prepare(spark)
    path = mart_path or session.new_location(spark, "mart-load-monitoring")
    rows = latest_log_rows(read_table(spark, tables, "mart_audit_log"))
    # a partition folder can't tell an empty name from NULL, so the column itself stays in the files
    sorted_partitioned_table(rows.withColumn("mart_folder", F.col("datamart_name")), path, ["mart_folder"], ["created_at"], mode="overwrite")
    return spark.read.schema("datamart_name string, load_date string, total_rows bigint, created_at string").parquet(path).select(*MONITORING_COLUMNS)


def reconcile_counts(mart: DataFrame, audit: DataFrame, mart_name: str) -> DataFrame:
    """Per load date: rows the mart holds, the latest logged count, and whether they agree.

    Dates only in the mart have no logged count; dates only in the log hold
    zero mart rows. Both sides are aggregated per date before the join.
    """
    counts = mart.groupBy("load_date").agg(F.count(F.lit(1)).alias("mart_rows"))
    order = F.struct(F.col("created_at").try_cast("timestamp_ntz"), F.col("created_at"))
    logged = audit.where(F.col("datamart_name") == F.lit(mart_name)).groupBy("load_date").agg(
        F.max_by(F.struct("total_rows", "created_at"), order).alias("_last"))
    joined = counts.join(logged, "load_date", "full")
    mart_rows = F.coalesce(F.col("mart_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "load_date",
        mart_rows.alias("mart_rows"),
        F.col("_last.total_rows").alias("logged_rows"),
        F.col("_last.created_at").alias("logged_at"),
        F.coalesce(mart_rows == F.col("_last.total_rows"), F.lit(False)).alias("matches"),
    )


def mart_audit_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Card mart rows per date against the latest count its audit log holds."""
    session.prepare(spark)
    mart = card_mart(*[read_table(spark, tables, n) for n in ("card_orders", "card_statuses", "card_transactions")])
    return reconcile_counts(mart, read_table(spark, tables, "mart_audit_log"), CARD_MART_NAME)


LOAD_MONITORING_MART_SQL = """
SELECT datamart_name, load_date, total_rows, max(created_at) AS created_at
FROM mart_audit_log GROUP BY datamart_name, load_date, total_rows
"""


MART_AUDIT_RECONCILIATION_SQL = """
WITH mart AS (""" + DEBIT_CARD_MART_SQL + """),
counts AS (SELECT load_date, count(*) AS mart_rows FROM mart GROUP BY load_date),
logged AS (
  SELECT load_date, total_rows, created_at,
         row_number() OVER (PARTITION BY load_date ORDER BY TRY_CAST(created_at AS TIMESTAMP) DESC NULLS LAST,
                            created_at DESC) AS rn
  FROM mart_audit_log WHERE datamart_name = 'debit_cards'
)
SELECT coalesce(c.load_date, l.load_date) AS load_date, CAST(coalesce(c.mart_rows, 0) AS BIGINT) AS mart_rows,
       l.total_rows AS logged_rows, l.created_at AS logged_at,
       coalesce(coalesce(c.mart_rows, 0) = l.total_rows, false) AS matches
FROM counts c FULL JOIN (SELECT * FROM logged WHERE rn = 1) l ON c.load_date = l.load_date
"""
