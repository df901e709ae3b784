"""Leads and loan applications side by side for every bank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.plans.applications import latest_snapshot_day, snapshot_rows
from lakeshore.plans.credit_leads import CREDIT_LEADS_CURRENT_STATE_SQL, credit_leads_current_state
from lakeshore.tables import read_table

FOLDER_JOBS = ("bank_lending_overview",)


def lending_by_bank(leads: DataFrame, applications: DataFrame, products: DataFrame) -> DataFrame:
    """Count leads, those that became applications at the same bank, and applications.

    Bank names compare exactly, and products and leads without a name share one row. All
    three inputs are stacked and added up in one grouping, so no bank's rows are joined
    with each other.
    """
    banks = products.groupBy("product_id").agg(F.min("bank_name").alias("bank_name"))
    applied = applications.dropDuplicates(["app_id"]).join(banks, "product_id")
    customers = applied.select(F.col("user_id").alias("customer"), F.col("bank_name").alias("customer_bank")).distinct()
    same = (F.col("user_id") == F.col("customer")) & F.col("bank_name").eqNullSafe(F.col("customer_bank"))
    stacked = (
        leads.join(customers, same, "left")
        .select("bank_name", F.lit(1).alias("lead"), F.col("customer").isNotNull().cast("int").alias("converted"), F.col("amount").alias("lead_amount"))
        .unionByName(applied.select("bank_name", F.lit(1).alias("application"), (F.col("status") == "issued").cast("int").alias("issued"), "requested_amount"), True)
        .unionByName(products.select("bank_name"), True)
    )
    count = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint")
    return stacked.groupBy("bank_name").agg(
        count("lead").alias("leads"), count("converted").alias("converted_leads"), F.sum("lead_amount").cast("decimal(20,2)").alias("lead_amount"),
        count("application").alias("applications"), count("issued").alias("issued_applications"),
        F.sum("requested_amount").cast("decimal(25,2)").alias("requested_amount"))


def bank_lending_overview(spark: SparkSession, tables: str) -> DataFrame:
    """Current leads against the applications of the newest snapshot, per bank."""
    session.prepare(spark)
    snapshots = read_table(spark, tables, "application_snapshots")
    newest = snapshot_rows(snapshots, latest_snapshot_day(snapshots))
    return lending_by_bank(credit_leads_current_state(spark, tables), newest, read_table(spark, tables, "loan_products"))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
BANK_LENDING_OVERVIEW_SQL = """
WITH leads AS (""" + CREDIT_LEADS_CURRENT_STATE_SQL + """),
apps AS (
  SELECT DISTINCT ON (a.app_id) a.user_id, a.status, a.requested_amount, p.bank_name
  FROM application_snapshots a JOIN loan_products p USING (product_id)
  WHERE a.dt = (SELECT max(dt) FROM application_snapshots)
), banks AS (SELECT bank_name FROM leads UNION SELECT bank_name FROM loan_products)
SELECT b.bank_name,
       (SELECT count(*) FROM leads l WHERE l.bank_name IS NOT DISTINCT FROM b.bank_name) AS leads,
       (SELECT count(*) FROM leads l WHERE l.bank_name IS NOT DISTINCT FROM b.bank_name AND EXISTS (
          SELECT 1 FROM apps a WHERE a.user_id = l.user_id AND a.bank_name IS NOT DISTINCT FROM l.bank_name)) AS converted_leads,
       (SELECT sum(amount) FROM leads l WHERE l.bank_name IS NOT DISTINCT FROM b.bank_name) AS lead_amount,
       (SELECT count(*) FROM apps a WHERE a.bank_name IS NOT DISTINCT FROM b.bank_name) AS applications,
       (SELECT count(*) FROM apps a WHERE a.bank_name IS NOT DISTINCT FROM b.bank_name AND a.status = 'issued') AS issued_applications,
       (SELECT sum(requested_amount) FROM apps a WHERE a.bank_name IS NOT DISTINCT FROM b.bank_name) AS requested_amount
FROM banks b
"""
