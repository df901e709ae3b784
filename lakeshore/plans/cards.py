"""Debit cards: the daily card mart, its audit log and its warehouse load.

Three daily text files arrive per load date: card orders (keyed by the MD5
of the card number), card statuses and card transactions. The mart pairs
each card's first transaction of the day with its status rows and order
rows, flags large amounts and issued cards, and is stored as CSV
partitioned by date. Every run appends a row count per date to an audit
log, and a warehouse load appends only dates the warehouse does not hold.

Every load date is processed on its own: all joins and groups include
``load_date``, so one job covers many days exactly as separate daily runs
would.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.functions.text import md5_hex
from lakeshore.functions.time import parse_timestamp_text
from lakeshore.operators.aggregates import rows_at_group_min
from lakeshore.sinks.files import csv_write, sorted_partitioned_table
from lakeshore.sources.files import csv_scan, parquet_if_exists
from lakeshore.tables import read_table

# Jobs that take (spark, folder of input tables); see lakeshore.cli.
FOLDER_JOBS = (
    "debit_card_mart",
    "debit_card_mart_daily_run",
    "debit_card_mart_audit",
    "card_orders_status_outer",
    "card_number_hashing",
)

MART_NAME = "debit_cards"
# Status text the card system writes for an issued card.
ISSUED = "выдана"
LARGE_AMOUNT = 300
AMOUNT_TYPE = "decimal(38,10)"
MART_COLUMNS = ["card_order_dt", "card_num", "cookie", "url", "transaction_level", "status_flag",
                "partition_date", "load_date"]
MART_SCHEMA = ("card_order_dt string, card_num string, cookie string, url string, transaction_level boolean, "
               "status_flag boolean, load_date string, partition_date string")
AUDIT_SCHEMA = "datamart_name string, load_date string, total_rows bigint, created_at string"
DEFAULT_RUN_TIME = _dt.datetime(2026, 4, 1, 10, 0, 0)


# --------------------------------------------------------------------------
# Mart


def first_transactions(transactions: DataFrame) -> DataFrame:
    """Each card's earliest transaction time of the load date with its greatest amount.

    Amounts are read as decimals (unreadable text gives NULL) and times as
    timestamps, so ``99.5`` never beats ``450.0`` as text would. Rows tied
    at the earliest time, repeats included, collapse into one row per time
    in a map-side aggregate before any join, so copies never multiply.
    """
    typed = transactions.select(
        "load_date", "card_num",
        F.col("amount").try_cast(AMOUNT_TYPE).alias("amount"),
        parse_timestamp_text("transaction_datetime").alias("tx_time"),
    )
    per_time = typed.groupBy("load_date", "card_num", "tx_time").agg(F.max("amount").alias("amt"))
    return rows_at_group_min(per_time, ["load_date", "card_num"], "tx_time")


def card_mart(orders: DataFrame, statuses: DataFrame, transactions: DataFrame) -> DataFrame:
    """The debit card mart for every load date present in the inputs.

    First transactions join every status row of the card, then every order
    row with the status row's card hash; unmatched rows drop. Groups of card,
    transaction time, status and order fields (NULL grouping with NULL) keep
    the greatest amount. Each input is reduced to its distinct rows before
    the joins, so exact repeats change nothing and never form pairs.
    """
    firsts = first_transactions(transactions)
    status_rows = statuses.select("load_date", "card_num", "card_num_md5", "status").distinct()
    order_rows = orders.select("load_date", "card_num_md5", "card_order_dt", "url", "cookie").distinct()
    with_status = firsts.join(status_rows, ["load_date", "card_num"], "inner")
    with_order = with_status.join(order_rows, ["load_date", "card_num_md5"], "inner")
    grouped = with_order.groupBy("load_date", "card_num", "tx_time", "status", "card_order_dt", "url", "cookie").agg(
        F.max("amt").alias("amt")
    )
    return grouped.select(
        "card_order_dt", "card_num", "cookie", "url",
        F.coalesce(F.col("amt") > F.lit(LARGE_AMOUNT), F.lit(False)).alias("transaction_level"),
        F.coalesce(F.col("status") == F.lit(ISSUED), F.lit(False)).alias("status_flag"),
        F.col("load_date").alias("partition_date"),
        "load_date",
    )


def read_mart(spark: SparkSession, mart_path: str) -> DataFrame:
    """The stored mart read back with its declared schema."""
    return csv_scan(spark, mart_path, sep=",", header=True, schema=MART_SCHEMA).select(*MART_COLUMNS)


def write_mart(mart: DataFrame, mart_path: str) -> None:
    """Store the mart as comma CSV with header, replacing the dates it holds."""
    csv_write(mart.drop("partition_date").withColumn("partition_date", F.col("load_date")),
              mart_path, cols=["partition_date"], mode="overwrite", dynamic=True)


def audit_rows(run_dates: DataFrame, stored: DataFrame, run_time: _dt.datetime) -> DataFrame:
    """One audit row per date the mart ran for, with the stored row count (0 if none)."""
    counts = stored.groupBy("load_date").agg(F.count(F.lit(1)).alias("total_rows"))
    return run_dates.join(counts, "load_date", "left").select(
        F.lit(MART_NAME).alias("datamart_name"),
        "load_date",
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.lit(run_time.strftime("%Y-%m-%d %H:%M:%S.%f")).alias("created_at"),
    )


def append_audit(rows: DataFrame, audit_path: str) -> None:
    """Append audit rows to the comma-separated log, without header."""
    csv_write(rows.coalesce(1), audit_path, mode="append", header=False)


def read_audit(spark: SparkSession, audit_path: str) -> DataFrame:
    return csv_scan(spark, audit_path, sep=",", header=False, schema=AUDIT_SCHEMA)


def run_mart(spark: SparkSession, orders: DataFrame, statuses: DataFrame, transactions: DataFrame,
             mart_path: str, audit_path: str, run_time: _dt.datetime) -> DataFrame:
    """Build, store and audit the mart for every load date of the card orders.

    The dates run are replaced, also by no rows, so a rerun leaves the mart
    unchanged; each run appends one audit row per date with the count of rows
    stored. Returns the stored rows of the dates run. Only those partitions
    are read back.
    """
    mart = session.materialize(card_mart(orders, statuses, transactions))
    write_mart(mart, mart_path)
    run_dates = orders.select("load_date").distinct()
    days = {r["load_date"] for r in run_dates.collect()} - {None}
    for day in sorted(days - {r["load_date"] for r in mart.select("load_date").distinct().collect()}):
        csv_write(mart.drop("partition_date").limit(0), f"{mart_path}/partition_date={day}", mode="overwrite")
    stored = read_mart(spark, mart_path).where(F.col("partition_date").isin(sorted(days)))
    append_audit(audit_rows(run_dates, stored, run_time), audit_path)
    return stored.select(*MART_COLUMNS)


def _inputs(spark: SparkSession, tables: str, day: str | None = None):
    frames = [read_table(spark, tables, n) for n in ("card_orders", "card_statuses", "card_transactions")]
    if day is not None:
        frames = [f.where(F.col("load_date") == F.lit(day)) for f in frames]
    return frames


def debit_card_mart(spark: SparkSession, tables: str, run_time: _dt.datetime = DEFAULT_RUN_TIME,
                    root: str | None = None) -> DataFrame:
    """The debit card mart over every load date, stored and audited."""
    session.prepare(spark)
    base = root or session.new_location(spark, "mart-debit-cards")
    return run_mart(spark, *_inputs(spark, tables), f"{base}/mart", f"{base}/audit", run_time)


def debit_card_mart_daily_run(spark: SparkSession, tables: str, execution_date: _dt.date = _dt.date(2026, 2, 14),
                              run_time: _dt.datetime = DEFAULT_RUN_TIME, root: str | None = None) -> DataFrame:
    """Scheduled run for one date: reads that date's rows only, replaces that partition."""
    session.prepare(spark)
    base = root or session.new_location(spark, "mart-debit-cards")
    day = execution_date.isoformat()
    return run_mart(spark, *_inputs(spark, tables, day), f"{base}/mart", f"{base}/audit", run_time)


def read_daily_files(spark: SparkSession, path: str, day: _dt.date | None = None) -> DataFrame:
    """Daily ``;``-separated files with header, every column as text.

    ``{date}`` in ``path`` stands for the day in the files' names
    (``/drops/orders/{date}.csv``): with ``day`` only that day's file is
    opened, without it the files of all days. Rows of other load dates are
    left out either way when ``day`` is given.
    """
    df = csv_scan(spark, path.replace("{date}", "*" if day is None else day.isoformat()), sep=";", header=True)
    return df if day is None else df.where(F.col("load_date") == F.lit(day.isoformat()))


def debit_card_mart_from_files(spark: SparkSession, orders_path: str, statuses_path: str, transactions_path: str,
                               root: str, run_time: _dt.datetime | None = None,
                               execution_date: _dt.date | None = None) -> DataFrame:
    """The mart job over the daily text drops: read as text, store, audit.

    ``execution_date`` restricts the run to one load date (a scheduled daily
    run); without it every date in the files is processed. The audit notes
    ``run_time``, by default the present.
    """
    session.prepare(spark)
    frames = [read_daily_files(spark, p, execution_date) for p in (orders_path, statuses_path, transactions_path)]
    return run_mart(spark, *frames, f"{root}/mart", f"{root}/audit", run_time or _dt.datetime.now(_dt.timezone.utc))


def debit_card_mart_audit(spark: SparkSession, tables: str, run_time: _dt.datetime = DEFAULT_RUN_TIME,
                          root: str | None = None) -> DataFrame:
    """The audit rows one mart run over every date appends."""
    session.prepare(spark)
    base = root or session.new_location(spark, "mart-debit-cards")
    run_mart(spark, *_inputs(spark, tables), f"{base}/mart", f"{base}/audit", run_time)
    return read_audit(spark, f"{base}/audit")


# --------------------------------------------------------------------------
# Warehouse load


def stored_dates(mart: DataFrame) -> set[str]:
    """Load dates of the stored mart, taken from its folder names; no file is opened."""
    names = (re.search("/partition_date=([^/]+)/", file) for file in mart.inputFiles())
    return {name[1] for name in names if name} - {"__HIVE_DEFAULT_PARTITION__"}


def load_new_dates(spark: SparkSession, mart_path: str, warehouse_path: str) -> DataFrame:
    """Append to the warehouse the mart rows of dates it does not hold at all.

    A date already partly loaded is skipped whole; a missing warehouse is
    empty. NULL load dates are rejected. The warehouse is stored partitioned
    by month of ``load_date`` and sorted by ``card_order_dt`` in each file.
    Returns the rows appended.
    """
    mart = read_mart(spark, mart_path)
    warehouse = parquet_if_exists(spark, warehouse_path)
    new_days = sorted(stored_dates(mart))
    if warehouse is not None and new_days:
        months = sorted({day[:7] for day in new_days})
        held = warehouse.where(F.col("load_month").isin(months)).select("load_date").distinct().collect()  # one value for each day
        new_days = sorted(set(new_days) - {r["load_date"] for r in held})
    # fixed before the append, so the result is exactly the rows appended
    fresh = session.materialize(mart.where(F.col("partition_date").isin(new_days) & F.col("load_date").isNotNull()).drop("partition_date"))
    stored = fresh.withColumn("load_month", F.substring("load_date", 1, 7))
    sorted_partitioned_table(stored, warehouse_path, ["load_month"], ["card_order_dt"], mode="append")
    return fresh


# --------------------------------------------------------------------------
# Other card jobs


def orders_with_statuses(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Every card order with its status rows of the same date, NULLs where none."""
    st = statuses.select("load_date", "card_num_md5", "card_num", "status", F.col("datetime").alias("status_datetime"))
    return orders.join(st, ["load_date", "card_num_md5"], "left").select(
        "load_date", "card_num_md5", "card_order_dt", "url", "cookie", "card_num", "status", "status_datetime"
    )


def card_orders_status_outer(spark: SparkSession, tables: str) -> DataFrame:
    """Card orders kept whole, joined to their status rows where they exist."""
    session.prepare(spark)
    return orders_with_statuses(read_table(spark, tables, "card_orders"), read_table(spark, tables, "card_statuses"))


def hash_card_numbers(transactions: DataFrame) -> DataFrame:
    """Replace the clear card number with its MD5 hex digest (a join key, not anonymisation)."""
    return transactions.select(md5_hex("card_num").alias("card_num_md5"), "amount", "transaction_datetime", "load_date")


def card_number_hashing(spark: SparkSession, tables: str) -> DataFrame:
    """Card transactions with the card number replaced by its digest."""
    session.prepare(spark)
    return hash_card_numbers(read_table(spark, tables, "card_transactions"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

_MART_SQL = """
WITH tx AS (
  SELECT load_date, card_num, TRY_CAST(amount AS DECIMAL(38,10)) AS amount,
         TRY_CAST(transaction_datetime AS TIMESTAMP) AS tx_time
  FROM card_transactions {where}
), firsts AS (
  SELECT t.* FROM tx t
  JOIN (SELECT load_date, card_num, min(tx_time) AS tx_time FROM tx
        WHERE tx_time IS NOT NULL GROUP BY load_date, card_num) m
    ON t.load_date = m.load_date AND t.card_num = m.card_num AND t.tx_time = m.tx_time
), j AS (
  SELECT f.load_date, f.card_num, f.tx_time, f.amount, s.status, o.card_order_dt, o.url, o.cookie
  FROM firsts f
  JOIN (SELECT * FROM card_statuses {where}) s ON s.load_date = f.load_date AND s.card_num = f.card_num
  JOIN (SELECT * FROM card_orders {where}) o ON o.load_date = s.load_date AND o.card_num_md5 = s.card_num_md5
), g AS (
  SELECT load_date, card_num, tx_time, status, card_order_dt, url, cookie, max(amount) AS amt
  FROM j GROUP BY load_date, card_num, tx_time, status, card_order_dt, url, cookie
)
SELECT card_order_dt, card_num, cookie, url, coalesce(amt > 300, false) AS transaction_level,
       coalesce(status = 'выдана', false) AS status_flag, load_date AS partition_date, load_date
FROM g
"""

DEBIT_CARD_MART_SQL = _MART_SQL.format(where="")
DEBIT_CARD_MART_DAILY_RUN_SQL = _MART_SQL.format(where="WHERE load_date = '2026-02-14'")

DEBIT_CARD_MART_AUDIT_SQL = """
WITH mart AS (""" + DEBIT_CARD_MART_SQL + """),
dates AS (SELECT DISTINCT load_date FROM card_orders),
counts AS (SELECT load_date, count(*) AS n FROM mart GROUP BY load_date)
SELECT 'debit_cards' AS datamart_name, d.load_date, CAST(coalesce(c.n, 0) AS BIGINT) AS total_rows,
       '2026-04-01 10:00:00.000000' AS created_at
FROM dates d LEFT JOIN counts c ON c.load_date = d.load_date
"""

CARD_ORDERS_STATUS_OUTER_SQL = """
SELECT o.load_date, o.card_num_md5, o.card_order_dt, o.url, o.cookie, s.card_num, s.status,
       s.datetime AS status_datetime
FROM card_orders o LEFT JOIN card_statuses s ON s.load_date = o.load_date AND s.card_num_md5 = o.card_num_md5
"""

CARD_NUMBER_HASHING_SQL = """
SELECT md5(card_num) AS card_num_md5, amount, transaction_datetime, load_date FROM card_transactions
"""
