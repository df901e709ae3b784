"""Checks of the daily card files before the card mart reads them.

Every row goes either to the accepted rows or, with the first reason that applies, to
the quarantine; both are stored by the day of their file, and together they are the
file. A day that is checked again replaces what was stored for it.

Reasons: ``missing`` (a required column is NULL or empty), ``unreadable`` (a time or an
amount), ``hash`` (the card number's MD5 is another one) and ``repeat`` (an equal row is
in the same file). Equal transactions can be separate payments, so they stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.functions.text import md5_hex
from lakeshore.sinks.days import DayTable
from lakeshore.tables import CARD_ORDERS_SCHEMA, CARD_STATUSES_SCHEMA, CARD_TRANSACTIONS_SCHEMA, read_table

FOLDER_JOBS = ("card_files_quarantine",)

SCHEMAS = {"card_orders": CARD_ORDERS_SCHEMA, "card_statuses": CARD_STATUSES_SCHEMA, "card_transactions": CARD_TRANSACTIONS_SCHEMA}
TIMES = {"card_orders": "card_order_dt", "card_statuses": "datetime", "card_transactions": "transaction_datetime"}
OPTIONAL = {"url", "cookie"}
COPIES_AT_ONCE = 10_000


def is_time(text: str) -> Column:
    """Whether a text is a real time written ``yyyy-MM-dd HH:mm:ss``."""
    written = F.col(text).rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return written & F.try_to_timestamp(F.col(text), F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()


def row_fault(table: str, columns: list[str]) -> Column:
    """The first reason to refuse a row that can be seen in the row itself, or NULL."""
    missing = F.lit(False)
    for name in columns:
        if name not in OPTIONAL:
            missing = missing | F.col(name).isNull() | (F.col(name) == "")
    unreadable = ~is_time(TIMES[table])
    if "amount" in columns:
        unreadable = unreadable | ~F.col("amount").rlike(r"\A-?[0-9]+(\.[0-9]+)?\z")
    reason = F.when(missing, "missing").when(unreadable, "unreadable")
    return reason.when(F.col("card_num_md5") != md5_hex("card_num"), "hash") if table == "card_statuses" else reason


def split_rows(rows: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Accepted rows, and refused ones with their ``reason``."""
    columns = rows.columns
    judged = rows.withColumn("reason", row_fault(table, columns))
    accepted, refused = judged.where("reason is null").drop("reason"), judged.where("reason is not null")
    if table == "card_transactions":
        return accepted, refused
    # Equal rows are counted, not gathered, and the surplus ones are written out again in blocks.
    counted = accepted.groupBy(columns).agg((F.count("*") - 1).alias("surplus"))
    blocks = counted.where("surplus > 0").withColumn("start", F.explode(F.sequence(F.lit(0), F.col("surplus") - 1, F.lit(COPIES_AT_ONCE))))
    size = F.least(F.col("surplus") - F.col("start"), F.lit(COPIES_AT_ONCE)).cast("int")
    repeats = blocks.select(*columns, F.explode(F.array_repeat(F.lit("repeat"), size)).alias("reason"))
    return counted.select(columns), refused.unionByName(repeats)


def stored_rows(spark: SparkSession, root: str, table: str) -> tuple[DayTable, DayTable]:
    """The tables of accepted and refused rows."""
    schema = SCHEMAS[table]
    return DayTable(spark, f"{root}/accepted/{table}", "file_day", schema), DayTable(spark, f"{root}/refused/{table}", "file_day", f"{schema}, reason string")


def check_files(rows: DataFrame, table: str, root: str) -> None:
    """Sort the rows of one or more daily files; the days in ``rows`` are replaced."""
    day = F.try_to_date("load_date").alias("file_day")
    days = [r[0] for r in rows.select(day).distinct().collect()]  # one value for each day
    for target, part in zip(stored_rows(rows.sparkSession, root, table), split_rows(rows, table)):
        target.replace(part.select("*", day), days)


def fault_counts(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Refused rows of every stored file by reason, beside the number of all its rows."""
    accepted, refused = (t.read() for t in stored_rows(spark, root, table))
    counts = accepted.select("load_date", F.lit(None).cast("string").alias("reason")).unionByName(refused.select("load_date", "reason"))
    files = counts.groupBy("load_date", "reason").count().groupBy("load_date").agg(
        F.sum("count").alias("file_rows"), F.collect_list(F.struct("reason", "count")).alias("reasons"))  # at most five
    return files.select("load_date", "file_rows", F.explode("reasons").alias("r")).where("r.reason is not null").select(
        F.lit(table).alias("table_name"), "load_date", F.col("r.reason").alias("reason"), F.col("r.count").alias("bad_rows"), "file_rows")


def card_files_quarantine(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Check all card files and report how many rows each lost, and why."""
    session.prepare(spark)
    base = root or session.new_location(spark, "card-files")
    reports = []
    for table in SCHEMAS:
        check_files(read_table(spark, tables, table).select([c.split()[0] for c in SCHEMAS[table].split(", ")]), table, base)
        reports.append(fault_counts(spark, base, table))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
_TIME_SQL = "regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') AND try_strptime({0}, '%Y-%m-%d %H:%M:%S') IS NOT NULL"

CARD_FILES_QUARANTINE_SQL = f"""
WITH judged AS (
  SELECT 'card_orders' AS table_name, load_date, row(card_num_md5, card_order_dt, url, cookie)::VARCHAR AS line,
         CASE WHEN coalesce(card_num_md5, '') = '' OR coalesce(card_order_dt, '') = '' OR coalesce(load_date, '') = '' THEN 'missing'
              WHEN NOT ({_TIME_SQL.format("card_order_dt")}) THEN 'unreadable' END AS reason
  FROM card_orders
  UNION ALL
  SELECT 'card_statuses', load_date, row(status, datetime, card_num, card_num_md5)::VARCHAR,
         CASE WHEN coalesce(status, '') = '' OR coalesce(datetime, '') = '' OR coalesce(card_num, '') = ''
                OR coalesce(card_num_md5, '') = '' OR coalesce(load_date, '') = '' THEN 'missing'
              WHEN NOT ({_TIME_SQL.format("datetime")}) THEN 'unreadable'
              WHEN md5(card_num) <> card_num_md5 THEN 'hash' END
  FROM card_statuses
  UNION ALL
  SELECT 'card_transactions', load_date, uuid()::VARCHAR,
         CASE WHEN coalesce(card_num, '') = '' OR coalesce(amount, '') = '' OR coalesce(transaction_datetime, '') = ''
                OR coalesce(load_date, '') = '' THEN 'missing'
              WHEN NOT ({_TIME_SQL.format("transaction_datetime")}) OR NOT regexp_full_match(amount, '-?[0-9]+(\\.[0-9]+)?') THEN 'unreadable' END
  FROM card_transactions
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, load_date, line, reason) AS copy, count(*) OVER (PARTITION BY table_name, load_date) AS file_rows
  FROM judged
)
SELECT table_name, load_date, coalesce(reason, 'repeat') AS reason, count(*) AS bad_rows, any_value(file_rows) AS file_rows
FROM numbered WHERE reason IS NOT NULL OR copy > 1
GROUP BY ALL
"""
