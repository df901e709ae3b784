"""Declared schemas of the lake's raw inputs and a reader for table folders.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Schemas are declared rather than inferred so that a change upstream fails
loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Spark's Kafka source columns; the change topics arrive in this shape.
TOPIC_MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)

APP_INSTALLS_SCHEMA = "user_id int, os string, ts timestamp_ntz"
ORDER_EVENTS_SCHEMA = "id bigint, order_id int, status string, ts timestamp_ntz"
PLACE_REGIONS_SCHEMA = "place_pattern string, region string"
LOAN_PRODUCTS_SCHEMA = "product_id bigint, bank_name string, product_type string, interest_rate decimal(5,2)"
APPLICATIONS_SCHEMA = (
    "app_id string, product_id bigint, user_id int, requested_amount decimal(15,2), "
    "status string, created_date date, metadata string"
)
CARD_ORDERS_SCHEMA = "card_num_md5 string, card_order_dt string, url string, cookie string, load_date string"
CARD_STATUSES_SCHEMA = "status string, datetime string, card_num string, card_num_md5 string, load_date string"
CARD_TRANSACTIONS_SCHEMA = "card_num string, amount string, transaction_datetime string, load_date string"
AUDIT_LOG_SCHEMA = "datamart_name string, load_date string, total_rows bigint, created_at string"


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a table folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a table folder as Parquet."""
    return spark.read.parquet(table_path(folder, name))
