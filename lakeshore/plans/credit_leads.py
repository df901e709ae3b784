"""Credit leads: the lead change stream into the lake and a current-state table.

Lead amounts travel in the change envelope as the connector encodes
``numeric`` columns: base64 of the big-endian two's-complement unscaled
value. They are decoded JVM-side into ``decimal(10,2)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore import session
from lakeshore.functions.numeric import decode_binary_decimal
from lakeshore.functions.time import micros_to_seconds_ts, micros_to_ts
from lakeshore.sinks import versioned
from lakeshore.sources.topics import file_glob, topic_stream
from lakeshore.streaming import cdc
from lakeshore.streaming.jobs import append_to_lake, upsert_stream
from lakeshore.tables import table_path

# Jobs that take (spark, folder of input tables); see lakeshore.cli.
FOLDER_JOBS = (
    "credit_leads_cdc_stream",
    "credit_leads_current_state",
)

LEAD_TOPIC = "pg_cdc.ods.credit_leads"
LEAD_ROW = "id bigint, user_id int, bank_name string, amount string, status string, updated_at bigint"
AMOUNT_SCALE = 2
AMOUNT_PRECISION = 10
STATE_ORDER = ["ts_ms", "partition", "offset"]


def _amount():
    return decode_binary_decimal(F.col("env.after.amount"), AMOUNT_SCALE, AMOUNT_PRECISION)


def lead_versions(messages: DataFrame) -> DataFrame:
    """Lake rows of lead versions: every non-NULL ``after`` image, amount decoded.

    ``updated_at`` is cut to whole seconds; ``event_date`` is its UTC date.
    """
    images = cdc.after_images(messages, LEAD_ROW)
    updated = micros_to_seconds_ts(F.col("env.after.updated_at"))
    return images.select(
        F.col("env.after.id").alias("id"),
        F.col("env.after.user_id").alias("user_id"),
        F.col("env.after.bank_name").alias("bank_name"),
        _amount().alias("amount"),
        F.col("env.after.status").alias("status"),
        updated.alias("updated_at"),
        F.to_date(updated).alias("event_date"),
    )


def stream_lead_versions(spark: SparkSession, messages_path: str | None, lake_path: str, checkpoint: str,
                         bootstrap: str | None = None, starting_offsets: str = "earliest", spread: int = 4,
                         available_now: bool = True) -> StreamingQuery:
    """Stream lead versions from the topic (Kafka, or Kafka-shaped files) into the lake.

    Stops once it has caught up; without ``available_now`` the returned query
    keeps running.
    """
    stream = topic_stream(spark, LEAD_TOPIC, bootstrap=bootstrap, path=messages_path, starting_offsets=starting_offsets)
    return append_to_lake(lead_versions(stream), lake_path, checkpoint, ["event_date"], available_now=available_now, spread=spread)


def credit_leads_cdc_stream(spark: SparkSession, tables: str) -> DataFrame:
    """All lead versions the change stream writes to the lake."""
    session.prepare(spark)
    root = session.new_location(spark, "stream-credit-leads")
    stream_lead_versions(spark, file_glob(table_path(tables, "change_messages")), f"{root}/data", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/data").select(
        "id", "user_id", "bank_name", "amount", "status", "updated_at", "event_date")


def lead_state_changes(batch: DataFrame) -> DataFrame:
    """One change row per lead id of a batch, with its ordering and delete flag."""
    changes = cdc.row_changes(batch, LEAD_ROW)
    return changes.select(
        F.col("row_id").alias("id"),
        F.col("env.after.user_id").alias("user_id"),
        F.col("env.after.bank_name").alias("bank_name"),
        _amount().alias("amount"),
        F.col("env.after.status").alias("status"),
        micros_to_ts(F.col("env.after.updated_at")).alias("updated_at"),
        (F.col("env.op") == "d").alias("deleted"),
        F.col("env.ts_ms").alias("ts_ms"),
        "partition",
        "offset",
    )


def credit_leads_current_state(spark: SparkSession, tables: str) -> DataFrame:
    """Current lead rows after the whole change stream, deletes applied."""
    session.prepare(spark)
    root = session.new_location(spark, "state-credit-leads")
    stream = topic_stream(spark, LEAD_TOPIC, path=file_glob(table_path(tables, "change_messages")), unique_offsets=False)
    upsert_stream(stream, lead_state_changes, f"{root}/table", f"{root}/_checkpoint", "id", STATE_ORDER)
    state = versioned.read_current(spark, f"{root}/table")
    return state.where(~F.col("deleted")).select("id", "user_id", "bank_name", "amount", "status", "updated_at")


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests. The
# amount's bytes are read as a signed big-endian integer from their hex form.

_LEAD_MESSAGES_SQL = """
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", decode(value) AS v
  FROM change_messages WHERE topic = 'pg_cdc.ods.credit_leads'
), env AS (
  SELECT "partition", "offset",
         CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j
  FROM msgs
), dec AS (
  SELECT *, hex(from_base64(json_extract_string(j, '$.after.amount'))) AS h FROM env
), amt AS (
  SELECT *, CASE WHEN h IS NULL THEN NULL
                 ELSE CAST(CAST(('0x' || h)::UHUGEINT AS HUGEINT)
                           - CASE WHEN left(h, 1) >= '8' THEN CAST(pow(2, 4 * length(h)) AS HUGEINT) ELSE 0 END
                           AS DECIMAL(38,0)) / 100 END AS amount_value
  FROM dec
)
"""

CREDIT_LEADS_CDC_STREAM_SQL = _LEAD_MESSAGES_SQL + """
SELECT CAST(json_extract(j, '$.after.id') AS BIGINT) AS id,
       CAST(json_extract(j, '$.after.user_id') AS INTEGER) AS user_id,
       json_extract_string(j, '$.after.bank_name') AS bank_name,
       CAST(amount_value AS DECIMAL(10,2)) AS amount,
       json_extract_string(j, '$.after.status') AS status,
       make_timestamp((CAST(json_extract(j, '$.after.updated_at') AS BIGINT) // 1000000) * 1000000) AS updated_at,
       CAST(make_timestamp((CAST(json_extract(j, '$.after.updated_at') AS BIGINT) // 1000000) * 1000000) AS DATE)
         AS event_date
FROM amt WHERE j IS NOT NULL AND json_type(j, '$.after') = 'OBJECT'
"""

CREDIT_LEADS_CURRENT_STATE_SQL = _LEAD_MESSAGES_SQL + """
, usable AS (
  SELECT "partition", "offset", json_extract_string(j, '$.op') AS op,
         CAST(CASE WHEN json_extract_string(j, '$.op') = 'd' THEN json_extract(j, '$.before.id')
                   ELSE json_extract(j, '$.after.id') END AS BIGINT) AS id,
         CAST(json_extract(j, '$.after.user_id') AS INTEGER) AS user_id,
         json_extract_string(j, '$.after.bank_name') AS bank_name,
         CAST(amount_value AS DECIMAL(10,2)) AS amount,
         json_extract_string(j, '$.after.status') AS status,
         make_timestamp(CAST(json_extract(j, '$.after.updated_at') AS BIGINT)) AS updated_at,
         CAST(json_extract(j, '$.ts_ms') AS BIGINT) AS ts_ms
  FROM amt WHERE j IS NOT NULL AND json_extract_string(j, '$.op') IN ('c', 'u', 'r', 'd')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC NULLS LAST, "partition" DESC, "offset" DESC) AS rn
  FROM usable
)
SELECT id, user_id, bank_name, amount, status, updated_at FROM ranked WHERE rn = 1 AND op <> 'd'
"""
