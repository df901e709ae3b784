"""Health of the change topics: messages that yield no row image, and why.

Decoders drop NULL values, malformed JSON, deletes and heartbeats without a
trace; this report counts them per topic so silent drops become visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.streaming import cdc
from lakeshore.tables import read_table

# Jobs that take (spark, folder of input tables); see lakeshore.cli.
FOLDER_JOBS = (
    "cdc_dropped_messages",
    "change_topic_lag",
)

FEED_TOPICS = ("activities_raw",)


def dropped_messages(messages: DataFrame) -> DataFrame:
    """Per topic and reason, the number of change messages yielding no row."""
    decoded = cdc.with_envelope(cdc.once_per_offset(messages), "id bigint")
    reasons = decoded.select("topic", cdc.drop_reason().alias("reason")).where(F.col("reason").isNotNull())
    return reasons.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("messages"))


DAY_MS = 86_400_000


def capture_lag(messages: DataFrame) -> DataFrame:
    """Per topic and broker day: messages, the largest capture-to-broker lag, late messages.

    The lag is the broker time (cut to whole milliseconds) minus the
    envelope's capture time ``ts_ms``, in milliseconds; messages without a capture time count only as messages.
    A message is late when it reached the broker more than a day after
    capture (its row still lands in its own event day).
    """
    decoded = cdc.with_envelope(cdc.once_per_offset(messages), "id bigint")
    lag = F.unix_millis("timestamp") - F.col("env.ts_ms")
    return decoded.groupBy("topic", F.to_date("timestamp").alias("broker_day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.max(lag).alias("max_lag_ms"),
        F.count(F.when(lag > DAY_MS, True)).alias("late_messages"),
    )


def change_topic_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Capture-to-broker lag of every change topic (feed topics excluded)."""
    session.prepare(spark)
    messages = read_table(spark, tables, "change_messages").where(~F.col("topic").isin(*FEED_TOPICS))
    return capture_lag(messages)


def cdc_dropped_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Dropped-message counts for every change topic (feed topics excluded)."""
    session.prepare(spark)
    messages = read_table(spark, tables, "change_messages").where(~F.col("topic").isin(*FEED_TOPICS))
    return dropped_messages(messages)


CDC_DROPPED_MESSAGES_SQL = """
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", decode(value) AS v
  FROM change_messages WHERE topic <> 'activities_raw'
), cls AS (
  SELECT topic,
         CASE WHEN v IS NULL THEN 'null_value'
              WHEN NOT json_valid(v) THEN 'malformed'
              WHEN json_type(v) <> 'OBJECT' THEN 'malformed'
              WHEN json_type(v, '$.after') IS NULL OR json_type(v, '$.after') = 'NULL' THEN 'no_after'
         END AS reason
  FROM msgs
)
SELECT topic, reason, CAST(count(*) AS BIGINT) AS messages FROM cls WHERE reason IS NOT NULL GROUP BY topic, reason
"""

CHANGE_TOPIC_LAG_SQL = """
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS v
  FROM change_messages WHERE topic <> 'activities_raw'
), env AS (
  SELECT topic, "timestamp",
         CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
              THEN TRY_CAST(json_extract(v, '$.ts_ms') AS BIGINT) END AS ts_ms
  FROM msgs
)
SELECT topic, CAST(timezone('UTC', "timestamp") AS DATE) AS broker_day, CAST(count(*) AS BIGINT) AS messages,
       max(epoch_us("timestamp") // 1000 - ts_ms) AS max_lag_ms,
       CAST(count(*) FILTER (WHERE epoch_us("timestamp") // 1000 - ts_ms > 86400000) AS BIGINT) AS late_messages
FROM env GROUP BY topic, CAST(timezone('UTC', "timestamp") AS DATE)
"""
