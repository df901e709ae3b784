"""Change-data envelopes: decoding, row images and drop reasons.

A change message's value is a JSON envelope with ``before`` and ``after``
row images, connector ``source`` metadata, the operation ``op`` (``c``
insert, ``u`` update, ``d`` delete, ``r`` snapshot read) and the capture
time ``ts_ms``. The same functions serve batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.json import with_decoded_object

MESSAGE_KEY = ["topic", "partition", "offset"]
ROW_OPS = ("c", "u", "r", "d")


def envelope_schema(row_schema: str) -> str:
    """Envelope DDL for row images of ``row_schema`` (unknown fields ignored)."""
    return (
        f"before struct<{row_schema}>, after struct<{row_schema}>, "
        "source struct<lsn: bigint, ts_ms: bigint>, op string, ts_ms bigint"
    )


def with_envelope(messages: DataFrame, row_schema: str, name: str = "env") -> DataFrame:
    """Add the decoded envelope; NULL for NULL, malformed or non-object values."""
    return with_decoded_object(messages, "value", envelope_schema(row_schema), name)


def once_per_offset(messages: DataFrame) -> DataFrame:
    """Each ``(topic, partition, offset)`` once; repeated reads are exact copies."""
    return messages.dropDuplicates(MESSAGE_KEY)


def after_images(messages: DataFrame, row_schema: str) -> DataFrame:
    """Messages whose envelope carries a non-NULL ``after`` image.

    NULL or malformed values, deletes and heartbeats yield nothing; producer
    retries at other offsets stay separate rows. Adds ``env``.
    """
    return with_envelope(messages, row_schema).where(F.col("env.after").isNotNull())


def drop_reason(env: str = "env", value: str = "value") -> Column:
    """Why a message yields no row image: 'null_value', 'malformed', 'no_after'; else NULL."""
    env, value = F.col(env), F.col(value)
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(env.isNull(), F.lit("malformed"))
        .when(env.getField("after").isNull(), F.lit("no_after"))
    )


def row_changes(messages: DataFrame, row_schema: str, ops=ROW_OPS) -> DataFrame:
    """Usable change messages with ``row_id``: ``after.id``, or ``before.id`` for deletes."""
    decoded = with_envelope(messages, row_schema).where(F.col("env.op").isin(*ops))
    row_id = F.when(F.col("env.op") == "d", F.col("env.before.id")).otherwise(F.col("env.after.id"))
    return decoded.withColumn("row_id", row_id)
