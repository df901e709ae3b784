"""Topic sink: keyed JSON messages to Kafka."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_json_messages(df: DataFrame, key_col: str, exclude=()) -> DataFrame:
    """``key`` = the key column as text; ``value`` = the row as JSON (NULLs as null)."""
    payload = F.struct(*[F.col(c) for c in df.columns if c not in exclude])
    return df.select(F.col(key_col).cast("string").alias("key"),
                     F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))


def publish(df: DataFrame, topic: str, bootstrap: str, key_col: str = "key", value_col: str = "value") -> None:
    """Write ``key``/``value`` text columns to a Kafka topic, acknowledged by all replicas."""
    (
        df.select(F.col(key_col).cast("string").alias("key"), F.col(value_col).cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("kafka.acks", "all")
        .option("topic", topic)
        .save()
    )
