"""JDBC sink: batched appends to a warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame

DEFAULT_BATCH_SIZE = 10_000


def jdbc_append(df: DataFrame, url: str, table: str, user: str | None = None, password: str | None = None,
                batch_size: int = DEFAULT_BATCH_SIZE, isolation_level: str = "NONE", num_partitions: int | None = None,
                driver: str | None = None) -> None:
    """Append rows in batches of ``batch_size``; each task holds one connection.

    Appends are at least once when a task is retried: load only keys the
    table lacks (see ``lakeshore.operators.incremental.new_keys_only``) and
    keep a unique key in the warehouse.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = (
        out.write.format("jdbc").mode("append")
        .option("url", url).option("dbtable", table)
        .option("batchsize", batch_size).option("isolationLevel", isolation_level)
    )
    if user is not None:
        writer = writer.option("user", user)
    if password is not None:
        writer = writer.option("password", password)
    if driver:
        writer = writer.option("driver", driver)
    writer.save()
