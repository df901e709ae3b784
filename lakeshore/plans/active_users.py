"""Users who installed within the last day, week and four weeks, for every day.

Exact distinct counts would have to read four weeks of installs for each new day.
Instead every load appends a sketch of its users for each day, a few kilobytes
that estimate how many there are. Sketches unite without counting a user twice, so
late installs, repeated loads and a load that failed halfway are all handled by
appending again. Estimates lie within about 1 percent of the exact number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.tables import read_table

FOLDER_JOBS = ("installs_rolling_users",)

SKETCH_SCHEMA = "day date, users binary"
SKETCH_BITS = 14  # a sketch has 2^14 registers of a byte
WINDOWS = {"users_1d": 1, "users_7d": 7, "users_28d": 28}


def add_installs(installs: DataFrame, sketches_path: str) -> None:
    """Append a sketch of the users of each day in ``installs``; only these rows are read."""
    known = installs.where("ts is not null and user_id is not null")
    sketches = known.groupBy(F.to_date("ts").alias("day")).agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users"))
    sketches.coalesce(1).write.mode("append").parquet(sketches_path)


def rolling_users(sketches: DataFrame) -> DataFrame:
    """Estimated users of the windows that end with each stored day."""
    days = sketches.groupBy("day").agg(F.hll_union_agg("users").alias("users"))
    # a day counts for the windows of the days that follow it
    placed = days.select("users", F.posexplode(F.sequence("day", F.date_add("day", max(WINDOWS.values()) - 1))).alias("age", "day"))
    windows = [F.hll_union_agg(F.when(F.col("age") < days, F.col("users"))).alias(name) for name, days in WINDOWS.items()]
    united = placed.groupBy("day").agg(F.min("age").alias("youngest"), *windows).where("youngest = 0")
    # United with itself, a sketch forgets the order its users came in, which would change the estimate.
    return united.select("day", *[F.hll_sketch_estimate(F.hll_union(name, name)).cast("double").alias(name) for name in WINDOWS])


def installs_rolling_users(spark: SparkSession, tables: str, sketches_path: str | None = None) -> DataFrame:
    """Daily, weekly and four-weekly installing users, from sketches of all installs."""
    session.prepare(spark)
    path = sketches_path or session.new_location(spark, "install-users")
    add_installs(read_table(spark, tables, "app_installs"), path)
    return rolling_users(spark.read.schema(SKETCH_SCHEMA).parquet(path))


# Reference SQL (DuckDB dialect): the exact numbers that the estimates stand for.
EXACT_ROLLING_USERS_SQL = """
WITH i AS (SELECT DISTINCT CAST(ts AS DATE) AS day, user_id FROM app_installs WHERE ts IS NOT NULL AND user_id IS NOT NULL)
SELECT d.day, count(DISTINCT i.user_id) FILTER (WHERE i.day = d.day), count(DISTINCT i.user_id) FILTER (WHERE i.day > d.day - 7),
       count(DISTINCT i.user_id)
FROM (SELECT DISTINCT day FROM i) d JOIN i ON i.day BETWEEN d.day - 27 AND d.day
GROUP BY d.day ORDER BY d.day
"""
