"""Activity feed: silver activities, warehouse increments and the activity topic.

The feed lands one JSON record per activity per landing day; an activity
landed again later carries updated counters. The silver table keeps one
typed row per activity (its latest landing), partitioned by activity type,
and the warehouse receives only activities it does not hold yet. Fetched
activities are also published to a topic keyed by id, and a drain job lands
the topic's content as JSON lines.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.functions.arrays import element
from lakeshore.functions.json import decode_object
from lakeshore.functions.text import is_plain_integer
from lakeshore.functions.time import parse_local_timestamp
from lakeshore.operators.aggregates import latest_per_key
from lakeshore.operators.incremental import new_keys_only
from lakeshore.sinks.topics import keyed_json_messages, publish
from lakeshore.sinks.files import json_lines_replace_partitions, parquet_append, parquet_replace_table_partitioned
from lakeshore.sources.files import parquet_if_exists
from lakeshore.tables import read_table

# Jobs that take (spark, folder of input tables); see lakeshore.cli.
FOLDER_JOBS = (
    "activities_silver",
    "athlete_weekly_training",
    "activity_topic_publish",
    "activity_topic_drain",
    "activity_message_lookup",
)

ACTIVITY_TOPIC = "activities_raw"
UNKNOWN_DEVICE = "Unknown"
SILVER_COLUMNS = [
    "activity_id", "activity_name", "activity_type", "start_datetime_local", "moving_time_local_sec",
    "elapsed_time_local_sec", "distance_meters", "elevation_gain_meters", "average_speed_mps", "max_speed_mps",
    "start_lat", "start_lon", "end_lat", "end_lon", "summary_polyline", "has_heartrate", "device_name", "kudos_count",
]
SILVER_SCHEMA = (
    "activity_id bigint, activity_name string, start_datetime_local timestamp_ntz, moving_time_local_sec bigint, "
    "elapsed_time_local_sec bigint, distance_meters double, elevation_gain_meters double, average_speed_mps double, "
    "max_speed_mps double, start_lat double, start_lon double, end_lat double, end_lon double, "
    "summary_polyline string, has_heartrate boolean, device_name string, kudos_count bigint, activity_type string"
)
DRAINED_FIELDS = ("id bigint, name string, sport_type string, start_date_local string, distance double, "
                  "moving_time bigint, kudos_count bigint")
DRAIN_COLUMNS = ["partition", "offset", "key", "id", "name", "sport_type", "start_date_local", "distance",
                 "moving_time", "kudos_count"]


# --------------------------------------------------------------------------
# Silver


# Feed columns the silver table reads; projecting them before the per-key
# aggregate keeps the scan narrow (the aggregate's struct hides later pruning).
SILVER_INPUTS = ["id", "dt", "name", "sport_type", "start_date_local", "moving_time", "elapsed_time", "distance",
                 "total_elevation_gain", "average_speed", "max_speed", "start_latlng", "end_latlng",
                 "summary_polyline", "has_heartrate", "device_name", "kudos_count"]


def latest_landings(feed: DataFrame, columns=None) -> DataFrame:
    """One feed row per activity: its latest landing day, then the larger kudos count.

    Only ``columns`` (default: what the silver table needs) are carried.
    """
    wanted = feed.withColumn("summary_polyline", F.col("map.summary_polyline")).select(*(columns or SILVER_INPUTS))
    return latest_per_key(wanted, ["id"], [F.col("dt"), F.col("kudos_count")])


def silver_rows(feed: DataFrame) -> DataFrame:
    """Typed silver columns of the latest landing of every activity.

    The local start time is read as wall-clock time (a trailing ``Z`` is not
    a zone); coordinates are latitude then longitude, NULL when missing; a
    NULL device becomes ``Unknown``.
    """
    latest = latest_landings(feed)
    return latest.select(
        F.col("id").alias("activity_id"),
        F.col("name").alias("activity_name"),
        F.col("sport_type").alias("activity_type"),
        parse_local_timestamp("start_date_local").alias("start_datetime_local"),
        F.col("moving_time").cast("bigint").alias("moving_time_local_sec"),
        F.col("elapsed_time").cast("bigint").alias("elapsed_time_local_sec"),
        F.col("distance").cast("double").alias("distance_meters"),
        F.col("total_elevation_gain").cast("double").alias("elevation_gain_meters"),
        F.col("average_speed").cast("double").alias("average_speed_mps"),
        F.col("max_speed").cast("double").alias("max_speed_mps"),
        element("start_latlng", 0).alias("start_lat"),
        element("start_latlng", 1).alias("start_lon"),
        element("end_latlng", 0).alias("end_lat"),
        element("end_latlng", 1).alias("end_lon"),
        F.col("summary_polyline"),
        F.col("has_heartrate").cast("boolean").alias("has_heartrate"),
        F.coalesce(F.col("device_name"), F.lit(UNKNOWN_DEVICE)).alias("device_name"),
        F.col("kudos_count").cast("bigint").alias("kudos_count"),
    )


def weekly_training(activities: DataFrame, weeks: int = 4) -> DataFrame:
    """Totals per athlete and calendar week, with the distance of the last ``weeks`` weeks.

    ``activities`` holds athlete_id, started (wall-clock time), distance, moving_time and
    elevation_gain. The window runs over calendar weeks, not rows, so a week without
    activities counts as nothing. Activities without a time form one group.
    """
    week = F.to_date(F.date_trunc("week", "started"))
    totals = activities.groupBy("athlete_id", week.alias("week_start")).agg(
        F.count("*").alias("activities"), F.sum("distance").alias("distance_meters"),
        F.sum("moving_time").alias("moving_time_sec"), F.sum("elevation_gain").alias("elevation_gain_meters"),
    )
    days = F.datediff("week_start", F.lit("1970-01-01").cast("date"))
    recent = Window.partitionBy("athlete_id").orderBy("day").rangeBetween(-7 * (weeks - 1), 0)
    rolling = F.when(F.col("week_start").isNotNull(), F.sum("distance_meters").over(recent))
    return totals.withColumn("day", days).withColumn(f"distance_{weeks}w_meters", rolling).drop("day")


def athlete_weekly_training(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly training of every athlete from the latest copy of each activity."""
    session.prepare(spark)
    feed = read_table(spark, tables, "activity_feed").withColumn("athlete_id", F.col("athlete.id"))
    columns = ["id", "dt", "kudos_count", "athlete_id", "start_date_local", "distance", "moving_time", "total_elevation_gain"]
    latest = latest_per_key(feed.select(columns), ["id"], [F.col("dt"), F.col("kudos_count")])
    return weekly_training(latest.select("athlete_id", parse_local_timestamp("start_date_local").alias("started"), "distance", "moving_time",
                                         F.col("total_elevation_gain").alias("elevation_gain")))


def append_new_activities(spark: SparkSession, silver: DataFrame, warehouse_path: str) -> DataFrame:
    """Append silver rows whose ``activity_id`` the warehouse lacks; returns them.

    A missing warehouse is empty; a rerun appends nothing.
    """
    warehouse = parquet_if_exists(spark, warehouse_path)
    # fixed before the append, so the result is exactly the rows appended
    fresh = session.materialize(new_keys_only(silver, warehouse, ["activity_id"]))
    parquet_append(fresh, warehouse_path)
    return fresh


def activities_silver(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Build the silver table, write lake and warehouse, and return the lake table.

    The silver rows are persisted because two sinks consume them.
    """
    session.prepare(spark)
    base = root or session.new_location(spark, "silver-activities")
    silver = silver_rows(read_table(spark, tables, "activity_feed")).persist()
    try:
        # a partition folder can't tell an empty type from NULL, so the column itself stays in the files
        parquet_replace_table_partitioned(silver.withColumn("type_folder", F.col("activity_type")), f"{base}/lake", ["type_folder"])
        append_new_activities(spark, silver, f"{base}/warehouse")
    finally:
        silver.unpersist()
    return spark.read.schema(SILVER_SCHEMA).parquet(f"{base}/lake").select(*SILVER_COLUMNS)


# --------------------------------------------------------------------------
# Activity topic


def activity_messages(feed: DataFrame) -> DataFrame:
    """Topic messages for feed rows: key the id as decimal text, value the row as JSON.

    Every column except the landing day goes into the value; nested objects,
    lists and non-ASCII text are kept and NULL is written as JSON null.
    """
    return keyed_json_messages(feed, "id", exclude=("dt",))


def activity_topic_publish(spark: SparkSession, tables: str, topic_path: str | None = None,
                           bootstrap: str | None = None) -> DataFrame:
    """Publish every fetched activity as a keyed JSON message.

    With ``bootstrap`` the messages go to the Kafka topic, acknowledged by
    all replicas, and are returned as built; otherwise they are appended to
    a topic folder with the same columns and read back from it.
    """
    session.prepare(spark)
    messages = activity_messages(read_table(spark, tables, "activity_feed"))
    if bootstrap:
        publish(messages, ACTIVITY_TOPIC, bootstrap)
        return messages
    path = topic_path or session.new_location(spark, "topic-activities")
    messages.write.mode("append").parquet(path)
    return spark.read.parquet(path).select("key", "value")


def drain_rows(messages: DataFrame) -> DataFrame:
    """Decoded activities of a topic read, each ``(partition, offset)`` once.

    NULL and malformed values give no row; absent fields are NULL.
    """
    unique = messages.dropDuplicates(["partition", "offset"])
    decoded = unique.select("partition", "offset", F.col("key").cast("string").alias("key"),
                            decode_object(F.col("value").cast("string"), DRAINED_FIELDS).alias("a"))
    return decoded.where(F.col("a").isNotNull()).select("partition", "offset", "key", "a.*")


def drain_topic(messages: DataFrame, landing_path: str, run_day: _dt.date) -> DataFrame | None:
    """Land a bounded topic read as JSON lines under ``dt=<run_day>``.

    Writes nothing when the read yields no row. Returns the landed rows.
    """
    rows = session.materialize(drain_rows(messages))  # decoded once for the test and the write
    if rows.isEmpty():
        return None
    json_lines_replace_partitions(rows.withColumn("dt", F.lit(run_day).cast("date")), landing_path, ["dt"])
    landed = messages.sparkSession.read.schema(
        "partition int, offset bigint, key string, " + DRAINED_FIELDS + ", dt date").json(landing_path)
    return landed.where(F.col("dt") == F.lit(run_day)).select(*DRAIN_COLUMNS)


def activity_topic_drain(spark: SparkSession, tables: str, run_day: _dt.date = _dt.date(2026, 4, 1),
                         landing_path: str | None = None) -> DataFrame:
    """Drain the activity topic from its first to its last offset into the landing."""
    session.prepare(spark)
    path = landing_path or session.new_location(spark, "landing-activity-topic")
    messages = read_table(spark, tables, "change_messages").where(F.col("topic") == ACTIVITY_TOPIC)
    landed = drain_topic(messages, path, run_day)
    if landed is None:
        return drain_rows(messages)
    return landed


def message_lookup(messages: DataFrame, silver: DataFrame) -> DataFrame:
    """Topic messages matched to activities by numeric id; unmatched kept.

    ``silver`` needs ``activity_id``, ``activity_name`` and ``activity_type``.
    """
    unique = messages.dropDuplicates(["partition", "offset"]).select(
        "partition", "offset", F.col("key").cast("string").alias("key"))
    keyed = unique.withColumn("_id", F.when(is_plain_integer("key"), F.col("key").try_cast("bigint")))
    named = silver.select("activity_id", "activity_name", "activity_type")
    joined = keyed.join(named, keyed["_id"] == named["activity_id"], "left")
    return joined.select("partition", "offset", "key", "activity_id", "activity_name", "activity_type")


def activity_message_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Activity topic messages with the silver activity each one names."""
    session.prepare(spark)
    messages = read_table(spark, tables, "change_messages").where(F.col("topic") == ACTIVITY_TOPIC)
    latest = latest_landings(read_table(spark, tables, "activity_feed"), ["id", "dt", "kudos_count", "name", "sport_type"])
    names = latest.select(F.col("id").alias("activity_id"), F.col("name").alias("activity_name"),
                          F.col("sport_type").alias("activity_type"))
    return message_lookup(messages, names)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

ACTIVITIES_SILVER_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt DESC, kudos_count DESC NULLS LAST) AS rn
  FROM activity_feed
)
SELECT id AS activity_id, name AS activity_name, sport_type AS activity_type,
       TRY_CAST(regexp_replace(start_date_local, '[Zz]$', '') AS TIMESTAMP) AS start_datetime_local,
       moving_time AS moving_time_local_sec, elapsed_time AS elapsed_time_local_sec,
       distance AS distance_meters, total_elevation_gain AS elevation_gain_meters,
       average_speed AS average_speed_mps, max_speed AS max_speed_mps,
       start_latlng[1] AS start_lat, start_latlng[2] AS start_lon, end_latlng[1] AS end_lat, end_latlng[2] AS end_lon,
       "map".summary_polyline AS summary_polyline, has_heartrate, coalesce(device_name, 'Unknown') AS device_name,
       kudos_count
FROM ranked WHERE rn = 1
"""

ACTIVITY_TOPIC_DRAIN_SQL = """
WITH msgs AS (
  SELECT DISTINCT "partition", "offset", decode(key) AS key, decode(value) AS v
  FROM change_messages WHERE topic = 'activities_raw'
), j AS (
  SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM msgs
)
SELECT "partition", "offset", key,
       CAST(json_extract(o, '$.id') AS BIGINT) AS id, json_extract_string(o, '$.name') AS name,
       json_extract_string(o, '$.sport_type') AS sport_type,
       json_extract_string(o, '$.start_date_local') AS start_date_local,
       CAST(json_extract(o, '$.distance') AS DOUBLE) AS distance,
       CAST(json_extract(o, '$.moving_time') AS BIGINT) AS moving_time,
       CAST(json_extract(o, '$.kudos_count') AS BIGINT) AS kudos_count
FROM j WHERE o IS NOT NULL
"""

ACTIVITY_MESSAGE_LOOKUP_SQL = """
WITH msgs AS (
  SELECT DISTINCT "partition", "offset", decode(key) AS key FROM change_messages WHERE topic = 'activities_raw'
), silver AS (""" + ACTIVITIES_SILVER_SQL + """)
SELECT m."partition", m."offset", m.key, s.activity_id, s.activity_name, s.activity_type
FROM msgs m LEFT JOIN silver s
  ON regexp_full_match(m.key, '-?[0-9]+') AND TRY_CAST(m.key AS BIGINT) = s.activity_id
"""

ATHLETE_WEEKLY_TRAINING_SQL = """
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt DESC, kudos_count DESC NULLS LAST) AS n FROM activity_feed
), weekly AS (
  SELECT athlete.id AS athlete_id,
         CAST(date_trunc('week', TRY_CAST(regexp_replace(start_date_local, '[Zz]$', '') AS TIMESTAMP)) AS DATE) AS week_start,
         CAST(count(*) AS BIGINT) AS activities, sum(distance) AS distance_meters, CAST(sum(moving_time) AS BIGINT) AS moving_time_sec,
         sum(total_elevation_gain) AS elevation_gain_meters
  FROM latest WHERE n = 1 GROUP BY 1, 2
)
SELECT w.*, CASE WHEN w.week_start IS NOT NULL THEN
         (SELECT sum(o.distance_meters) FROM weekly o WHERE o.athlete_id IS NOT DISTINCT FROM w.athlete_id
          AND o.week_start BETWEEN w.week_start - INTERVAL 21 DAY AND w.week_start) END AS distance_4w_meters
FROM weekly w
"""
