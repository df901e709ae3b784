import datetime as dt
import json
import os

from lakeshore.plans import activities as act
from lakeshore.tables import TOPIC_MESSAGE_SCHEMA
from tests.oracle import Oracle, assert_same


def test_silver_matches_sql(spark, tables, oracle, scratch):
    df = act.activities_silver(spark, tables, root=scratch)
    assert_same(df, oracle, act.ACTIVITIES_SILVER_SQL, act.SILVER_COLUMNS)
    n = df.count()
    assert spark.read.parquet(f"{scratch}/warehouse").count() == n
    act.activities_silver(spark, tables, root=scratch)
    assert spark.read.parquet(f"{scratch}/warehouse").count() == n


def test_drain_matches_sql(spark, tables, oracle, scratch):
    df = act.activity_topic_drain(spark, tables, landing_path=f"{scratch}/landing")
    assert_same(df, oracle, act.ACTIVITY_TOPIC_DRAIN_SQL, act.DRAIN_COLUMNS)
    text = spark.read.text(f"{scratch}/landing/dt=2026-04-01")
    assert text.count() == df.count()  # one JSON object per line, never indented


def test_lookup_matches_sql(spark, tables, oracle):
    assert_same(act.activity_message_lookup(spark, tables), oracle, act.ACTIVITY_MESSAGE_LOOKUP_SQL)


def test_publish_round_trips_rows(spark, tables, scratch):
    feed = spark.read.parquet(f"{tables}/activity_feed.parquet")
    msgs = act.activity_topic_publish(spark, tables, topic_path=f"{scratch}/topic")
    parsed = [(r.key, json.loads(r.value)) for r in msgs.collect()]
    rows = [r.asDict(recursive=True) for r in feed.collect()]
    assert len(parsed) == len(rows)
    fields = [c for c in feed.columns if c != "dt"]
    assert all(set(v) == set(fields) for _, v in parsed)
    assert all(k == str(v["id"]) for k, v in parsed)

    def summary(v):
        return (v["id"], v["kudos_count"], v["name"], v["device_name"], v["athlete"]["id"],
                v["map"]["summary_polyline"], tuple(v["start_latlng"] or ()))

    assert sorted(map(summary, (v for _, v in parsed)), key=str) == sorted(map(summary, rows), key=str)


def test_empty_topic_writes_nothing(spark, scratch):
    empty = spark.createDataFrame([], TOPIC_MESSAGE_SCHEMA)
    assert act.drain_topic(empty, f"{scratch}/landing", dt.date(2026, 4, 1)) is None
    import os
    assert not os.path.exists(f"{scratch}/landing")


def test_silver_edge_cases(spark):
    rows = [
        # made-up activities: a second landing with more kudos, a Z-suffixed local time, an empty coordinate list
        {"dt": dt.date(2026, 1, 1), "id": 1, "name": "Morning 🏃", "sport_type": "Run", "start_date_local": "2026-05-01T07:00:00Z",
         "start_latlng": [], "end_latlng": [1.0, 2.0], "device_name": None, "kudos_count": 1},
        {"dt": dt.date(2026, 1, 2), "id": 1, "name": "Morning 🏃", "sport_type": "Run", "start_date_local": "2026-05-01T07:00:00Z",
         "start_latlng": [], "end_latlng": [1.0, 2.0], "device_name": None, "kudos_count": 5},
        {"dt": dt.date(2026, 1, 2), "id": 2, "name": "Вечер", "sport_type": "Ride", "start_date_local": "garbage",
         "start_latlng": [3.0], "end_latlng": None, "device_name": "Watch", "kudos_count": 0},
    ]
    ddl = ("dt date, id bigint, name string, sport_type string, start_date_local string, start_latlng array<double>, "
           "end_latlng array<double>, device_name string, kudos_count bigint, moving_time bigint, elapsed_time bigint, "
           "distance double, total_elevation_gain double, average_speed double, max_speed double, "
           "map struct<id:string, summary_polyline:string, resource_state:int>, has_heartrate boolean")
    df = spark.createDataFrame([{**r, "map": {"id": "m", "summary_polyline": "", "resource_state": 1}} for r in rows], ddl)
    out = {r.activity_id: r for r in act.silver_rows(df).collect()}
    assert out[1].kudos_count == 5 and out[1].device_name == "Unknown"
    assert out[1].start_datetime_local == dt.datetime(2026, 5, 1, 7, 0)
    assert out[1].start_lat is None and out[1].end_lon == 2.0 and out[1].activity_name == "Morning 🏃"
    assert out[2].start_datetime_local is None and out[2].start_lat == 3.0 and out[2].start_lon is None
    assert out[2].summary_polyline == ""


def test_weekly_training_matches_sql(spark, data_root):
    for name in ("sf0.01", "odd"):
        folder = f"{data_root}/{name}"
        if os.path.isdir(folder):
            assert_same(act.athlete_weekly_training(spark, folder), Oracle(folder), act.ATHLETE_WEEKLY_TRAINING_SQL,
                        ["athlete_id", "week_start", "activities", "distance_meters", "moving_time_sec", "elevation_gain_meters", "distance_4w_meters"])


def test_a_missing_week_adds_nothing(spark):
    rows = [(1, dt.datetime(2026, 1, 5), 1.0), (1, dt.datetime(2026, 1, 11, 23), 2.0), (1, dt.datetime(2026, 1, 26), 4.0), (1, dt.datetime(2026, 2, 2), 8.0),
            (1, dt.datetime(2026, 3, 2), None), (1, None, 16.0), (None, dt.datetime(2026, 1, 5), 32.0)]
    df = spark.createDataFrame([(*r, 1, 0.0) for r in rows], "athlete_id long, started timestamp_ntz, distance double, moving_time long, elevation_gain double")
    got = {(r["athlete_id"], str(r["week_start"])): r["distance_4w_meters"] for r in act.weekly_training(df).collect()}
    assert got == {(1, "2026-01-05"): 3.0, (1, "2026-01-26"): 7.0, (1, "2026-02-02"): 12.0, (1, "2026-03-02"): None, (1, "None"): None, (None, "2026-01-05"): 32.0}
