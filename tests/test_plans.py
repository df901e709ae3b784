"""Physical-plan properties the jobs rely on at scale."""

import datetime as dt

from pyspark.sql import functions as F

from lakeshore.operators.incremental import newer_than
from lakeshore.plans import activities, applications, cards, earthquakes, installs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def no_python(text: str) -> bool:
    return "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_summary_prunes_and_pushes_the_snapshot_day(spark, tables):
    text = plan(applications.applications_summary_by_product(spark, tables))
    assert "PushedFilters: [IsNotNull(dt), EqualTo(dt," in text
    assert "metadata" not in text.split("ReadSchema:")[1].split("\n")[0]
    assert "BroadcastHashJoin" in text and no_python(text)


def test_watermark_reaches_the_scan(spark, tables):
    source = spark.read.parquet(f"{tables}/app_installs.parquet")
    text = plan(newer_than(source, "ts", dt.datetime(2026, 3, 1)))
    assert "GreaterThan(ts,2026-03-01" in text


def test_skew_sensitive_selections_use_no_windows(spark, tables):
    for df in (installs.first_install_per_user(spark, tables), earthquakes.earthquakes_latest_version(spark, tables),
               activities.activity_message_lookup(spark, tables), applications.application_latest_state(spark, tables)):
        text = plan(df)
        assert "Window" not in text and no_python(text)


def test_lookup_reads_only_needed_feed_columns(spark, tables):
    text = plan(activities.activity_message_lookup(spark, tables))
    feed_schema = [s for s in text.split("ReadSchema: ")[1:] if "sport_type" in s][0].split("\n")[0]
    assert "athlete" not in feed_schema and "start_latlng" not in feed_schema


def test_small_lookups_are_broadcast(spark, tables):
    text = plan(earthquakes.earthquake_features_flat(spark, tables))
    assert "BroadcastHashJoin" in text and no_python(text)


def test_mart_is_jvm_only(spark, tables):
    orders, statuses, transactions = (spark.read.parquet(f"{tables}/{n}.parquet")
                                      for n in ("card_orders", "card_statuses", "card_transactions"))
    assert no_python(plan(cards.card_mart(orders, statuses, transactions).where(F.col("status_flag"))))
