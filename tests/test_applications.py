import datetime as dt

from pyspark.sql import functions as F

from lakeshore.plans import applications as apps
from tests.oracle import assert_same

SUMMARY_COLS = ["product_id", "bank_name", "status", "total_applications", "total_amount"]


def test_summary_matches_sql(spark, tables, oracle):
    assert_same(apps.applications_summary(spark, tables), oracle, apps.APPLICATIONS_SUMMARY_SQL, SUMMARY_COLS)


def test_summary_all_snapshots_matches_sql(spark, tables, oracle):
    df = apps.applications_summary_all_snapshots(spark, tables)
    assert_same(df, oracle, apps.APPLICATIONS_SUMMARY_ALL_SNAPSHOTS_SQL, SUMMARY_COLS)


def test_summary_by_product_matches_sql(spark, tables, oracle):
    df = apps.applications_summary_by_product(spark, tables)
    assert_same(df, oracle, apps.APPLICATIONS_SUMMARY_BY_PRODUCT_SQL, SUMMARY_COLS)


def test_latest_state_matches_sql(spark, tables, oracle):
    assert_same(apps.application_latest_state(spark, tables), oracle, apps.APPLICATION_LATEST_STATE_SQL)


def test_transitions_match_sql(spark, tables, oracle):
    assert_same(apps.application_status_transitions(spark, tables), oracle, apps.APPLICATION_STATUS_TRANSITIONS_SQL)


def test_products_bronze_matches_sql(spark, tables, oracle):
    assert_same(apps.products_bronze_snapshot(spark, tables), oracle, apps.PRODUCTS_BRONZE_SNAPSHOT_SQL)


def test_bank_dedup_and_null_sums(spark):
    products = spark.createDataFrame(
        [(1, "Bank A", "loan", None), (2, "Bank A", "card", None), (3, None, "loan", None), (4, "Bank A ", "x", None)],
        "product_id bigint, bank_name string, product_type string, interest_rate decimal(5,2)",
    )
    applications = spark.createDataFrame(
        [("a1", 1, "new", 10.5), ("a2", 2, "new", 20.0), ("a3", 3, "new", None), ("a4", None, "new", 1.0),
         ("a5", 99, "new", 1.0), ("a6", 4, "issued", 3.0)],
        "app_id string, product_id bigint, status string, requested_amount double",
    ).withColumn("requested_amount", F.col("requested_amount").cast("decimal(15,2)"))
    rows = {(r.product_id, r.status): (r.total_applications, r.total_amount) for r in
            apps.summarize(applications, products).collect()}
    # product 2 shares its bank with product 1, so only product 1 survives
    assert rows[(1, "new")][0] == 1
    assert (2, "new") not in rows
    # the NULL bank is one bank, and an all-NULL sum stays NULL
    assert rows[(3, "new")] == (1, None)
    # a trailing blank makes a different bank
    assert rows[(4, "issued")][0] == 1
    by_product = {(r.product_id, r.status) for r in apps.summarize(applications, products, one_per_bank=False).collect()}
    assert (2, "new") in by_product


def test_salted_equals_plain(spark, tables):
    from lakeshore.operators.aggregates import salted_aggregate
    snaps = spark.read.parquet(f"{tables}/application_snapshots.parquet")
    salted = salted_aggregate(snaps, ["status"], "app_id", "requested_amount", ["app_id"], 7, "n", "s")
    plain = snaps.groupBy("status").agg(F.count("app_id").alias("n"), F.sum("requested_amount").alias("s"))
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))


def test_metadata_formats(spark):
    # made-up metadata texts covering each format
    rows = [
        ("d", "a1", '{"k": 1, "note": "привет"}'),
        ("d", "a2", "{'k': True, 'v': None, 'l': [1, 2.5, 'x']}"),
        ("d", "a3", "None"),
        ("d", "a4", None),
        ("d", "a5", "{'k': "),
        ("d", "a6", "null"),
    ]
    df = spark.createDataFrame(rows, "dt string, app_id string, metadata string")
    out = {r.app_id: (r.format, r.metadata_json) for r in apps.normalized_metadata(df).collect()}
    assert out["a1"] == ("json", '{"k": 1, "note": "привет"}')
    assert out["a2"] == ("python", '{"k": true, "v": null, "l": [1, 2.5, "x"]}')
    assert out["a3"][0] == "null" and out["a4"][0] == "null"
    assert out["a5"] == ("invalid", None)
    assert out["a6"] == ("json", "null")


def test_bronze_snapshot_replaces_its_day(spark, scratch):
    df = spark.createDataFrame([("a1", "{'x': None}"), ("a2", None), ("a3", '{"y": 2}'), ("a4", "None")],
                               "app_id string, metadata string")
    path = f"{scratch}/bronze"
    apps.bronze_snapshot(df, path, dt.date(2026, 3, 29), json_columns=["metadata"])
    apps.bronze_snapshot(df, path, dt.date(2026, 3, 30), json_columns=["metadata"])
    again = apps.bronze_snapshot(df, path, dt.date(2026, 3, 30), json_columns=["metadata"])
    stored = {r.app_id: r.metadata for r in again.collect()}
    assert stored == {"a1": '{"x": null}', "a2": None, "a3": '{"y": 2}', "a4": None}
    assert spark.read.parquet(path).count() == 8


def test_transitions_null_status_and_copies(spark):
    rows = [("a", "2026-01-04", "new"), ("a", "2026-01-04", "new"), ("a", "2026-01-11", None),
            ("a", "2026-01-18", None), ("a", "2026-01-25", "issued"), ("b", "2026-01-04", "new")]
    df = spark.createDataFrame(rows, "app_id string, dt string, status string").withColumn("dt", F.to_date("dt"))
    got = sorted((str(r.changed_on), r.from_status, r.to_status) for r in apps.status_transitions(df).collect())
    assert got == [("2026-01-11", "new", None), ("2026-01-25", None, "issued")]


def test_salted_summary_equals_plain(spark, tables):
    snaps = apps.snapshot_rows(spark.read.parquet(f"{tables}/application_snapshots.parquet"))
    products = spark.read.parquet(f"{tables}/loan_products.parquet")
    plain = sorted(map(tuple, apps.summarize(snaps, products).collect()), key=str)
    salted = sorted(map(tuple, apps.summarize(snaps, products, salt_buckets=10).collect()), key=str)
    assert plain == salted
