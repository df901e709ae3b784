import datetime as dt

from lakeshore.plans import monitoring
from tests.oracle import assert_same


def test_monitoring_matches_sql(spark, tables, oracle, scratch):
    df = monitoring.load_monitoring_mart(spark, tables, f"{scratch}/mart")
    assert_same(df, oracle, monitoring.LOAD_MONITORING_MART_SQL, monitoring.MONITORING_COLUMNS)


def test_monitoring_keeps_reruns_with_other_counts(spark):
    audit = spark.createDataFrame(
        [("m", "2026-01-01", 5, "2026-01-02 10:00:00.000000"), ("m", "2026-01-01", 5, "2026-01-02 11:00:00.000000"),
         ("m", "2026-01-01", 6, "2026-01-02 09:00:00.000000")],
        "datamart_name string, load_date string, total_rows bigint, created_at string")
    got = sorted((r.total_rows, r.created_at) for r in monitoring.latest_log_rows(audit).collect())
    assert got == [(5, "2026-01-02 11:00:00.000000"), (6, "2026-01-02 09:00:00.000000")]


def test_reconciliation_matches_sql(spark, tables, oracle):
    df = monitoring.mart_audit_reconciliation(spark, tables)
    assert df.columns == ["load_date", "mart_rows", "logged_rows", "logged_at", "matches"]
    assert_same(df, oracle, monitoring.MART_AUDIT_RECONCILIATION_SQL)


def test_reconciliation_sides(spark):
    mart = spark.createDataFrame([("d1",), ("d1",), ("d2",)], "load_date string")
    audit = spark.createDataFrame(
        [("debit_cards", "d1", 2, "2026-01-01 00:00:00.000000"), ("debit_cards", "d1", 5, "2026-01-02 00:00:00.000000"),
         ("debit_cards", "d3", 0, "2026-01-01 00:00:00.000000"), ("other", "d2", 1, "2026-01-01 00:00:00.000000")],
        "datamart_name string, load_date string, total_rows bigint, created_at string")
    got = {r.load_date: (r.mart_rows, r.logged_rows, r.matches) for r in monitoring.reconcile_counts(mart, audit, "debit_cards").collect()}
    assert got == {"d1": (2, 5, False), "d2": (1, None, False), "d3": (0, 0, True)}
