import datetime as dt

from lakeshore.plans import cards
from tests.oracle import assert_same


def test_mart_matches_sql(spark, tables, oracle, scratch):
    df = cards.debit_card_mart(spark, tables, root=scratch)
    assert_same(df, oracle, cards.DEBIT_CARD_MART_SQL, cards.MART_COLUMNS)


def test_daily_run_matches_sql_and_rerun_is_stable(spark, tables, oracle, scratch):
    first = cards.debit_card_mart_daily_run(spark, tables, root=scratch)
    assert_same(first, oracle, cards.DEBIT_CARD_MART_DAILY_RUN_SQL, cards.MART_COLUMNS)
    cards.debit_card_mart_daily_run(spark, tables, root=scratch)
    assert_same(cards.read_mart(spark, f"{scratch}/mart"), oracle, cards.DEBIT_CARD_MART_DAILY_RUN_SQL)
    assert cards.read_audit(spark, f"{scratch}/audit").count() == 2


def test_audit_matches_sql(spark, tables, oracle, scratch):
    assert_same(cards.debit_card_mart_audit(spark, tables, root=scratch), oracle, cards.DEBIT_CARD_MART_AUDIT_SQL)


def test_outer_matches_sql(spark, tables, oracle):
    assert_same(cards.card_orders_status_outer(spark, tables), oracle, cards.CARD_ORDERS_STATUS_OUTER_SQL)


def test_hashing_matches_sql(spark, tables, oracle):
    df = cards.card_number_hashing(spark, tables)
    assert_same(df, oracle, cards.CARD_NUMBER_HASHING_SQL)
    assert "card_num" not in df.columns


def _frames(spark, orders, statuses, transactions):
    return (
        spark.createDataFrame(orders, "card_num_md5 string, card_order_dt string, url string, cookie string, load_date string"),
        spark.createDataFrame(statuses, "status string, datetime string, card_num string, card_num_md5 string, load_date string"),
        spark.createDataFrame(transactions, "card_num string, amount string, transaction_datetime string, load_date string"),
    )


def test_mart_edge_cases(spark, scratch):
    day = "2026-01-05"
    # made-up card numbers and hashes
    orders = [("h1", "2025-12-01 10:00:00", "u", "c", day), ("h2", "2025-12-01 11:00:00", None, None, day),
              ("h3", "2025-12-01 12:00:00", "u", "c", day), ("h0", "2025-12-02 09:00:00", "u", "c", day),
              ("h0", "2025-12-02 09:00:00", "u", "c", day)]
    statuses = [("выдана", "x", "0000000000000001", "h1", day), ("выдана", "x", "0000000000000002", "h2", day),
                ("выдана", "x", "0000000000000003", "h3", day), ("не выдана", "x", "0000000000000003", "h3", day),
                ("выдана", "x", "0000000000000009", "h9", day), ("выдана", "x", "0000000000000000", "h0", day)]
    transactions = [
        ("0000000000000001", "99.5", "2025-12-03 10:00:00", day),   # tied first transactions: the larger wins
        ("0000000000000001", "450.0", "2025-12-03 10:00:00", day),
        ("0000000000000001", "900.0", "2025-12-03 11:00:00", day),  # later, ignored
        ("0000000000000002", "300.00", "2025-12-03 10:00:00", day),
        ("0000000000000003", "300.75", "2025-12-03 10:00:00", day),
        ("0000000000000000", "abc", "2025-12-03 10:00:00", day),
        ("0000000000000000", "abc", "2025-12-03 10:00:00", day),
    ]
    mart = cards.card_mart(*_frames(spark, orders, statuses, transactions))
    got = sorted((r.card_num, r.transaction_level, r.status_flag) for r in mart.collect())
    assert got == [
        ("0000000000000000", False, True),
        ("0000000000000001", True, True),
        ("0000000000000002", False, True),
        ("0000000000000003", True, False),
        ("0000000000000003", True, True),
    ]
    path = f"{scratch}/mart"
    cards.write_mart(mart, path)
    cards.write_mart(mart, path)
    back = cards.read_mart(spark, path)
    assert back.count() == 5
    assert {r.card_num for r in back.collect()} >= {"0000000000000000"}


def test_warehouse_load_skips_partly_loaded_dates(spark, scratch):
    day1, day2 = "2026-01-05", "2026-01-06"
    orders = [("h1", "2025-12-01 10:00:00", "u", "c", day1), ("h1", "2025-12-01 10:00:00", "u", "c", day2)]
    statuses = [("выдана", "x", "1", "h1", day1), ("выдана", "x", "1", "h1", day2)]
    transactions = [("1", "5", "2025-12-03 10:00:00", day1), ("1", "5", "2025-12-03 10:00:00", day2)]
    mart_path, wh = f"{scratch}/mart", f"{scratch}/wh"
    cards.write_mart(cards.card_mart(*_frames(spark, orders, statuses, transactions)), mart_path)
    assert cards.load_new_dates(spark, mart_path, wh).count() == 2   # missing warehouse: everything
    assert cards.load_new_dates(spark, mart_path, wh).count() == 0   # rerun adds nothing
    assert spark.read.parquet(wh).count() == 2


def test_outer_keeps_unmatched_orders(spark):
    orders, statuses, _ = _frames(spark, [("h1", "t", None, None, "d"), ("h2", "t", "u", "c", "d")],
                                  [("выдана", "x", "1", "h1", "d"), ("не выдана", "y", "1", "h1", "d"),
                                   ("выдана", "x", "3", "h3", "d")], [])
    got = sorted((r.card_num_md5, r.status) for r in cards.orders_with_statuses(orders, statuses).collect())
    assert got == [("h1", "выдана"), ("h1", "не выдана"), ("h2", None)]


def test_audit_counts_zero_for_empty_dates(spark):
    run_dates = spark.createDataFrame([("2026-01-01",), ("2026-01-02",)], "load_date string")
    stored = spark.createDataFrame([("2026-01-01",), ("2026-01-01",)], "load_date string")
    rows = {r.load_date: (r.total_rows, r.created_at) for r in
            cards.audit_rows(run_dates, stored, dt.datetime(2026, 1, 3, 4, 5, 6, 7)).collect()}
    assert rows == {"2026-01-01": (2, "2026-01-03 04:05:06.000007"), "2026-01-02": (0, "2026-01-03 04:05:06.000007")}


def test_reported_rows_survive_a_refresh(spark, scratch):
    orders = [("h1", "2025-12-01 10:00:00", "u", "c", "2026-01-05")]
    statuses = [("выдана", "x", "1", "h1", "2026-01-05")]
    transactions = [("1", "5", "2025-12-03 10:00:00", "2026-01-05")]
    mart_path, wh = f"{scratch}/mart", f"{scratch}/wh"
    cards.write_mart(cards.card_mart(*_frames(spark, orders, statuses, transactions)), mart_path)
    appended = cards.load_new_dates(spark, mart_path, wh)
    spark.catalog.refreshByPath(wh)
    assert appended.count() == 1


def test_mart_from_semicolon_files_equals_tables(spark, tables, scratch):
    from lakeshore.sinks.files import csv_write
    paths = {}
    for name in ("card_orders", "card_statuses", "card_transactions"):
        paths[name] = f"{scratch}/drop/{name}"
        csv_write(spark.read.parquet(f"{tables}/{name}.parquet"), paths[name], mode="overwrite", sep=";")
    got = cards.debit_card_mart_from_files(spark, paths["card_orders"], paths["card_statuses"], paths["card_transactions"],
                                           f"{scratch}/files_run", cards.DEFAULT_RUN_TIME, dt.date(2026, 2, 14))
    want = cards.debit_card_mart_daily_run(spark, tables, root=f"{scratch}/table_run")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
