"""Reruns, crashes and text that files have to keep. All rows are made up here."""

import datetime as dt

from lakeshore.functions.json import decode_object, is_json, python_literal_to_json
from lakeshore.plans import cards, installs
from lakeshore.plans.monitoring import load_monitoring_mart
from lakeshore.sinks.files import csv_write, sorted_partitioned_table
from lakeshore.sources.files import csv_scan
from lakeshore.tables import AUDIT_LOG_SCHEMA

RUN = dt.datetime(2026, 1, 3)
TEXTS = [" a ", 'q"q', "b\\", "l\nm", "l\r\nm", "l\rm", None, "a,b;c", '"']


def test_full_rebuild_drops_old_partitions(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "p string, n int")
    sorted_partitioned_table(df, scratch + "/t", ["p"], ["n"])
    sorted_partitioned_table(df.where("p = 'a'"), scratch + "/t", ["p"], ["n"])
    assert [r["p"] for r in spark.read.parquet(scratch + "/t").collect()] == ["a"]


def test_delimited_files_keep_text(spark, scratch):
    rows = list(enumerate(TEXTS))
    csv_write(spark.createDataFrame(rows, "i int, t string"), scratch + "/t", sep=";")
    assert sorted(map(tuple, csv_scan(spark, scratch + "/t", schema="i int, t string").collect())) == rows


def card_rows(spark, status_card):
    orders = [(f"h{k}", "2026-01-02 00:00:00", t, "c", "2026-01-02") for k, t in enumerate(TEXTS)]
    return (
        spark.createDataFrame(orders, "card_num_md5 string, card_order_dt string, url string, cookie string, load_date string"),
        spark.createDataFrame([("выдана", "x", status_card + str(k), f"h{k}", "2026-01-02") for k in range(len(TEXTS))],
                              "status string, datetime string, card_num string, card_num_md5 string, load_date string"),
        spark.createDataFrame([(f"1{k}", "5.0", "2026-01-02 10:00:00", "2026-01-02") for k in range(len(TEXTS))],
                              "card_num string, amount string, transaction_datetime string, load_date string"),
    )


def test_mart_rerun_without_rows_empties_the_date(spark, scratch):
    mart, audit = scratch + "/mart", scratch + "/audit"
    first = cards.run_mart(spark, *card_rows(spark, "1"), mart, audit, RUN).collect()
    assert sorted(map(str, (r["url"] for r in first))) == sorted(map(str, TEXTS))
    assert "partition_date" in cards.read_mart(spark, mart).where("partition_date = '2026-01-02'")._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1]
    assert cards.run_mart(spark, *card_rows(spark, "2"), mart, audit, RUN).collect() == []
    assert sorted(r["total_rows"] for r in cards.read_audit(spark, audit).collect()) == [0, len(TEXTS)]


def test_target_with_only_null_times_is_not_loaded_again(spark, scratch):
    source = spark.createDataFrame([(1, "a", None)], "user_id int, os string, ts timestamp_ntz")
    assert installs.load_increment(spark, source, scratch + "/t").count() == 1
    assert installs.load_increment(spark, source, scratch + "/t").count() == 0
    assert spark.read.parquet(scratch + "/t").count() == 1


def test_json_is_one_whole_value(spark):
    texts = {'{"a":1}': True, '{"a":1} x': False, '{"a":1,"a":2}': True, "1],[2": False, '1}],[{"v":2': False, '{"a":1}}': False, "": False, " [1] ": True, None: None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", is_json("t").alias("ok"), decode_object("t", "a int").alias("o")).collect()
    assert {r["t"]: r["ok"] for r in rows} == texts
    assert {r["t"] for r in rows if r["o"] is not None} == {'{"a":1}', '{"a":1,"a":2}'}
    half = spark.createDataFrame([(r"{'a': '\ud800'}",)], "t string").select(python_literal_to_json("t")).first()[0]
    assert half == r'{"a": "\ud800"}'


def test_empty_text_stays_apart_from_null(spark, scratch):
    rows = [(1, "", None), (2, None, 5), (3, " ", 6), (None, '""', 7), (4, "a,\nb", None)]
    csv_write(spark.createDataFrame(rows, "i int, t string, n int"), scratch + "/e", mode="overwrite")
    assert sorted(map(tuple, csv_scan(spark, scratch + "/e", sep=",", schema="i int, t string, n int").collect()), key=str) == sorted(rows, key=str)
    untyped = csv_scan(spark, scratch + "/e", sep=",").where("i = 1").first()
    assert untyped["t"] == "" and untyped["n"] is None


def test_monitoring_mart_keeps_empty_names(spark, scratch):
    rows = [("", "2026-01-01", 1, "2026-01-01 00:00:00"), (None, "2026-01-01", 2, "2026-01-01 00:00:00"), ("a", "", 3, "x")]
    spark.createDataFrame(rows, AUDIT_LOG_SCHEMA).write.parquet(f"{scratch}/mart_audit_log.parquet")
    assert sorted(map(tuple, load_monitoring_mart(spark, scratch).collect()), key=str) == sorted(rows, key=str)
