import datetime as dt

from pyspark.sql import functions as F

from lakeshore.functions.time import hour_bucket_shift, month_key
from lakeshore.operators.aggregates import dedup_by_key, latest_per_key
from lakeshore.operators.incremental import (
    apply_assignments,
    backfill_days,
    earliest_named_date,
    hashed_lookup,
    partition_profile,
    row_count_audit,
)


def test_time_helpers(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 5, 42, 7),), (None,)], "t timestamp_ntz")
    rows = df.select(hour_bucket_shift("t", 3).alias("h"), month_key("t").alias("m")).collect()
    assert rows[0].h == dt.datetime(2026, 3, 1, 2, 0) and rows[0].m == 202603
    assert rows[1].h is None and rows[1].m is None


def test_latest_and_dedup_are_deterministic(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (1, 3, "c"), (2, None, "d"), (2, 1, "e")], "k int, o int, v string")
    latest = {r.k: r.v for r in latest_per_key(df, ["k"], [F.col("o"), F.col("v")]).collect()}
    assert latest == {1: "b", 2: "e"}
    first = {r.k: r.v for r in dedup_by_key(df, ["k"], [F.col("o"), F.col("v")]).collect()}
    assert first == {1: "c", 2: "d"}


def test_assignments_read_old_row(spark):
    df = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "id int, s string, n int")
    out = apply_assignments(df, F.col("s") == "a", {"s": F.lit("b"), "n": F.when(F.col("s") == "a", 99)})
    assert sorted(map(tuple, out.collect())) == [(1, "b", 99), (2, "b", 20)]


def test_backfill_never_reverses(spark):
    cur = spark.createDataFrame([("a", dt.date(2026, 4, 3))], "table_name string, max_date date")
    assert backfill_days(cur, dt.date(2026, 4, 3)).count() == 0


def test_earliest_named_date(spark):
    files = spark.createDataFrame([("cards_2026-01-02.csv",), ("cards_status_2025-01-01.csv",), ("cards_2026-13-45.csv",),
                                   ("xcards_2020-01-01.csv",)], "name string")
    assert earliest_named_date(files, r"^cards_(\d{4}-\d{2}-\d{2})\.csv$", dt.date(2026, 1, 1)).first()[0] == dt.date(2026, 1, 2)
    none = spark.createDataFrame([("other.csv",)], "name string")
    assert earliest_named_date(none, r"^cards_(\d{4}-\d{2}-\d{2})\.csv$", dt.date(2026, 1, 1)).first()[0] == dt.date(2026, 1, 1)


def test_hashed_lookup_null_pattern(spark):
    df = spark.createDataFrame([(None, "r"), ("A", "s")], "place_pattern string, region string")
    rows = {r.region: r.place_hash for r in hashed_lookup(df, "place_pattern").collect()}
    assert rows["r"] is None and len(rows["s"]) == 32


def test_profile_and_audit(spark):
    df = spark.range(100).repartition(4)
    assert sum(r.rows for r in partition_profile(df).collect()) == 100
    days = spark.createDataFrame([("2026-01-01",), ("2026-01-01",), ("2026-01-02",)], "d string")
    rows = {r.load_date: r.total_rows for r in row_count_audit(days, "d", "m", dt.datetime(2026, 1, 3)).collect()}
    assert rows == {"2026-01-01": 2, "2026-01-02": 1}


def test_new_keys_only_rejects_null_source_keys(spark):
    import pytest
    from lakeshore.operators.incremental import new_keys_only
    src = spark.createDataFrame([("2026-01-01", 1), (None, 2)], "load_date string, v int")
    with pytest.raises(Exception, match="NULL key"):
        new_keys_only(src, None, ["load_date"]).collect()
    tgt = spark.createDataFrame([(None,), ("2026-01-01",)], "load_date string")
    ok = spark.createDataFrame([("2026-01-01", 1), ("2026-01-02", 2)], "load_date string, v int")
    assert [r.v for r in new_keys_only(ok, tgt, ["load_date"]).collect()] == [2]


def test_decode_object_keeps_objects_with_mistyped_fields(spark):
    from lakeshore.functions.json import decode_object
    rows = [('{"after": {"id": 1}, "source": {"lsn": "abc"}, "op": "c"}',), ('{"after": {"id": 1}, "op": "c", "x": {"y"',),
            ('[1]',), ('"s"',), (None,), ('{"after": {"id": "x"}, "op": "c"}',)]
    df = spark.createDataFrame(rows, "v string")
    out = [r.d for r in df.select(decode_object("v", "after struct<id bigint>, source struct<lsn bigint>, op string").alias("d")).collect()]
    assert out[0].after.id == 1 and out[0].source.lsn is None and out[0].op == "c"
    assert out[1] is None and out[2] is None and out[3] is None and out[4] is None
    assert out[5].after.id is None and out[5].op == "c"


def test_indented_json_array_reads_one_row_per_element(spark, scratch):
    import json
    import os
    from lakeshore.sources.files import json_scan
    os.makedirs(f"{scratch}/drop")
    # a made-up landed feed page, written indented
    with open(f"{scratch}/drop/day.json", "w") as fh:
        json.dump([{"id": 1, "name": "a"}, {"id": 2, "name": "b"}, {"id": 3}], fh, indent=2)
    rows = json_scan(spark, f"{scratch}/drop", "id bigint, name string", multiline=True).collect()
    assert sorted((r.id, r.name) for r in rows) == [(1, "a"), (2, "b"), (3, None)]


def test_days_after_watermarks(spark):
    from lakeshore.operators.incremental import days_after
    days = spark.createDataFrame([(dt.date(2026, 1, d),) for d in (1, 2, 3)], "load_date date")
    assert days_after(days, "load_date", None).count() == 3
    assert days_after(days, "load_date", dt.date(1970, 1, 1)).count() == 3
    assert [r.load_date for r in days_after(days, "load_date", dt.date(2026, 1, 2)).collect()] == [dt.date(2026, 1, 3)]
