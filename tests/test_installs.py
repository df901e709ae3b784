import datetime as dt

from pyspark.sql import functions as F

from lakeshore.plans import installs
from tests.oracle import assert_same

LAKE_COLS = ["user_id", "os", "ts", "event_date"]


def test_initial_load_matches_sql(spark, tables, oracle):
    assert_same(installs.installs_initial_load(spark, tables), oracle, installs.INSTALLS_INITIAL_LOAD_SQL, LAKE_COLS)


def test_first_install_matches_sql(spark, tables, oracle):
    assert_same(installs.first_install_per_user(spark, tables), oracle, installs.FIRST_INSTALL_PER_USER_SQL)


def test_per_os_matches_sql_and_order(spark, tables, oracle):
    df = installs.installs_per_os(spark, tables)
    assert_same(df, oracle, installs.INSTALLS_PER_OS_SQL, ["os", "installs"])
    rows = [tuple(r) for r in df.collect()]
    assert rows == sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or ""))


def test_daily_counts_match_sql(spark, tables, oracle):
    assert_same(installs.installs_daily_counts(spark, tables), oracle, installs.INSTALLS_DAILY_COUNTS_SQL)


def test_layout_export_matches_sql(spark, tables, oracle, scratch):
    df = installs.installs_csv_layout_export(spark, tables, export_root=f"{scratch}/export")
    assert_same(df, oracle, installs.INSTALLS_CSV_LAYOUT_EXPORT_SQL, ["layout"] + LAKE_COLS)


def _installs(spark, rows):
    return spark.createDataFrame(rows, "user_id int, os string, ts timestamp_ntz")


def test_incremental_boundaries(spark, scratch):
    t = dt.datetime
    target = f"{scratch}/lake"
    first = _installs(spark, [(1, "iOS", t(2026, 1, 1, 10)), (2, " iOS", None), (3, "Android", t(2026, 1, 2, 9))])
    loaded = installs.load_increment(spark, first, target)
    assert loaded.count() == 3  # a missing target loads everything, NULL time included
    source = _installs(spark, [
        (1, "iOS", t(2026, 1, 1, 10)),          # before the latest
        (3, "Android", t(2026, 1, 2, 9)),       # equal to the latest
        (4, "iOS", t(2026, 1, 2, 9, 0, 0, 1)),  # one microsecond later
        (4, "iOS", t(2026, 1, 2, 9, 0, 0, 1)),  # exact repeat stays
        (5, None, None),                        # NULL time
    ])
    appended = installs.load_increment(spark, source, target)
    assert sorted((r.user_id, str(r.event_date)) for r in appended.collect()) == [(4, "2026-01-02"), (4, "2026-01-02")]
    again = installs.load_increment(spark, source, target)
    assert again.count() == 0
    assert spark.read.parquet(target).count() == 5


def test_first_install_keeps_ties_and_ignores_nulls(spark):
    t = dt.datetime
    rows = [(1, "a", t(2026, 1, 1)), (1, "b", t(2026, 1, 1)), (1, "a", t(2026, 1, 1)), (1, "c", t(2026, 1, 2)),
            (None, "x", t(2025, 1, 1)), (2, "y", None), (2, "z", t(2026, 2, 1))]
    got = sorted((r.user_id, r.os) for r in installs.first_installs(_installs(spark, rows)).collect())
    assert got == [(1, "a"), (1, "a"), (1, "b"), (2, "z")]


def test_layouts_keep_blanks_nulls_and_micros(spark, scratch):
    t = dt.datetime
    rows = [(1, " iOS ", t(2026, 2, 14, 1, 2, 3, 456789)), (None, None, t(2026, 2, 14, 5)), (2, "IOS", t(2026, 2, 14, 6))]
    df = installs.with_event_date(_installs(spark, rows))
    for layout in installs.LAYOUTS:
        path = f"{scratch}/{layout}"
        installs.export_layout(df, path, layout)
        back = installs.read_layout(spark, path, dt.date(2026, 2, 14))
        assert sorted(map(str, back.collect())) == sorted(map(str, df.collect())), layout
    single = spark.read.text(f"{scratch}/single").where(F.col("value").contains("456789"))
    assert single.count() == 1


def test_incremental_loads_equal_one_full_load(spark, tables, scratch):
    source = spark.read.parquet(f"{tables}/app_installs.parquet").where(F.col("ts").isNotNull())
    cuts = [dt.datetime(2026, 1, 20), dt.datetime(2026, 2, 20), None]
    target = f"{scratch}/stepwise"
    for cut in cuts:
        part = source if cut is None else source.where(F.col("ts") < F.lit(cut))
        installs.load_increment(spark, part, target)
    full = f"{scratch}/full"
    installs.load_increment(spark, source, full)
    stepwise = sorted(map(tuple, spark.read.parquet(target).select(*LAKE_COLS).collect()), key=str)
    once = sorted(map(tuple, spark.read.parquet(full).select(*LAKE_COLS).collect()), key=str)
    assert stepwise == once


def test_os_normalized_matches_sql(spark, tables, oracle):
    assert_same(installs.installs_os_normalized(spark, tables), oracle, installs.INSTALLS_OS_NORMALIZED_SQL,
                ["os_key", "installs", "variants"])


def test_large_single_file_is_read_by_many_tasks_unless_text_has_line_breaks(spark, scratch):
    day = dt.date(2026, 2, 14)
    plain = installs.with_event_date(spark.range(20_000).selectExpr(
        "cast(id as int) user_id", "' \"iOS\", ' os", "timestamp_ntz'2026-02-14 01:02:03.000004' ts"))
    broken = installs.with_event_date(_installs(spark, [(1, "a\n2,b", dt.datetime(2026, 2, 14)), (3, None, dt.datetime(2026, 2, 14))]))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        for name, df, shared in (("plain", plain, True), ("broken", broken, False), ("empty", plain.where("user_id < 0"), True)):
            for layout in installs.LAYOUTS:
                path = f"{scratch}/{name}/{layout}"
                installs.export_layout(df, path, layout)
                line_breaks = installs.has_line_breaks(df)
                assert line_breaks is not shared
                if name == "empty" and layout != "single":
                    continue  # no folder of a day was written
                back = installs.read_layout(spark, path, day, line_breaks)
                assert sorted(map(str, back.collect())) == sorted(map(str, df.collect())), (name, layout)
                if (name, layout) == ("plain", "single"):
                    assert back.rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
