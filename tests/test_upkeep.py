import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import earthquakes, installs, upkeep
from lakeshore.sinks.days import DayTable

T = dt.datetime
DAYS = [dt.date(2026, 1, 1), dt.date(2026, 1, 2), None]


def rows_of(spark, rows):
    return installs.with_event_date(spark.createDataFrame(rows, "user_id int, os string, ts timestamp_ntz"))


def small_loads(spark, table, loads=3):
    """Each load adds a row to two days and to the rows without a time; all loads are alike."""
    for _ in range(loads):
        table.append(rows_of(spark, [(1, "iOS", T(2026, 1, 1, 9)), (2, None, T(2026, 1, 2, 9)), (None, " x", None)]))


def held(df):
    return Counter(map(tuple, df.select("user_id", "os", "ts", "event_date").collect()))


def files_by_day(table):
    return {day: sorted(f for f in table.read([day]).inputFiles()) for day in table.days()}


def test_compaction_keeps_rows_and_a_second_run_writes_nothing(spark, scratch):
    table = installs.install_lake(spark, f"{scratch}/lake")
    small_loads(spark, table)
    table.replace(rows_of(spark, [(5, "iOS", T(2026, 1, 3))] * 2), [dt.date(2026, 1, 3)])  # one file already
    reader, before, files = table.read(), held(table.read()), files_by_day(table)
    report = {r["event_date"]: tuple(r)[1:] for r in upkeep.compact(table).collect()}
    assert report == {day: (3, 3, 1) for day in DAYS} | {dt.date(2026, 1, 3): (2, 1, 1)}
    assert held(table.read()) == before
    assert held(reader) == before  # a reader that began before the swap still finds its files
    compacted = files_by_day(table)
    assert compacted[dt.date(2026, 1, 3)] == files[dt.date(2026, 1, 3)]
    assert all(r["files_before"] == r["files_after"] == 1 for r in upkeep.compact(table).collect())
    assert files_by_day(table) == compacted


def test_large_days_keep_several_files_but_no_more_than_before(spark, scratch):
    table = installs.install_lake(spark, f"{scratch}/lake")
    small_loads(spark, table, loads=5)
    before = held(table.read())
    for r in upkeep.compact(table, rows_per_file=2).collect():
        assert (r["row_count"], r["files_before"]) == (5, 5) and 1 <= r["files_after"] <= 3
    assert held(table.read()) == before


def test_loads_go_on_after_compaction(spark, scratch):
    path = f"{scratch}/lake"
    table = installs.install_lake(spark, path)
    small_loads(spark, table)
    upkeep.compact(table)
    source = rows_of(spark, [(7, "iOS", T(2026, 1, 2, 10)), (8, "iOS", T(2026, 1, 2, 8)), (9, "iOS", T(2026, 1, 5))]).drop("event_date")
    assert sorted(r["user_id"] for r in installs.load_increment(spark, source, path).collect()) == [7, 9]
    assert sum(held(table.read()).values()) == 11
    assert table.file_counts()[dt.date(2026, 1, 2)] == 2


def test_an_unfinished_replacement_changes_nothing(spark, scratch, monkeypatch):
    table = installs.install_lake(spark, f"{scratch}/lake")
    small_loads(spark, table)
    before = held(table.read())
    with monkeypatch.context() as broken:
        broken.setattr(DayTable, "log_path", property(lambda self: "unknown-scheme://nowhere"))
        with pytest.raises(Exception):
            table.replace(table.read([DAYS[0]]), [DAYS[0]])
    assert held(table.read()) == before
    with pytest.raises(ValueError, match="2026-01-02"):
        table.replace(table.read(), [DAYS[0]])
    assert held(table.read()) == before


def test_reconcile_repairs_only_days_that_differ(spark, scratch):
    table = installs.install_lake(spark, f"{scratch}/lake")
    small_loads(spark, table)
    files = files_by_day(table)
    source = rows_of(spark, [(1, "iOS", T(2026, 1, 1, 9))] * 3 + [(2, None, T(2026, 1, 2, 9))] * 2 + [(2, "", T(2026, 1, 2, 9))]
                     + [(None, " x", None)] * 4 + [(3, "iOS", T(2026, 1, 9))])
    report = sorted(map(tuple, upkeep.reconcile(table, source).collect()), key=str)
    assert report == sorted([(2, None, T(2026, 1, 2, 9), 2, 3), (2, "", T(2026, 1, 2, 9), 1, 0), (None, " x", None, 4, 3),
                             (3, "iOS", T(2026, 1, 9), 1, 0)], key=str)
    assert held(table.read()) == held(source)
    assert files_by_day(table)[DAYS[0]] == files[DAYS[0]]
    assert upkeep.reconcile(table, source).collect() == []
    assert upkeep.reconcile(table, source.limit(0)).count() == 5  # rows that left the source go
    assert table.days() == set()


def test_erasure_rewrites_only_days_that_lose_rows(spark, scratch):
    table = installs.install_lake(spark, f"{scratch}/lake")
    small_loads(spark, table)
    table.append(rows_of(spark, [(4, "iOS", T(2026, 1, 2, 1))]))
    files = files_by_day(table)
    requests = spark.createDataFrame([(1,), (2,), (2,), (None,), (99,)], "user_id int")
    report = upkeep.erase_everywhere({"installs": table}, requests)
    assert sorted(map(tuple, report.collect())) == [("installs", DAYS[0], 3, 0), ("installs", DAYS[1], 3, 1)]
    assert held(table.read()) == Counter({(None, " x", None, None): 3, (4, "iOS", T(2026, 1, 2, 1), DAYS[1]): 1})
    assert table.days() == {DAYS[1], None}
    assert files_by_day(table)[None] == files[None]
    assert upkeep.erase_everywhere({"installs": table}, requests).collect() == []


def page(fetched, number, *events):
    features = [(None, i, (mag, place, time, updated, None, 0, None, None, None), None) for i, mag, place, time, updated in events]
    return (f"{fetched}-{number}", dt.date(2026, 1, 1), number, T(2026, 1, fetched), features)


def test_revisions_move_events_between_days(spark, scratch, tables):
    feed = spark.read.parquet(f"{tables}/quake_pages.parquet").select("request_id", "dt", "page", "fetched_at", "features").schema
    day = 86_400_000
    first = [page(1, 1, ("a", 1.0, "x", 0, 5), ("b", 2.0, None, 1, None), ("c", None, "z", day, 1), ("d", 4.0, "w", 5 * day, 1))]
    later = [page(2, 1, ("a", 1.0, "x", 0, 9), ("b", 2.5, None, 1, 1)), page(2, 2, ("c", None, "z", 3 * day - 1, 1), ("e", 1.0, "new", 0, 1))]
    warehouse = earthquakes.event_warehouse(spark, f"{scratch}/events")
    warehouse.append(earthquakes.event_copies(spark.createDataFrame(first, feed)).drop("fetched_at", "page"))
    files = {d: warehouse.read([d]).inputFiles() for d in warehouse.days()}
    pages = spark.createDataFrame(first + later, feed)
    revised = earthquakes.merge_revisions(warehouse, pages)
    assert sorted((r["id"], r["old_magnitude"], r["magnitude"]) for r in revised.collect()) == [("b", 2.0, 2.5), ("c", None, None)]
    stored = {r["id"]: (r["magnitude"], str(r["load_date"])) for r in warehouse.read().collect()}
    assert stored == {"a": (1.0, "1970-01-01"), "b": (2.5, "1970-01-01"), "c": (None, "1970-01-03"), "d": (4.0, "1970-01-06")}
    assert warehouse.days() == {dt.date(1970, 1, 1), dt.date(1970, 1, 3), dt.date(1970, 1, 6)}
    assert warehouse.read([dt.date(1970, 1, 6)]).inputFiles() == files[dt.date(1970, 1, 6)]
    assert earthquakes.merge_revisions(warehouse, pages).collect() == []


def test_days_without_a_date_are_matched(spark):
    df = spark.createDataFrame([(DAYS[0],), (DAYS[1],), (None,)], "day date")
    picked = lambda days: {r[0] for r in df.where(upkeep.on_days("day", days)).collect()}
    assert picked([None]) == {None} and picked([]) == set() and picked([DAYS[0], None]) == {DAYS[0], None}
    assert {r[0] for r in df.where(~F.coalesce(upkeep.on_days("day", [DAYS[0]]), F.lit(False))).collect()} == {DAYS[1], None}


def test_large_comparisons_are_split_over_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(upkeep, "ROWS_PER_TASK", 2)
    table = installs.install_lake(spark, f"{scratch}/lake")
    source = rows_of(spark, [(user, "iOS", T(2026, 1, 1, 9)) for user in range(200)] + [(None, None, None)] * 3)
    table.append(source.where("user_id <> 7"))
    assert upkeep.differing_days(table, source) == {DAYS[0]: 399, None: 3}
    different = upkeep.reconcile(table, source)
    assert different.rdd.getNumPartitions() == 201
    assert sorted(map(tuple, different.collect()), key=str) == [(7, "iOS", T(2026, 1, 1, 9), 1, 0), (None, None, None, 3, 0)]
    assert held(table.read()) == held(source)
