import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import earthquakes as eq
from tests.oracle import assert_same


def test_features_flat_matches_sql(spark, tables, oracle):
    assert_same(eq.earthquake_features_flat(spark, tables), oracle, eq.EARTHQUAKE_FEATURES_FLAT_SQL)


def test_daily_flatten_matches_sql(spark, tables, oracle):
    assert_same(eq.earthquakes_daily_flatten(spark, tables), oracle, eq.EARTHQUAKES_DAILY_FLATTEN_SQL)


def test_unparsed_audit_matches_sql(spark, tables, oracle):
    assert_same(eq.unparsed_place_audit(spark, tables), oracle, eq.UNPARSED_PLACE_AUDIT_SQL)


def test_latest_version_matches_sql(spark, tables, oracle):
    assert_same(eq.earthquakes_latest_version(spark, tables), oracle, eq.EARTHQUAKES_LATEST_VERSION_SQL)


def test_region_summary_matches_sql(spark, tables, oracle):
    assert_same(eq.earthquakes_daily_region_summary(spark, tables), oracle, eq.EARTHQUAKES_DAILY_REGION_SUMMARY_SQL)


def test_inventory_matches_sql(spark, tables, oracle):
    assert_same(eq.quake_landing_inventory(spark, tables), oracle, eq.QUAKE_LANDING_INVENTORY_SQL)


def test_hashed_lookup_matches_sql(spark, tables, oracle):
    assert_same(eq.place_regions_hashed(spark, tables), oracle, eq.PLACE_REGIONS_HASHED_SQL)


def test_full_refresh_is_idempotent(spark, tables, oracle, scratch):
    path = f"{scratch}/regions"
    eq.regions_full_refresh(spark, tables, path)
    again = eq.regions_full_refresh(spark, tables, path)
    assert_same(again, oracle, eq.REGIONS_FULL_REFRESH_SQL, ["place_pattern", "region"])


def _pages(spark, places, coords=(10.0, 20.0, 5.0)):
    feats = [{"type": "Feature", "id": f"e{i}",
              "properties": {"mag": 1.0, "place": p, "time": 1700000000999, "updated": 1, "felt": None,
                             "tsunami": 0, "url": "u", "type": "earthquake", "status": "x"},
              "geometry": {"type": "Point", "coordinates": list(coords)}} for i, p in enumerate(places)]
    schema = ("dt date, fetched_at timestamp, page int, features array<struct<type:string, id:string, "
              "properties:struct<mag:double, place:string, time:bigint, updated:bigint, felt:bigint, tsunami:bigint, "
              "url:string, type:string, status:string>, geometry:struct<type:string, coordinates:array<double>>>>")
    return spark.createDataFrame([(dt.date(2023, 11, 14), dt.datetime(2023, 11, 15), 1, feats)], schema)


def test_place_parsing_and_region_resolution(spark):
    # made-up place texts for the parsing rules
    places = ["5 km N of Alder, West", "Open Ridge", "A, B, C", None, " OPEN ridge ", "X, "]
    regions = spark.createDataFrame([("Open Ridge", "Ridge Region")], "place_pattern string, region string")
    rows = {r.id: r for r in eq.enriched_events(_pages(spark, places, coords=(1.0, 2.0)), regions).collect()}
    assert (rows["e0"].place, rows["e0"].region) == ("5 km N of Alder", "West")
    assert rows["e1"].region == "Ridge Region"
    assert (rows["e2"].place, rows["e2"].region) == ("A", "B")
    assert rows["e3"].place is None and rows["e3"].region is None
    assert rows["e4"].region == "Ridge Region"
    assert rows["e5"].region == ""
    assert rows["e0"].depth is None and rows["e0"].latitude == 2.0
    assert rows["e0"].ts == dt.datetime(2023, 11, 14, 22, 13, 20)


def test_duplicate_normalised_patterns_fail(spark):
    regions = spark.createDataFrame([("Open Ridge", "a"), ("open ridge ", "b")], "place_pattern string, region string")
    with pytest.raises(ValueError):
        eq.enriched_events(_pages(spark, ["x"]), regions).collect()


def test_tabs_are_not_trimmed(spark):
    regions = spark.createDataFrame([("Open Ridge", "a"), ("\tOpen Ridge", "b")], "place_pattern string, region string")
    assert eq.region_lookup(regions).count() == 2


def test_load_new_days(spark, scratch):
    regions = spark.createDataFrame([("Open Ridge", "a")], "place_pattern string, region string")
    pages = _pages(spark, ["Open Ridge"])
    wh = f"{scratch}/wh"
    assert eq.load_new_days(spark, pages, regions, wh).count() == 1   # missing warehouse: everything
    assert eq.load_new_days(spark, pages, regions, wh).count() == 0   # that day is loaded now
    empty_marker = spark.createDataFrame([(dt.date(1970, 1, 1),)], "load_date date")
    wh2 = f"{scratch}/wh2"
    empty_marker.write.parquet(wh2)
    assert eq.load_new_days(spark, pages, regions, wh2).where(F.col("id") == "e0").count() == 1


def test_loaded_days_are_not_opened_again(spark, tables, scratch):
    pages = spark.read.parquet(f"{tables}/quake_pages.parquet")
    last, index = dt.date(2026, 2, 15), f"{scratch}/index"
    flat = eq.staged_features(pages).where(F.col("load_date") > F.lit(last))
    expected = sorted(r[0] for r in eq.features(eq.latest_fetch_pages(pages)).select("dt", "f.id").join(flat, "id").select("dt").distinct().collect())
    found = eq.landed_days_after(spark, pages, index, last)
    assert set(expected) <= set(found) and min(found) >= last
    # With all features gone, the answer can come from the index alone.
    emptied = pages.withColumn("features", F.expr("filter(features, f -> false)"))
    assert eq.landed_days_after(spark, emptied, index, last) == found
    refetched = emptied.withColumn("fetched_at", F.when(F.col("dt") == F.lit(found[-1]), F.col("fetched_at") + F.expr("interval 1 day")).otherwise(F.col("fetched_at")))
    assert eq.landed_days_after(spark, refetched, index, last) == found[:-1]
