from lakeshore.plans import aftershocks as after
from tests.oracle import assert_same


def test_matches_a_comparison_of_all_pairs(spark, tables, oracle):
    assert_same(after.earthquake_aftershocks(spark, tables), oracle, after.EARTHQUAKE_AFTERSHOCKS_SQL)


def test_meridian_poles_and_limits(spark):
    day = 86_400_000
    quakes = [  # id, magnitude, time, longitude, latitude; made up for the test
        ("main", 6.0, 0, 179.9, 0.0), ("across", 3.0, day, -179.9, 0.0), ("far", 3.0, day, 177.0, 0.0), ("same time", 3.0, 0, 179.9, 0.0),
        ("last moment", 5.0, 30 * day, 179.9, 0.5), ("too late", 3.0, 30 * day + 1, 179.9, 0.0), ("as strong", 6.0, day, 179.9, 0.1),
        ("pole", 4.0, 5, 0.0, 89.5), ("behind the pole", 1.0, 6, 180.0, 89.5),
    ]
    feature = "struct<id:string,properties:struct<type:string,mag:double,time:bigint,updated:bigint>,geometry:struct<coordinates:array<double>>>"
    page = [(None, None, 1, [(i, ("earthquake", m, t, 0), ([x, y, 1.0],)) for i, m, t, x, y in quakes])]
    pages = spark.createDataFrame(page * 2, f"dt date, fetched_at timestamp, page int, features array<{feature}>")
    got = {r["id"]: (r["aftershocks"], r["largest_aftershock"]) for r in after.aftershocks(after.located_earthquakes(pages)).collect()}
    assert got == {"main": (2, 5.0), "as strong": (2, 5.0), "last moment": (1, 3.0), "pole": (1, 1.0)}
