from pyspark.sql import functions as F

from lakeshore.plans import customs, installs
from tests.oracle import assert_same


def test_export_matches_sql_and_reruns_replace_it(spark, tables, oracle, scratch):
    for _ in range(2):
        assert_same(customs.customs_typed_export(spark, tables, f"{scratch}/export"), oracle, customs.CUSTOMS_TYPED_EXPORT_SQL)


def test_region_trade_matches_sql(spark, tables, oracle):
    assert_same(customs.customs_region_trade(spark, tables), oracle, customs.CUSTOMS_REGION_TRADE_SQL)


def test_amounts(spark):
    texts = ["1.0005", "-2.0015", "-", "1e3", " 1", "1.", ".5", "1234567890123456", "999999999999999.9999", "007", None, "5\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(customs.amount("t").cast("string")).collect()
    assert [r[0] for r in rows] == ["1.001", "-2.002", None, None, None, None, None, None, None, "7.000", None, None]


def test_profile_adds_up(spark, tables, scratch):
    profile = installs.install_partition_profile(spark, tables, f"{scratch}/lake")
    total = profile.agg(F.sum("row_count")).first()[0]
    assert total == spark.read.parquet(f"{tables}/app_installs.parquet").count()
    assert profile.where("files < 1 or largest_file_rows > row_count or largest_file_rows * files < row_count").count() == 0
