from decimal import Decimal

from lakeshore.plans import bank_lending
from tests.oracle import assert_same


def test_matches_sql(spark, tables, oracle):
    assert_same(bank_lending.bank_lending_overview(spark, tables), oracle, bank_lending.BANK_LENDING_OVERVIEW_SQL)


def test_unnamed_banks_and_repeated_applications(spark):
    leads = spark.createDataFrame([(1, None, Decimal(5)), (1, "A", None), (None, "A", None), (2, "a", Decimal(1))], "user_id int, bank_name string, amount decimal(10,2)")
    apps = spark.createDataFrame([("x", 1, 1, "issued", Decimal(7)), ("x", 1, 1, "issued", Decimal(7)), ("y", 2, None, "new", None), ("z", 9, 1, "new", None)],
                                 "app_id string, product_id bigint, user_id int, status string, requested_amount decimal(15,2)")
    products = spark.createDataFrame([(1, None), (2, "A"), (3, "B")], "product_id bigint, bank_name string")
    got = {r[0]: tuple(r)[1:] for r in bank_lending.lending_by_bank(leads, apps, products).collect()}
    assert got == {None: (1, 1, 5, 1, 1, 7), "A": (2, 0, None, 1, 0, None), "a": (1, 0, 1, 0, 0, None), "B": (0, 0, None, 0, 0, None)}
