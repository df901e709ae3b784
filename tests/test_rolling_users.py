import datetime as dt

from lakeshore.plans import active_users as users


def test_estimates_are_near_the_exact_numbers(spark, tables, oracle):
    exact = {r[0]: r[1:] for r in oracle.con.execute(users.EXACT_ROLLING_USERS_SQL).fetchall()}
    got = {r[0]: tuple(r)[1:] for r in users.installs_rolling_users(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(abs(g - e) <= 0.05 * e for day in exact for g, e in zip(got[day], exact[day]))


def test_days_added_one_by_one_in_any_order_give_the_same_rows(spark, scratch):
    first = dt.datetime(2026, 1, 1, 12)
    rows = [(k * 7919 % 9000, first + dt.timedelta(days=k % 3 * 5)) for k in range(60000)] + [(None, first), (1, None)]
    installs = spark.createDataFrame(rows, "user_id int, ts timestamp_ntz")
    users.add_installs(installs, f"{scratch}/once")
    for day in (10, 0, 5, 5):  # late, and one day repeated
        users.add_installs(installs.where(f"to_date(ts) = date_add(date'2026-01-01', {day})").orderBy("user_id"), f"{scratch}/daily")
    once, daily = (sorted(map(tuple, users.rolling_users(spark.read.parquet(f"{scratch}/{name}")).collect())) for name in ("once", "daily"))
    assert once == daily and [r[0].day for r in once] == [1, 6, 11]


def test_no_installs(spark, scratch):
    users.add_installs(spark.createDataFrame([], "user_id int, ts timestamp_ntz"), f"{scratch}/none")
    assert users.rolling_users(spark.read.schema(users.SKETCH_SCHEMA).parquet(f"{scratch}/none")).collect() == []
