from hashlib import md5

from lakeshore.plans import card_files
from tests.oracle import assert_same


def reasons(spark, root, table):
    return {(r["load_date"], r["reason"]): (r["bad_rows"], r["file_rows"]) for r in card_files.fault_counts(spark, root, table).collect()}


def test_matches_sql(spark, tables, oracle, scratch):
    assert_same(card_files.card_files_quarantine(spark, tables, scratch), oracle, card_files.CARD_FILES_QUARANTINE_SQL)


def test_first_reason_counts_and_a_rerun_replaces_its_day(spark, scratch):
    number = "0000111122223333"  # made up for the test
    good = ("issued", "2026-01-05 10:00:00", number, md5(number.encode()).hexdigest())
    rows = [good] * 4 + [
        ("", *good[1:]), (None, "never", *good[2:]), ("issued", "2026-02-30 10:00:00", *good[2:]), ("issued", "2026-01-05 10:00:00\n", *good[2:]),
        (*good[:3], good[3].upper()), (*good[:2], number + " ", good[3]),
    ]
    files = spark.createDataFrame([(*r, "2026-01-05") for r in rows] + [(*good, "2026-01-06")] * 2 + [(*good, None)], card_files.CARD_STATUSES_SCHEMA)
    card_files.check_files(files, "card_statuses", scratch)
    first = {("2026-01-05", "missing"): (2, 10), ("2026-01-05", "unreadable"): (2, 10), ("2026-01-05", "hash"): (2, 10), ("2026-01-05", "repeat"): (3, 10)}
    assert reasons(spark, scratch, "card_statuses") == first | {("2026-01-06", "repeat"): (1, 2), (None, "missing"): (1, 1)}
    accepted, refused = (t.read().drop("file_day", "reason") for t in card_files.stored_rows(spark, scratch, "card_statuses"))
    assert sorted(map(str, accepted.unionByName(refused).collect())) == sorted(map(str, files.collect()))
    card_files.check_files(accepted, "card_statuses", f"{scratch}/again")
    assert reasons(spark, f"{scratch}/again", "card_statuses") == {}
    card_files.check_files(files.where("load_date = '2026-01-06'").limit(1), "card_statuses", scratch)
    assert reasons(spark, scratch, "card_statuses") == first | {(None, "missing"): (1, 1)}


def test_equal_transactions_stay(spark, scratch):
    rows = [("1", "-5.0", "2026-01-05 10:00:00", "2026-01-05")] * 3 + [("1", a, "2026-01-05 10:00:00", "2026-01-05") for a in ("5.", ".5", "1e3", "+1", "7\n")]
    card_files.check_files(spark.createDataFrame(rows, card_files.CARD_TRANSACTIONS_SCHEMA), "card_transactions", scratch)
    assert reasons(spark, scratch, "card_transactions") == {("2026-01-05", "unreadable"): (5, 8)}
