import datetime as dt
from lakeshore.plans import change_topics, credit_leads
from lakeshore.tables import TOPIC_MESSAGE_SCHEMA
from tests.oracle import assert_same


def test_lead_stream_matches_sql(spark, tables, oracle):
    assert_same(credit_leads.credit_leads_cdc_stream(spark, tables), oracle, credit_leads.CREDIT_LEADS_CDC_STREAM_SQL)


def test_lead_state_matches_sql(spark, tables, oracle):
    df = credit_leads.credit_leads_current_state(spark, tables)
    assert_same(df, oracle, credit_leads.CREDIT_LEADS_CURRENT_STATE_SQL)


def test_dropped_messages_match_sql(spark, tables, oracle):
    assert_same(change_topics.cdc_dropped_messages(spark, tables), oracle, change_topics.CDC_DROPPED_MESSAGES_SQL)


def test_drop_reasons(spark):
    # made-up messages, including deliberately truncated JSON
    t = dt.datetime(2026, 1, 1)
    rows = [(None, None, "x", 0, 0, t, 0), (None, b'{"after": {"id"', "x", 0, 1, t, 0),
            (None, b'[1, 2]', "x", 0, 2, t, 0), (None, b'{"ts_ms": 1}', "x", 0, 3, t, 0),
            (None, b'{"after": null, "op": "d"}', "x", 0, 4, t, 0), (None, b'{"after": {"id": 1}}', "x", 0, 5, t, 0),
            (None, b'{"after": {"id": 1}}', "x", 0, 5, t, 0)]
    df = spark.createDataFrame(rows, TOPIC_MESSAGE_SCHEMA)
    got = {(r.reason, r.messages) for r in change_topics.dropped_messages(df).collect()}
    assert got == {("null_value", 1), ("malformed", 2), ("no_after", 2)}


def test_topic_lag_matches_sql(spark, tables, oracle):
    assert_same(change_topics.change_topic_lag(spark, tables), oracle, change_topics.CHANGE_TOPIC_LAG_SQL)
