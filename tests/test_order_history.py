import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from lakeshore.operators.aggregates import exact_percentiles


def test_percentiles_are_values_that_occur(spark):
    values = [(k % 3 or None, v) for k in range(300) for v in [(k * 37) % 101]] + [(1, None)]
    df = spark.createDataFrame(values, "k int, v long")
    got = {r["k"]: (r["low"], r["high"]) for r in exact_percentiles(df, ["k"], "v", {"low": 50, "high": 95}, width=10).collect()}
    for key in (None, 1, 2):
        own = sorted(v for k, v in values if k == key and v is not None)
        assert got[key] == tuple(own[-(-len(own) * p // 100) - 1] for p in (50, 95))
