import math
import random

import pytest
from pyspark.sql import functions as F

from lakeshore.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_negatives(rows, is_anchor, positives=5, negatives=5, low=80, high=100, scale=256):
    """The same result by scoring every pair."""
    ok = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    rows = [(i, [math.floor(scale * x) for x in v], label) for i, v, label in rows if label is not None and ok(v)]
    out = []
    for anchor, vector, label in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, own) for i, v, own in rows)
        for score, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            close = [s for s in scored if s[2] != label and low * -score <= 100 * -s[0] <= high * -score][:negatives]
            out += [(anchor, positive, k, i, -score, -s) for k, (s, i, _) in enumerate(close, 1)]
    return sorted(out)


def mined(spark, rows, every, **options):
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0, **options)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return sorted(map(tuple, found.collect()))


def test_stored_embeddings_match_all_pairs(spark, tables):
    table = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding", "label")
    rows = [tuple(r) for r in table.collect()]
    got = sorted(map(tuple, hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 20 == 0).collect()))
    assert got == plain_negatives(rows, lambda i: i % 20 == 0)
    assert got


@pytest.mark.parametrize("block", [3, 1000])
def test_ties_copies_and_several_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ANCHORS_IN_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 2)
    pick = random.Random(5)
    rows = [(i, [pick.choice([-0.3, 0.1, 0.4, 0.41]) for _ in range(4)], pick.randrange(3)) for i in range(150)]
    rows += [(i, [0.4, 0.4, 0.1, 0.4], i % 2) for i in range(150, 400)]  # one vector in most rows
    assert mined(spark, rows, 25) == plain_negatives(rows, lambda i: i % 25 == 0)
    options = {"positives": 2, "negatives": 3, "low": 50, "high": 90}
    assert mined(spark, rows, 25, **options) == plain_negatives(rows, lambda i: i % 25 == 0, **options)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    good = [(0, [0.5, 0.5], 1), (1, [0.5, 0.25], 1), (2, [0.5, 0.24], 2), (3, [0.45], 2), (5, [], 2)]
    odd = [(10, None, 1), (20, [0.5, None], 1), (30, [nan, 1.0], 1), (40, [inf, 1.0], 2), (50, [0.5, 0.5], None), (None, [0.5, 0.5], 1)]
    assert mined(spark, good + odd, 10) == plain_negatives(good, lambda i: i % 10 == 0) == [(0, 1, 1, 2, 24576, 24192)]
    assert mined(spark, odd, 10) == mined(spark, [], 10) == []
    assert mined(spark, good[:2], 10) == []  # no row of another label
    repeated = mined(spark, good + good[1:3], 10)
    assert [r[1:4] for r in repeated] == [(1, 1, 2), (1, 1, 2), (1, 2, 2), (1, 2, 2)]


def test_components_that_are_too_large_are_refused(spark):
    with pytest.raises(ValueError, match="too large"):
        mined(spark, [(0, [1e9, 1.0], 1), (1, [1e9, 1.0], 1)], 10)
