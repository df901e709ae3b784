import re
import zlib
from collections import Counter
from math import isclose, log10

from pyspark.sql import functions as F

from lakeshore.llm import language_model as lm


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def plain_scores(docs, held_out):
    """Walk each text from left to right through the states and failure arcs."""
    one, two = Counter(), Counter()
    for doc, text in docs:
        if not held_out(doc):
            t = tokens(text)
            one.update(t)
            two.update(zip([None] + t, t))
    n, v, out = sum(one.values()), len(one), {}
    for doc, text in docs:
        state, score, base = None, 0.0, 0.0
        for w in tokens(text):
            unigram = (one[w] - lm.DISCOUNT) / n if one[w] else lm.DISCOUNT / n
            failure = lm.BACKOFF / (one[state] + lm.BACKOFF)
            score += log10(two[state, w] / (one[state] + lm.BACKOFF) + failure * unigram)
            base += log10((one[w] + 1) / (n + v + 1))
            state = w
        out[doc] = (held_out(doc), len(tokens(text)), sum(one[w] > 0 for w in tokens(text)), n, base, score)
    return out


def same(got, expected):
    return got[:4] == expected[:4] and all(isclose(a, b, rel_tol=1e-9, abs_tol=1e-5) for a, b in zip(got[4:], expected[4:]))


def test_documents_match_a_plain_traversal(spark, tables):
    docs = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    expected = plain_scores(docs, lambda d: zlib.crc32(str(d).encode()) % 7 == 2)
    got = {r[0]: tuple(r)[1:] for r in lm.document_scores(spark, tables).collect()}
    assert set(got) == set(expected)
    assert all(same(got[d], expected[d]) for d in expected)
    held = [r for r in got.values() if r[0]]
    assert sum(r[5] for r in held) > sum(r[4] for r in held)


def test_odd_texts(spark):
    texts = [None, "", " \t", "a a a", "A b", "a b", "a b", "new words only", "x " * 100000]
    docs = list(enumerate(texts))
    rows = spark.createDataFrame([(i, t, 3) for i, t in docs], "doc_id long, text string, key int")
    expected = plain_scores(docs, lambda d: d == 7)
    got = {r["doc_id"]: (not r["learn"], *tuple(r)[2:]) for r in lm.score_texts(rows, F.col("doc_id") != 7).select("doc_id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score").collect()}
    assert set(got) == set(expected)
    assert [(got[d], expected[d]) for d in expected if not same(got[d], expected[d])] == []
    assert lm.score_texts(rows.limit(0), F.lit(True)).collect() == []


def test_made_up_words_are_less_likely_than_real_text(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    made_up = " ".join(f"zq{chr(97 + k % 26)}xv{chr(97 + k // 26)}" for k in range(200))  # made up for the test
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    rows = docs.unionByName(spark.createDataFrame([(-1, made_up)], docs.schema))
    scored = lm.score_texts(rows, ~held_out & (F.col("doc_id") >= 0)).where(~F.col("learn"))
    per_token = {r["doc_id"]: r["score"] / r["n_tokens"] for r in scored.collect()}
    gibberish = per_token.pop(-1)
    assert sum(gibberish < x for x in per_token.values()) > 0.95 * len(per_token)
    assert gibberish < sum(per_token.values()) / len(per_token) - 1


def test_frequent_words_and_pairs_are_split_over_shards(spark):
    texts = ["the end"] * 300 + [f"the cat {k} saw the dog {k % 7} of the house" for k in range(600)] + [f"of the x{k}" for k in range(600)]
    docs = list(enumerate(texts))
    rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    keyed = rows.select(F.xxhash64("text").alias("key"), "text", (F.col("doc_id") % 5 != 0).alias("learn"))
    total, _ = lm.count_tokens(keyed)
    frequent = lm.frequent_tokens(keyed, total, 64)
    assert len(frequent[False][0]) > 2 and len(frequent[True][0]) > 1
    places = {r["shard"]: sum(len(t) // 4 for t in r["tokens"]) for r in lm.token_blocks(keyed, 64, frequent).groupBy("shard").agg(F.collect_list("tokens").alias("tokens")).collect()}
    assert max(places.values()) < total / 10
    expected = plain_scores(docs, lambda d: d % 5 == 0)
    got = {r["doc_id"]: (not r["learn"], *tuple(r)[2:]) for r in lm.score_texts(rows, F.col("doc_id") % 5 != 0).select("doc_id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score").collect()}
    assert [(got[d], expected[d]) for d in expected if not same(got[d], expected[d])] == []
