import random

import pyarrow as pa

from lakeshore.llm import fingerprints as fp


def random_text(rng, n):
    return "".join(rng.choice("abcdefghij klmnop é") for _ in range(n))


def test_fingerprints_depend_on_the_text_alone():
    rng = random.Random(1)
    texts = [random_text(rng, n) for n in (0, 1, 5, 6, 7, 8, 40, 300, 5000, 90000)] + [None, "a" * 10000, "ab" * 500]
    together = fp.fingerprint_texts(pa.array(texts)).to_pylist()
    assert together == [fp.fingerprint_texts(pa.array([t], pa.string())).to_pylist()[0] for t in texts]
    assert fp.fingerprint_texts(pa.array(["x", *texts]).slice(1)).to_pylist() == together
    for text, made in zip(texts, together):
        size, one, two = made.split(":")
        assert len(two) <= len(one) <= fp.MOST_PIECES and bool(one) == bool(text)
    assert together[0] == together[10] and len(together[8].split(":")[1]) > 20


def test_edits_keep_fingerprints_alike(spark):
    rng = random.Random(2)
    rows = []
    for k in range(60):
        text, other = random_text(rng, 400 * (k + 1)), random_text(rng, 400 * (k + 1))
        rows.append((k, text, text[: len(text) // 2] + other[len(text) // 2 :], text[:100] + "!" + text[100:], other, 1))
    docs = spark.createDataFrame(rows + [(99, None, "", "", "", 1)], "doc_id long, a string, b string, c string, d string, fa int")
    made = fp.with_fingerprints(docs, {"a": "fa", "b": "fb", "c": "fc", "d": "fd"})
    found = made.select("doc_id", *[fp.likeness("fa", x).alias(x) for x in ("fa", "fb", "fc", "fd")]).orderBy("doc_id").collect()
    assert all(r["fa"] == 1 for r in found) and tuple(found[-1])[1:] == (1, 1, 1, 1)
    assert all(r["fc"] > 0.8 for r in found) and all(r["fb"] > r["fd"] + 0.1 for r in found[:-1])
    assert fp.with_fingerprints(docs.limit(0), {"a": "fa"}).collect() == []
