import hashlib
import random
from collections import Counter

import numpy as np

from lakeshore.llm import repeated_text


def plain_report(docs, length=200):
    """Look every string up in a table of all strings."""
    texts = [(d, (t or "").encode()) for d, t in docs]
    seen = Counter(hash(t[k : k + length]) for _, t in texts for k in range(len(t) - length + 1))
    out = []
    for doc, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - length + 1):
            if seen[hash(t[k : k + length])] > 1:
                gone[k : k + length] = True
        kept = bytes(np.frombuffer(t, np.uint8)[~gone[:-1]])
        out.append((doc, len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_documents_match_a_table_of_all_strings(spark, tables):
    docs = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    got = sorted(tuple(r) for r in repeated_text.repeated_text_report(spark, tables).collect())
    assert got == plain_report(docs) and any(0 < r[2] < r[1] for r in got)


def test_odd_texts_with_short_strings(spark):
    rng = random.Random(4)
    pool = ["".join(rng.choice("abé ") for _ in range(40)) for _ in range(6)]
    texts = [None, "", "a", "a" * 19, "a" * 20, "a" * 21, "a" * 300, "ab" * 100, "short", "short", "x" * 20, "x" * 20]
    for _ in range(150):
        pieces = [(p := rng.choice(pool))[rng.randint(0, 20) : rng.randint(15, 40)] + "".join(rng.choice("cdef") for _ in range(rng.randint(0, 30))) for _ in range(rng.randint(1, 5))]
        texts.append("".join(pieces))
    docs = list(enumerate(texts))
    rows = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, key int")
    assert sorted(tuple(r) for r in repeated_text.remove_repeats(rows, 20).collect()) == plain_report(docs, 20)
    assert repeated_text.remove_repeats(rows.limit(0)).collect() == []
