import random
import re

import pyarrow as pa

from lakeshore.llm import license_scan
from lakeshore.llm.license_notices import NOTICES, PHRASES

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_phrases(text):
    """Count, first and last start, and labels of phrases, by trying every place."""
    w, places, labels = words(text), [], set()
    for label, phrase in PHRASES:
        p = words(phrase)
        for k in range(len(w) - len(p) + 1):
            if w[k : k + len(p)] == p:
                places.append(k)
                labels.add(label)
    return len(w), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def notice(label, longest=True):
    return sorted((t for n, t in NOTICES if n == label), key=len)[-1 if longest else 0]


def test_every_document_matches_a_direct_search(spark, tables):
    docs = dict(map(tuple, spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()))
    rows = license_scan.license_report(spark, tables).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in rows} == {k: plain_phrases(t) for k, t in docs.items()}
    assert any(r["base_labels"] for r in rows)
    for r in rows:
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) | {""}
        assert 0 <= r["score"] <= 1 and (r["score"] > 0) == bool(r["labels"])


def longest_runs(text, notices):
    """For each word, the length of the longest run of notice words that ends there."""
    known = {tuple(n[a:b]) for n in notices for a in range(len(n)) for b in range(a + 1, len(n) + 1)}
    return [max((k for k in range(1, at + 2) if tuple(text[at + 1 - k : at + 1]) in known), default=0) for at in range(len(text))]


def test_runs_are_the_longest_ones(monkeypatch):
    monkeypatch.setattr(license_scan, "LANE", 5)
    pick = random.Random(3)
    for _ in range(40):
        notices = [[pick.choice("abc") for _ in range(pick.randint(1, 9))] for _ in range(3)]
        scanner = license_scan.NoticeScanner(tuple(("n", " ".join(n)) for n in notices), (("p", "a b"),))
        texts = [[pick.choice("abcx") for _ in range(pick.randint(0, 40))] for _ in range(4)]
        flat = [w for t in texts for w in t]
        starts = license_scan.np.cumsum([0] + [len(t) for t in texts])
        numbers = license_scan.np.array([scanner.vocabulary.to_pylist().index(w) + 1 if w in scanner.vocabulary.to_pylist() else 0 for w in flat], int)
        _, lengths = scanner.runs(numbers, starts)
        assert lengths.tolist() == [n for t in texts for n in longest_runs(t, notices + [["a", "b"]])]


def labels(text):
    _, found = license_scan.scanner(NOTICES, PHRASES).spans(pa.array([text]))
    return [(s["label"], s["first_word"], s["end_word"]) for s in found[0] if not s["phrase"]]


def test_changed_notices_are_found_and_other_text_is_not():
    text = words(notice("mit"))
    changed = text[:40] + ["entirely", "new"] + text[42:90] + text[93:]
    assert labels(" ".join(["hello"] * 5 + changed)) == [("mit", 5, 5 + len(changed))]
    assert labels(" ".join(text[: len(text) // 2])) == []
    assert labels(notice("mit") + " " + notice("mit")) == [("mit", 0, len(text)), ("mit", len(text), 2 * len(text))]
    assert labels("Permission to enter is granted to any person with a copy of this notice, free of charge.") == []
    short = notice("gpl-3.0", longest=False)
    assert labels(f"x {short}. y") == [("gpl-3.0", 1, 1 + len(words(short)))]


def test_odd_rows_and_clashing_columns(spark):
    long = "lorem " * 50_000 + "All rights reserved. " + "ipsum " * 50_000 + "CC-BY"
    rows = [(None, None, 1), (1, "", 2), (2, "all rights\x00reserved", 3), (2, "all rights\x00reserved", 3), (3, long, 4), (4, "CC BY CC by", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    got = license_scan.scan_licenses(docs)
    assert got.columns == ["doc_id", "text", "n_words", "license_spans"]
    found = sorted((str(r["doc_id"]), r["n_words"], [(s["label"], s["first_word"]) for s in r["license_spans"]]) for r in got.collect())
    assert found == [
        ("1", 0, []), ("2", 3, [("reserved", 0)]), ("2", 3, [("reserved", 0)]),
        ("3", 100_005, [("reserved", 50_000), ("cc-by", 100_003)]), ("4", 4, [("cc-by", 0), ("cc-by", 2)]), ("None", 0, []),
    ]
    assert license_scan.scan_licenses(docs.limit(0)).collect() == []
