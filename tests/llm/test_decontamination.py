import hashlib
import re

from lakeshore.llm import decontamination

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_overlap(docs, items, window=10):
    patterns = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - window + 1) if w else 0):
            patterns.setdefault(tuple(w[k : k + window]), set()).add(item)
    lengths = {len(p) for p in patterns}
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for k in range(len(w) - n + 1):
                if (own := patterns.get(tuple(w[k : k + n]))):
                    found |= own
                    hit.update(range(k, k + n))
        names = ",".join(sorted(map(str, found)))
        out[doc] = (len(w), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit))
    return out


def report(rows):
    return {r["doc_id"]: tuple(r)[1:] for r in rows}


def test_documents_match_a_direct_search(spark, tables):
    docs = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{tables}/benchmark.parquet").select("item_id", "text").collect()]
    got = report(decontamination.benchmark_overlap(spark, tables).collect())
    assert got == plain_overlap(docs, items)
    assert any(r[4] for r in got.values())


def test_short_items_odd_texts_and_several_blocks(spark, tmp_path, monkeypatch):
    line = "one two three four five six seven eight nine ten eleven twelve"
    docs = [(1, None), (2, ""), (3, "--- !!"), (4, line.upper()), (5, "x " * 3000 + line + " y"), (6, "é日 single word"),
            (7, "two three"), (8, "three; four"), (9, "a a a a a a a a a a a a a"), (9, "single")]
    items = [(1, line), (2, "Single"), (3, None), (4, ""), (5, "three four"), (6, "a a a"), (7, line), (12, "é日")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    expected = plain_overlap(docs, items)
    for chars in (decontamination.BLOCK_CHARS, 40):
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", chars)
        got = report(r for r in decontamination.benchmark_overlap(spark, str(tmp_path)).collect() if r["doc_id"] != 9)
        assert got == {k: v for k, v in expected.items() if k != 9}


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b", 7)], "doc_id long, text string, n_words int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in decontamination.mark_benchmark_words(docs, items).collect()] == [(1, "a b", 2, [], [])]
    assert decontamination.mark_benchmark_words(docs.limit(0), items).collect() == []
