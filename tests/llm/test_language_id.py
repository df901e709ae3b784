import zlib

from lakeshore.llm import language_id


def test_held_out_documents_get_their_language(spark, data_root):
    folder = f"{data_root}/sf0.1"
    known = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    rows = language_id.document_languages(spark, folder).collect()
    assert {r["doc_id"] for r in rows} == set(known)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    held = [r for r in rows if r["held_out"]]
    assert sum(r["lang_pred"] == known[r["doc_id"]] for r in held) >= 0.99 * len(held)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_texts(spark):
    learned = spark.createDataFrame(
        [("the cat sat on the mat", "en"), ("die Katze saß auf der Matte", "de"), (None, "fr"), ("x", None)] * 9, "text string, lang string"
    )
    filters = language_id.learn_languages(learned)
    assert filters.languages == ["de", "en"]
    texts = [None, "", " 12 !?", "a", "THE CAT", "Die Matte", "日本", "the mat " * 200000]
    docs = spark.createDataFrame([(i, t, "kept", 1.5) for i, t in enumerate(texts)], "doc_id long, text string, lang string, score double")
    rows = sorted(language_id.identify_languages(docs, filters).collect())
    assert [r["lang_pred"] for r in rows[:3]] == ["und"] * 3 and [r["score"] for r in rows[:3]] == [0] * 3
    assert [r["lang_pred"] for r in rows[4:6]] == ["en", "de"] and rows[7]["lang_pred"] == "en"
    assert all(r["lang_pred"] in ("de", "en") for r in rows[3:]) and rows[0]["lang"] == "kept"
    assert language_id.identify_languages(docs.limit(0), filters).collect() == []


def test_more_than_64_languages(spark):
    """The languages and their words are made up for this test."""
    words = {f"l{k:03}": " ".join(chr(97 + k % 26) + chr(97 + k // 26) + c for c in "aeiou") for k in range(150)}
    filters = language_id.learn_languages(spark.createDataFrame([(t, lang) for lang, t in words.items()] * 5, "text string, lang string"))
    assert filters.languages == sorted(words)
    docs = spark.createDataFrame([(lang, t) for lang, t in words.items()], "lang string, text string")
    assert all(r["lang_pred"] == r["lang"] for r in language_id.identify_languages(docs, filters).collect())


def test_small_languages_and_repeated_rows(spark):
    """The languages' words are made up for this test."""
    large = [(f"the cat and dog number{chr(97 + k % 26)} went to the old house on the hill again and again", "en") for k in range(200)]
    rare = [("yksi koira juoksi talon taakse", "fi"), ("koira nukkuu talossa koko yön", "fi")]
    repeated = [("der alte Mann geht mit dem Hund über die Straße", "de")] * 6000
    filters = language_id.learn_languages(spark.createDataFrame(large + rare + repeated, "text string, lang string"))
    docs = spark.createDataFrame([("fi", "koira juoksi taakse"), ("de", "der Hund und der Mann"), ("en", "the old dog")], "lang string, text string")
    assert all(r["lang_pred"] == r["lang"] for r in language_id.identify_languages(docs, filters).collect())


def test_nothing_to_learn_from(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, "en")], "doc_id long, text string, lang string")
    for name, rows in (("none", docs), ("empty", docs.limit(0))):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        found = language_id.document_languages(spark, f"{tmp_path}/{name}").collect()
        assert [(r["lang_pred"], r["score"]) for r in found] == [("und", 0.0)] * rows.count()
