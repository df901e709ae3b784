import corpus_pipeline
from lakeshore.llm import packing


def test_stages_take_effect(spark, tmp_path):
    """The texts, the address and the benchmark item are made up for this test."""
    words = [f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)]
    leak = "what is the name of the river that runs through the old town"
    texts = {
        1: " ".join(words[:80]), 2: " ".join(words[:79]) + " changed", 3: "123 456", 4: None, 5: f"intro {leak} outro",
        6: " ".join(words[100:140]) + " write to a.b@example.org today", 7: "short text", 8: " ".join(words[:80]),
    }
    rows = [(i, t, "en" if i % 2 else None, "s", len(t or "")) for i, t in texts.items()] + [(7, "short text", "en", "s", 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(r["doc_id"] for r in docs.collect()))
    assert kept == [[1, 2, 5, 6, 7, 7, 8], [1, 5, 6, 7], [1, 6, 7], [1, 6, 7]]
    masked = {r["doc_id"]: r for r in docs.collect()}
    assert masked[6]["text"].endswith("write to [EMAIL] today") and masked[6]["n_chars"] == len(masked[6]["text"])
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in packed) == [1, 6, 7]
    assert sum(r["length"] for r in packed) < packing.CAPACITY and len({r["sequence_id"] for r in packed}) == 1


def test_only_texts_in_other_languages_are_dropped(spark, data_root):
    """The added texts are made up for this test."""
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    other = {
        -1: "これは日本語で書かれた短い文章です。今日は天気がとても良いです。", -2: "Сегодня хорошая погода, и мы пошли гулять в парк.",
        -3: "Tänään on todella kaunis sää, joten lähdimme ystävien kanssa kävelylle puistoon.", -4: "12 34",
    }
    added = spark.createDataFrame(list(other.items()), "doc_id long, text string")
    rows = docs.unionByName(added.withColumn("doc_id", added["doc_id"].cast(docs.schema["doc_id"].dataType)), allowMissingColumns=True)
    kept = {r["doc_id"] for r in corpus_pipeline.keep_documents_with_a_language(spark, rows, "").select("doc_id").collect()}
    assert kept == {r["doc_id"] for r in docs.select("doc_id").collect()}


def test_empty_unlabelled_and_wider_tables(spark, tmp_path):
    """The texts are made up for this test."""
    schema = "doc_id long, text string, lang string, source string, n_chars long, score double, hits string, kept_id int"
    rows = [(1, "some words of text", None, "s", 18, 42.0, "own", 7), (2, "12 34", None, "s", 5, 1.0, None, None)]
    spark.createDataFrame([(1, "a question")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []
        docs = stage(spark, docs, str(tmp_path))
        assert [tuple(r) for r in docs.collect()] == rows[:1]
