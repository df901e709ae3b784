"""Turns raw documents into packed training sequences, one stage after the other.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame: all but the
last return the columns of ``documents``. ``run`` writes each stage's rows to the
cluster's shared folder and reads them back for the next one, so a lost executor
repeats at most one stage's work.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import decontamination, language_id, packing, personal_data, similar_documents
from lakeshore.llm.batches import stored
from lakeshore.session import prepare
from lakeshore.tables import read_table


COLUMNS = {"doc_id", "text", "lang", "source", "n_chars"}


def keeping_other_columns(work: Callable[[DataFrame], DataFrame], docs: DataFrame) -> DataFrame:
    """Apply ``work``, which returns the columns it gets, while all columns it doesn't need have names of their own."""
    names = [c if c in COLUMNS else f"other_column_{k}" for k, c in enumerate(docs.columns)]
    return work(docs.toDF(*names)).toDF(*docs.columns)


def keep_documents_with_a_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, and those in none of the languages that the labelled documents have.

    Without any labelled document, all those with a letter stay.
    """
    prepare(spark)
    return keeping_other_columns(lambda d: language_id.in_a_learned_language(d, language_id.learn_from_documents(d)), docs)


def keep_one_of_similar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share 80 percent of their five-word shingles, keep the one with the smallest doc_id.

    Equal rows with the same doc_id become one row.
    """
    prepare(spark)
    groups = similar_documents.group_similar(docs, words=5, percent=80)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    prepare(spark)
    items = read_table(spark, folder, "benchmark")
    clean = lambda d: decontamination.mark_benchmark_words(d, items).where(F.size("hits") == 0).select(d.columns)
    return keeping_other_columns(clean, docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    prepare(spark)

    def mask(d: DataFrame) -> DataFrame:
        masked = personal_data.mask_personal_data(personal_data.find_personal_data(d, into="personal_spans"), spans="personal_spans")
        return masked.withColumn("n_chars", F.length("text").cast(d.schema["n_chars"].dataType)).select(d.columns)

    return keeping_other_columns(mask, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and give each piece its place in a training sequence."""
    prepare(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_documents_with_a_language),
    ("similar documents", keep_one_of_similar_documents),
    ("benchmark decontamination", drop_benchmark_documents),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in a table folder."""
    prepare(spark)
    rows = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        rows = stored(stage(spark, rows, folder), name.replace(" ", "-"))
    return rows
