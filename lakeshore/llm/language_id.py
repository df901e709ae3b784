"""Language identification with bit-sliced Bloom filters of character n-grams.

A filter cell holds one bit for each language. Looking up an n-gram reads a few
cells and combines them with AND, which gives every language whose filter holds
the n-gram at once. A text's score for a language is its number of n-grams in
that language's filter, less those expected by false positives alone.

An n-gram belongs to the languages in which it is frequent: its share of the
language's n-grams is at least ``NEAR_TOP`` of its largest share in any. The
filters have a fixed size, so what is sent to the executors grows only with the
number of languages: 16 MB for every 64.

NULL texts and texts without a letter get the language ``und`` and score 0.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.batches import add_columns, raw_bytes, small_parts, stored
from lakeshore.session import prepare
from lakeshore.tables import read_table

UNDETERMINED = "und"
# Labelled documents learned from for each language, about; more add little.
DOCUMENTS_PER_LANGUAGE = 2_000
# N-grams that a text is taken to have in its language besides its own, so that a few letters don't decide.
BENEFIT = 10
# A text is in none of the languages below this part of the share of n-grams that is usual for its language.
LEAST_OF_USUAL = 0.4
LANGUAGE_BITS = 24  # of a number that holds an n-gram and a language
# N-grams seen less often than this in the learned documents are left out; a small language keeps rarer ones.
LEAST_SEEN = 5
NGRAMS_PER_LEAST = 250_000  # learned n-grams of a language for which it counts one more
NEAR_TOP = 0.4
SIZES = (2, 3, 4)
CELLS = 1 << 21
HASHES = 2
BLOCK = 1 << 19  # letters looked at together, which bounds the memory that a long text takes

# ASCII characters that are not letters become a space.
_BYTES = np.arange(256)
LETTERS = np.where(((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) | (_BYTES >= 128), _BYTES, 32).astype(np.uint8)


def ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every n-gram of every text as a number, and the text it belongs to, a block at a time.

    N-grams are 2 to 4 bytes of the lower-case letters; one that spans two
    words holds the space between them. The size is part of the number.
    """
    data, bounds = raw_bytes(pc.utf8_lower(pc.fill_null(texts, "")))
    letters = LETTERS[data]
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(bounds))
    spaces = (letters[1:] == 32) & (letters[:-1] == 32)
    keep = np.concatenate([[True], ~spaces]) if len(letters) else np.zeros(0, bool)
    letters, text = letters[keep], text[keep]
    for start in range(0, len(letters), BLOCK):
        block = letters[start : start + BLOCK + SIZES[-1] - 1].astype(np.int64)
        for size in SIZES:
            n = min(BLOCK, len(letters) - start - size + 1)
            if n <= 0:
                continue
            code = np.full(n, size, np.int64)
            for k in range(size):
                code = code << 8 | block[k : k + n]
            same = text[start : start + n] == text[start + size - 1 : start + size - 1 + n]
            yield code[same], text[start : start + n][same]


def cells(codes: np.ndarray) -> Iterator[np.ndarray]:
    """The filter cells of each n-gram, one array for each hash function."""
    hashed = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashed ^= hashed >> np.uint64(32)
    hashed *= np.uint64(0xD6E8FEB86659FD93)
    for k in range(HASHES):
        yield (hashed >> np.uint64(43 - 21 * k) & np.uint64(CELLS - 1)).astype(np.int64)


class LanguageFilters:
    """Bloom filters of any number of languages, one bit of each cell for each.

    ``ks`` holds the number of a language that has the n-gram at the same place in ``codes``.
    """

    def __init__(self, languages: list[str], codes: np.ndarray, ks: np.ndarray):
        self.languages = languages
        kind = next((t for t in (np.uint8, np.uint16, np.uint32) if len(languages) <= np.iinfo(t).bits), np.uint64)
        self.bits = np.iinfo(kind).bits
        # A cell has a word in each of these arrays.
        self.words = [np.zeros(CELLS, kind) for _ in range(0, len(languages), self.bits)]
        for w, word in enumerate(self.words):
            own = ks // self.bits == w
            for at in cells(codes[own]):
                np.bitwise_or.at(word, at, kind(1) << (ks[own] % self.bits).astype(kind))
        filled = [np.count_nonzero(self.words[k // self.bits] & kind(1 << k % self.bits)) / CELLS for k in range(len(languages))]
        self.false_rates = np.array(filled) ** HASHES

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The best language of each text, how far it leads, and the share of n-grams in its filter: 0 to 1."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        total = np.zeros(len(texts))
        held = np.zeros((len(self.languages), len(texts)))
        for codes, owners in ngrams(texts):
            places = list(cells(codes))
            total += np.bincount(owners, minlength=len(texts))
            for w, word in enumerate(self.words):
                found = np.bitwise_and.reduce([word[at] for at in places])
                for k in range(w * self.bits, min((w + 1) * self.bits, len(self.languages))):
                    held[k] += np.bincount(owners[found >> found.dtype.type(k % self.bits) & 1 == 1], minlength=len(texts))
        rates = self.false_rates[:, None]
        scores = np.maximum(held - rates * total, 0) / np.maximum(1 - rates, 1e-9)
        ranked = np.sort(scores, axis=0)
        second = ranked[-2] if len(ranked) > 1 else 0
        lead = (ranked[-1] - second) / np.maximum(ranked[-1], 1e-9)
        letter = np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False))
        names = np.where(letter, np.array(self.languages, object)[scores.argmax(axis=0)], UNDETERMINED)
        return names.tolist(), np.where(letter, np.clip(lead, 0, 1), 0.0), (ranked[-1] + BENEFIT) / (total + BENEFIT)


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageFilters:
    """Learn filters from rows with a text and a language.

    About ``per_language`` different texts of each language are used, chosen by a
    hash. Repeated rows count once. Without any such row no language is learned, and
    every text is ``und``.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna().withColumn("key", F.xxhash64("text"))
    sizes = rows.select("lang", "key").distinct().groupBy("lang").count().collect()
    languages = sorted(r["lang"] for r in sizes)
    if not languages:
        return LanguageFilters([], np.zeros(0, np.int64), np.zeros(0, np.int64))
    shares = F.from_json(F.lit(json.dumps({r["lang"]: per_language / r["count"] for r in sizes})), "map<string,double>")
    chosen = rows.where(F.pmod("key", F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20)).dropDuplicates(["lang", "key"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_parts(batch, "text"):
                language = np.asarray(pc.index_in(part["lang"], pa.array(languages)), dtype=np.int64)
                for codes, owners in ngrams(part["text"]):
                    seen, times = np.unique(codes << LANGUAGE_BITS | language[owners], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen >> LANGUAGE_BITS, seen & (1 << LANGUAGE_BITS) - 1, times)], names=["code", "k", "n"])

    seen = stored(chosen.mapInArrow(count, "code long, k long, n long").groupBy("code", "k").agg(F.sum("n").alias("n")), "language-ngrams")
    least = F.least(F.lit(LEAST_SEEN), 1 + F.floor(F.sum("n") / NGRAMS_PER_LEAST)).alias("least")
    table = seen.join(F.broadcast(seen.groupBy("k").agg(least)), "k").where("n >= least").toArrow()
    code, k, n = (np.asarray(table[c].combine_chunks() if table.num_rows else [], dtype=np.int64) for c in ("code", "k", "n"))
    shares = n / np.bincount(k, weights=n, minlength=len(languages))[k]
    codes, which = np.unique(code, return_inverse=True)
    top = np.zeros(len(codes))
    np.maximum.at(top, which, shares)
    frequent = shares >= NEAR_TOP * top[which]
    return LanguageFilters(languages, code[frequent], k[frequent])


def identify_languages(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``known_share``, the share of a text's n-grams that the language's filter holds."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(part: pa.RecordBatch) -> list:
        return list(shared.value.predict(part[text]))

    return add_columns(docs, text, "lang_pred string, score double, known_share double", predict)


def is_held_out(doc_id: Column) -> Column:
    """Every fifth document by a checksum of its id is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def learn_from_documents(docs: DataFrame) -> LanguageFilters:
    """Learn from the labelled documents that are not held out."""
    return learn_languages(docs.where(~F.coalesce(is_held_out(F.col("doc_id")), F.lit(False))))


def in_a_learned_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Keep the documents that are in one of the languages of ``filters``, which come from ``learn_from_documents(docs)``.

    What share of n-grams is usual for a language is the median of its held-out
    documents. A language without any is not judged by it. If no language was
    learned, all documents with a letter are kept.
    """
    if not filters.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    held_out = identify_languages(docs.where(is_held_out(F.col("doc_id"))).select("text", "lang"), filters)
    usual = held_out.where(F.col("lang") == F.col("lang_pred")).groupBy("lang").agg(F.percentile_approx("known_share", 0.5).alias("share")).collect()
    least = F.from_json(F.lit(json.dumps({r["lang"]: LEAST_OF_USUAL * r["share"] for r in usual})), "map<string,double>")
    known = F.col("known_share") >= F.coalesce(least[F.col("lang_pred")], F.lit(0.0))
    return identify_languages(docs, filters).where((F.col("lang_pred") != UNDETERMINED) & known).select(docs.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    prepare(spark)
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs.select("doc_id", "text"), learn_from_documents(docs))
    held_out = F.coalesce(is_held_out(F.col("doc_id")), F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
