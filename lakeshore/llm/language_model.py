"""Scoring documents with a word bigram model learned from the corpus.

The model is a weighted automaton. Each word is a state; an arc to a word seen
after it weighs ``(c(h w) + B * U(w)) / (c(h) + B)``, and the failure arc weighs
``B / (c(h) + B)`` and leads to the empty state, whose arcs are the unigram
probabilities ``U``. A traversal multiplies the weights from left to right; the
last token of a text is its end.

U gives each known word its count less ``DISCOUNT``, as a share of all tokens,
and the rest to unknown words. These are taken to be as many as the known ones and
equally likely, so each gets ``DISCOUNT`` of one token's share, and every state's arcs
add up to 1.

Neither the automaton nor a text's path has to fit in one place. Words are dealt
out by hash; the task that holds a word holds the arcs that lead to it and the
normalizer of its own state. A path's log-probability is a sum over its words,
so each task adds up its part of every text, and the parts are summed. Words that
would fill a task of their own are counted beforehand and then dealt out by the word
before them; arcs that would, by text. Equal texts in one part of the input are walked once.

NULL and empty texts consist of the end alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.batches import SPACED, raw_bytes, small_parts, stored, words_of
from lakeshore.llm.similar_documents import joined
from lakeshore.session import prepare
from lakeshore.tables import read_table

BACKOFF = 4.0
DISCOUNT = 0.75
# Tokens that one task holds, about.
SHARD_TOKENS = 2_000_000
LEAST_SHARDS = 64
END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text, and for its start as a state
SPREAD = np.uint64(0x9E3779B97F4A7C15)  # an odd number that spreads small ones over 64 bits
PART_BYTES = 8 << 20
SUMS = np.dtype([("tokens", np.int32), ("known", np.int32), ("base", np.float64), ("score", np.float64)])


def count_tokens(docs: DataFrame) -> tuple[int, int]:
    """Tokens in all texts and in those learned from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = learned = 0
            for part in small_parts(batch, "text"):
                data, bounds = raw_bytes(part["text"])
                word = np.append(SPACED[data] != 32, False)
                begins = word.copy()
                begins[1:] &= ~word[:-1]
                begins[bounds[:-1]] = word[bounds[:-1]]
                sums = np.concatenate([[0], np.cumsum(begins)])
                tokens = sums[bounds[1:]] - sums[bounds[:-1]] + 1
                total += int(tokens.sum())
                learned += int(tokens[np.asarray(part["learn"])].sum())
            yield pa.RecordBatch.from_pydict({"total": [total], "learned": [learned]})

    counted = docs.select("text", "learn").mapInArrow(run, "total long, learned long").agg(F.sum("total"), F.sum("learned")).first()
    return counted[0] or 0, counted[1] or 0


def tokens_of(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """The distinct texts of a part, token by token.

    Returns each text's key, how many of its copies are learned from, and its number of tokens;
    the hashes of all distinct words; and for each token its word's place among them and the hash of the word before.
    """
    keys, first, copy_of = np.unique(np.asarray(part["key"]), return_index=True, return_inverse=True)
    learned = np.bincount(copy_of, weights=np.asarray(part["learn"])).astype(np.int32)
    words, starts = words_of(part["text"].take(pa.array(first)), SPACED)
    encoded = words.dictionary_encode()
    hashed = pd.util.hash_array(encoded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False).astype(np.uint64)
    hashed = np.append(hashed, END)
    sizes = np.diff(starts) + 1
    token = np.full(int(sizes.sum()), len(hashed) - 1, np.int32)
    inside = np.ones(len(token), bool)
    inside[np.cumsum(sizes) - 1] = False
    token[inside] = np.asarray(encoded.indices)
    return keys, learned, sizes, hashed, token, np.roll(hashed[token], 1).astype(np.uint32)  # a text's first word follows the end before it


def arc_ids(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    """A hash of each pair of a word and the word before it."""
    return words ^ before.astype(np.uint64) * SPREAD


def found_in(ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is among the sorted ids, and where."""
    if not len(ids):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(ids, values), len(ids) - 1)
    return ids[at] == values, at


def per_part(docs: DataFrame, compute: Callable[..., Iterator[tuple[bool, np.ndarray, np.ndarray]]]) -> DataFrame:
    """Numbers of words and of arcs, worked out part by part and added up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_parts(batch, "text", PART_BYTES):
                for arc, ids, numbers in compute(*tokens_of(part)):
                    yield pa.RecordBatch.from_pydict({"arc": np.full(len(ids), arc), "id": ids.view(np.int64), "n": numbers.astype(np.int64)})

    return docs.select("key", "text", "learn").mapInArrow(run, "arc boolean, id long, n long").groupBy("arc", "id").agg(F.sum("n").alias("n"))


def frequent_tokens(docs: DataFrame, total: int, shards: int) -> dict[bool, tuple[np.ndarray, np.ndarray]]:
    """Words (False) and arcs (True) that would fill a shard of their own, with how often they are learned.

    One that makes up two shards or more exceeds a shard's share in some part, so looking at the
    frequent ones of each part finds it. There are at most as many of either as there are shards.
    """

    def candidates(keys, learned, sizes, hashed, token, before):
        least = len(token) / shards
        counts = np.bincount(token, minlength=len(hashed))
        yield False, hashed[counts >= least], counts[counts >= least]
        ids, counts = np.unique(arc_ids(hashed[token], before)[(counts >= least)[token]], return_counts=True)
        yield True, ids[counts >= least], counts[counts >= least]

    rows = per_part(docs, candidates).where(F.col("n") >= total / shards).select("arc", "id").collect()
    words, arcs = (np.sort(np.array([r["id"] for r in rows if r["arc"] == arc], np.int64).view(np.uint64)) for arc in (False, True))

    def learned_counts(keys, learned, sizes, hashed, token, before):
        weights = np.repeat(learned, sizes)
        often, at = found_in(words, hashed)
        yield False, words[at[often]], np.bincount(token, weights, len(hashed))[often]
        of_often = often[token]
        listed, at = found_in(arcs, arc_ids(hashed[token[of_often]], before[of_often]))
        yield True, arcs, np.bincount(at[listed], weights[of_often][listed], len(arcs))

    counts = {(r["arc"], r["id"]): r["n"] for r in per_part(docs, learned_counts).collect()} if rows else {}
    return {arc: (ids, np.array([counts.get((arc, i), 0) for i in ids.view(np.int64).tolist()], float)) for arc, ids in ((False, words), (True, arcs))}


def token_blocks(docs: DataFrame, shards: int, frequent: dict[bool, tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Every token with the word before it, packed by shard and part of a batch.

    A token's shard is its word's. Frequent words are split by the word before, and frequent arcs by text.
    """
    bits = shards.bit_length() - 1
    names = ["shard", "texts", "learned", "counts", "words", "tokens", "before"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_parts(batch, "text", PART_BYTES):
                keys, learned, sizes, hashed, token, before = tokens_of(part)
                text = np.repeat(np.arange(len(keys), dtype=np.int32), sizes)
                place = hashed[token]
                often = np.flatnonzero(found_in(frequent[False][0], hashed)[0][token])
                arcs = arc_ids(place[often], before[often])
                listed = found_in(frequent[True][0], arcs)[0]
                arcs[listed] ^= keys.view(np.uint64)[text[often[listed]]]
                place[often] = arcs
                shard = (place >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.int64)
                order = np.argsort(shard, kind="stable")
                cuts = np.searchsorted(shard[order], np.arange(shards + 1))
                rows = []
                for k in np.flatnonzero(np.diff(cuts)):
                    at = order[cuts[k] : cuts[k + 1]]
                    own = text[at]
                    begin = np.flatnonzero(np.diff(own, prepend=-1))
                    distinct, which = np.unique(token[at], return_inverse=True)
                    rows.append((int(k), keys[own[begin]].tobytes(), learned[own[begin]].tobytes(), np.diff(begin, append=len(own)).astype(np.int32).tobytes(),
                                 hashed[distinct].tobytes(), which.astype(np.int32).tobytes(), before[at].tobytes()))
                kinds = [pa.int32()] + [pa.binary()] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 7, kinds)], names=names)

    return docs.select("key", "text", "learn").mapInArrow(run, "shard int, " + ", ".join(f"{n} binary" for n in names[1:]))


def walk_shard(learned_tokens: int, shards: int, frequent: dict[bool, tuple[np.ndarray, np.ndarray]]):
    """Learn the arcs in a shard and add up each text's weights on them."""

    def completed(counts: np.ndarray, ids: np.ndarray, arc: bool) -> np.ndarray:
        """Counts, where those of frequent words or arcs, which lie in several shards, are the whole ones."""
        listed, at = found_in(frequent[arc][0], ids)
        counts[listed] = frequent[arc][1][at[listed]]
        return counts

    def run(table: pa.Table) -> pa.Table:
        texts, learned, counts = joined(table["texts"], np.int64), joined(table["learned"], np.int32), joined(table["counts"], np.int32)
        sizes, places = (np.asarray(pc.binary_length(table[name]), np.int64) // width for name, width in (("words", 8), ("tokens", 4)))
        distinct, which = np.unique(joined(table["words"], np.uint64), return_inverse=True)
        arc = which[joined(table["tokens"], np.int32) + np.repeat(np.cumsum(sizes) - sizes, places)]
        arc = arc << 32 | joined(table["before"], np.uint32)
        arcs, arc = np.unique(arc, return_inverse=True)
        arc = arc.astype(np.int32)
        # Weights are worked out once for each arc; only their sums run over all tokens.
        word = arcs >> 32
        taken = completed(np.bincount(arc, np.repeat(learned, counts), len(arcs)), arc_ids(distinct[word], arcs & 0xFFFFFFFF), True)
        seen = completed(np.bincount(word, taken, len(distinct)), distinct, False)
        count = seen[word]
        known = count > 0
        unigram = np.where(known, count - DISCOUNT, DISCOUNT) / max(learned_tokens, DISCOUNT)
        owner = np.repeat(np.arange(len(texts), dtype=np.int32), counts)
        sums = np.zeros(len(texts), SUMS)
        weights = (np.ones(len(arcs)), known, np.log10(count + 1), np.log10(taken + BACKOFF * unigram) - np.log10(count + BACKOFF))
        for name, weight in zip(SUMS.names, weights):
            sums[name] = np.bincount(owner, weight[arc], len(texts))
        keys, first = np.unique(texts, return_index=True)  # copies have the same sums
        group = (keys.view(np.uint64) % np.uint64(shards)).astype(np.int32)
        order = np.argsort(group, kind="stable")
        cuts = np.searchsorted(group[order], np.arange(shards + 1))
        rows = [(int(k), keys[order[cuts[k] : cuts[k + 1]]].tobytes(), sums[first[order[cuts[k] : cuts[k + 1]]]].tobytes(), 0) for k in np.flatnonzero(np.diff(cuts))]
        rows.append((0, b"", b"", int((seen[~found_in(frequent[False][0], distinct)[0]] > 0).sum())))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.int64()))], names=["part", "texts", "sums", "words"])

    return run


def add_up(table: pa.Table) -> pa.Table:
    """Sum the parts of each text, and the numbers of known words."""
    texts, which = np.unique(joined(table["texts"], np.int64), return_inverse=True)
    sums = joined(table["sums"], SUMS)
    totals = [np.bincount(which, sums[name], len(texts)) for name in SUMS.names]
    words = np.append(np.zeros(len(texts), np.int64), sum(table["words"].to_pylist()))
    keys = pa.array([*texts.tolist(), None], pa.int64())
    return pa.table([keys, *[pa.array(np.append(x, 0.0)) for x in totals], pa.array(words)], names=["key", *SUMS.names, "words"])


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Learn from the rows where ``learn`` holds and score all of ``docs`` (doc_id, text).

    Returns doc_id, learn, n_tokens, n_known (tokens that were learned),
    train_tokens, base_score (an add-one unigram model) and score, both log10.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("key"), F.coalesce(learn, F.lit(True)).alias("learn"))
    total, learned = count_tokens(rows)
    shards = max(LEAST_SHARDS, 1 << (total // SHARD_TOKENS).bit_length())
    frequent = frequent_tokens(rows, total, shards)
    walked = token_blocks(rows, shards, frequent).groupBy("shard").applyInArrow(walk_shard(learned, shards, frequent), "part int, texts binary, sums binary, words long")
    sums = stored(walked.groupBy("part").applyInArrow(add_up, f"key long, {', '.join(f'{s} double' for s in SUMS.names)}, words long"), "scores")
    words = (sums.agg(F.sum("words")).first()[0] or 0) + int((frequent[False][1] > 0).sum())
    scored = sums.where("key is not null").select(
        "key", F.col("tokens").cast("long").alias("n_tokens"), F.col("known").cast("long").alias("n_known"), F.lit(learned).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("tokens") * float(np.log10(learned + words + 1))).alias("base_score"), "score",
    )
    return rows.select("doc_id", "key", "learn").join(scored, "key").drop("key")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability; every seventh by a checksum of its id is not learned from."""
    prepare(spark)
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    scored = score_texts(read_table(spark, folder, "documents"), learn)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
