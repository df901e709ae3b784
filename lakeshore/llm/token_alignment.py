"""Aligning the tokens of two tokenizers.

Texts are cut into chunks where both tokenizers always end a token: before a space
that follows a word. A chunk's alignment depends on nothing else, so each distinct
chunk of a batch is tokenized and aligned once.

Within the chunks, every token points to the token of the other side that reaches
farthest to the right among those it overlaps. Following these pointers in doubling
steps leads each token to the last one of its group, where both sides end together.

How many documents hold a pair of tokens is counted in each task before the shuffle.
The most frequent pairs, a bounded number, are then handed to all tasks. Links of
the other pairs are joined with their counts; these are rare, so no key is hot.

Texts are aligned with a leading space. A text has no tokens if it is NULL or empty,
or if a tokenizer's tokens don't spell it exactly. Repeated rows count as documents of
their own.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore.llm.batches import raw_bytes, small_parts, stored
from lakeshore.llm.decontamination import ranges
from lakeshore.session import prepare
from lakeshore.tables import read_table

# Pairs whose counts are handed to every task.
FREQUENT_PAIRS = 1_000_000
PAIR_BITS = 32
# Distinct chunks whose tokens a worker remembers before it starts afresh.
REMEMBERED_CHUNKS = 400_000
LOW_HALF = (1 << PAIR_BITS) - 1
NOTHING = pa.scalar("", pa.large_string())

DIGEST = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


# How the byte-level vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenizerPair:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, rank_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.byte_model = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.piece_model = SentencePieceProcessor(model_file=piece_file)
        self.space = self.piece_model.piece_to_id("▁")
        self.forget()
        pieces = [self._piece_bytes(k) for k in range(self.piece_model.get_piece_size())]
        self.spelled = (pa.array(sorted(ranks, key=ranks.__getitem__), pa.large_binary()), pa.array(pieces, pa.large_binary()))

    def _piece_bytes(self, number: int) -> bytes:
        piece = self.piece_model.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self.piece_model.is_byte(number) else piece.replace("▁", " ").encode()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts = [np.zeros(0, np.int64)] * 2, [np.zeros(1, np.int64)] * 2

    def encode(self, chunks: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For both tokenizers, all token ids and where each chunk's ids start."""
        if len(self.known) > REMEMBERED_CHUNKS:
            self.forget()
        new = [c for c in chunks if c not in self.known]
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            # the piece model puts a space in front of its input; a lone space would vanish
            pieces = [ids or [self.space] for ids in self.piece_model.encode([c[1:] for c in new], num_threads=1)]
            for side, ids in enumerate(([self.byte_model.encode_ordinary(c) for c in new], pieces)):
                sizes = np.fromiter(map(len, ids), np.int64, len(ids))
                flat = np.fromiter(chain.from_iterable(ids), np.int64, int(sizes.sum()))
                self.starts[side] = np.concatenate([self.starts[side], self.starts[side][-1] + np.cumsum(sizes)])
                self.ids[side] = np.concatenate([self.ids[side], flat])
        at = np.fromiter(map(self.known.__getitem__, chunks), np.int64, len(chunks))
        out = []
        for ids, starts in zip(self.ids, self.starts):
            low, high = starts[at], starts[at + 1]
            out.append((ids[ranges(low, high)], np.concatenate([[0], np.cumsum(high - low)])))
        return out


@lru_cache(maxsize=1)
def tokenizer_pair(rank_file: str, piece_file: str) -> TokenizerPair:
    """One pair for each Python worker."""
    return TokenizerPair(rank_file, piece_file)


def safe_cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places of spaces that follow a visible character and are followed by one later in the text."""
    if not len(data):
        return np.zeros(0, np.int64)
    at = np.flatnonzero(data[1:] == 32) + 1
    before = data[at - 1]
    two, three = data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
    # wide spaces and line separators are C2 85, C2 A0, E1 9A 80, and some of E2 80, E2 81 and E3 80
    wide = (two == 0xC2) & ((before == 0x85) | (before == 0xA0))
    wide |= (three == 0xE1) & (two == 0x9A) | (three == 0xE2) & ((two == 0x80) | (two == 0x81)) | (three == 0xE3) & (two == 0x80)
    at = at[(before > 32) & (before != 127) & ~((before >= 128) & wide)]
    text = np.searchsorted(bounds, at, "right") - 1
    at, text = at[at > bounds[text]], text[at > bounds[text]]
    visible = np.flatnonzero(data != 32)
    last = visible[np.maximum(np.searchsorted(visible, bounds[1:]) - 1, 0)] if len(visible) else bounds[1:]
    return at[at < last[text]]


def group_ends(ends: np.ndarray, other_ends: np.ndarray) -> np.ndarray:
    """For each token of both sides, one after the other, the place where its group ends."""
    first = np.searchsorted(other_ends, ends, "left")  # the last token of the other side that this one overlaps
    second = np.searchsorted(ends, other_ends, "left")
    reach = np.concatenate([ends, other_ends])
    pointer = np.concatenate([len(ends) + first, second])
    own = np.arange(len(pointer))
    pointer = np.where(reach[pointer] > reach, pointer, own)
    while True:
        farther = pointer[pointer]
        if np.array_equal(farther, pointer):
            return reach[pointer]
        pointer = farther


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted values, each once; faster here than NumPy's own way."""
    values = np.sort(values)
    return values[np.diff(values, prepend=values[:1] - 1) != 0]


def joined(parts: pa.Array, starts: np.ndarray, separator: str = "") -> pa.Array:
    """One value for each run of neighbouring parts, with a separator between them."""
    if separator:
        inner = np.ones(len(parts), bool)
        inner[starts[starts > 0] - 1] = False
        parts = pc.binary_join_element_wise(parts, pc.if_else(pa.array(inner), separator, "").cast(pa.large_string()), NOTHING)
    _, offsets, data = parts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[starts] if len(parts) else np.zeros(len(starts), np.int64)
    return pa.Array.from_buffers(parts.type, len(starts) - 1, [None, pa.py_buffer(bounds), data or pa.py_buffer(b"")])


class AlignedChunks:
    """The distinct chunks of some texts with their tokens, groups and links."""

    def __init__(self, texts: pa.Array, tokenizers: TokenizerPair):
        texts = pc.fill_null(texts, "")
        filled = pc.greater(pc.binary_length(texts), 0)
        spaced = pc.if_else(filled, pc.binary_join_element_wise(" ", texts, ""), "")
        data, bounds = raw_bytes(spaced)
        cuts = distinct(np.concatenate([safe_cuts(data, bounds), bounds]))
        chunks = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data))
        encoded = chunks.dictionary_encode()
        self.used = np.asarray(encoded.indices, dtype=np.int64)
        self.text_starts = np.searchsorted(cuts, bounds)
        words = encoded.dictionary
        self.count = len(words)
        sides = tokenizers.encode(words.to_pylist()) if self.count else [(np.zeros(0, np.int64), np.zeros(1, np.int64))] * 2
        self.valid = np.ones(self.count, bool)
        for (ids, starts), spelled in zip(sides, tokenizers.spelled):
            self.valid &= np.asarray(pc.equal(joined(spelled.take(pa.array(ids)), starts), words.cast(pa.large_binary())))
        sides = [self._of_valid(ids, starts) for ids, starts in sides]
        self.sizes = [np.diff(starts) for _, starts in sides]
        self._align(*[ids for ids, _ in sides], tokenizers.spelled)

    def _of_valid(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.diff(starts) * self.valid
        return ids[ranges(starts[:-1], starts[:-1] + sizes)], np.concatenate([[0], np.cumsum(sizes)])

    def _align(self, a: np.ndarray, b: np.ndarray, spelled: tuple) -> None:
        ends = [np.cumsum(np.asarray(pc.binary_length(s), dtype=np.int64)[ids]) for ids, s in zip((a, b), spelled)]
        label = group_ends(*ends)
        # each side's labels ascend and name the same groups
        of_a, of_b = (np.cumsum(np.diff(x, prepend=-1) != 0) - 1 for x in (label[: len(a)], label[len(a) :]))
        groups = int(of_a.max(initial=-1)) + 1
        in_a, in_b = np.bincount(of_a, minlength=groups), np.bincount(of_b, minlength=groups)
        chunk = np.repeat(np.arange(self.count), self.sizes[0])[np.searchsorted(of_a, np.arange(groups))] if groups else np.zeros(0, np.int64)
        self.groups = np.bincount(chunk, minlength=self.count)
        self.links = np.bincount(chunk, weights=in_a * in_b, minlength=self.count).astype(np.int64)
        self.spelling = self._spelling(a, b, in_a, in_b)
        # equal ids of a group are counted together, so a long run of one token stays small
        (one, times), (two, other_times) = (np.unique(g << PAIR_BITS | ids, return_counts=True) for g, ids in ((of_a, a), (of_b, b)))
        starts = np.searchsorted(two >> PAIR_BITS, np.arange(groups + 1))
        low, high = starts[one >> PAIR_BITS], starts[(one >> PAIR_BITS) + 1]
        first, second = np.repeat(np.arange(len(one)), high - low), ranges(low, high)
        self.pairs = (one[first] & LOW_HALF) << PAIR_BITS | two[second] & LOW_HALF
        self.times = times[first] * other_times[second]
        self.pair_chunk = chunk[one[first] >> PAIR_BITS]
        self.pair_starts = np.searchsorted(self.pair_chunk, np.arange(self.count + 1))

    def _spelling(self, a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> pa.Array:
        """Each chunk's groups as text: ids of both sides with commas, a bar between the sides, semicolons between groups."""
        starts = lambda sizes: np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        sides = [joined(pa.array(ids).cast(pa.large_string()), starts(sizes), ",") for ids, sizes in ((a, in_a), (b, in_b))]
        return joined(pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string())), starts(self.groups), ";")

    def texts(self) -> tuple[np.ndarray, np.ndarray]:
        """Chunks of all texts whose tokens spell them, and the text of each chunk."""
        text = np.repeat(np.arange(len(self.text_starts) - 1), np.diff(self.text_starts))
        wrong = np.bincount(text, weights=~self.valid[self.used], minlength=len(self.text_starts) - 1) > 0
        keep = ~wrong[text]
        return self.used[keep], text[keep]


def count_pairs(docs: DataFrame, files: tuple[str, str], text: str = "text") -> DataFrame:
    """For each pair of token ids that is linked anywhere: ``pair``, and the number of documents that link it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_parts(batch, text):
                chunks = AlignedChunks(part[text], tokenizer_pair(*files))
                used, owner = chunks.texts()
                held = distinct(owner * max(chunks.count, 1) + used)
                owner, used = np.divmod(held, max(chunks.count, 1))
                low, high = chunks.pair_starts[used], chunks.pair_starts[used + 1]
                pairs, number = np.unique(chunks.pairs, return_inverse=True)
                linked = distinct(np.repeat(owner, high - low) * max(len(pairs), 1) + number.ravel()[ranges(low, high)])
                found = np.bincount(linked % max(len(pairs), 1), minlength=len(pairs))
                yield pa.RecordBatch.from_arrays([pa.array(pairs[found > 0]), pa.array(found[found > 0])], names=["pair", "documents"])

    counted = docs.select(text).mapInArrow(count, "pair long, documents long")
    return counted.groupBy("pair").agg(F.sum("documents").alias("documents"))


def align_tokens(docs: DataFrame, rank_file: str, piece_file: str, text: str = "text", frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Add how the tokens of a byte-level tokenizer (A) and a piece tokenizer (B) line up in each text.

    New columns: ``n_a`` and ``n_b``, tokens; ``n_groups``, the parts between
    places where both end a token; ``n_links``, A-B pairs of tokens that share a group;
    ``groups_sha256``, a checksum of all groups' ids; ``n_best``, links whose pair occurs in
    as many documents as any pair of its A id; ``count_sum``, the documents of
    each link's pair, added up. Columns of ``docs`` with these names are replaced.
    """
    spark, files = docs.sparkSession, (rank_file, piece_file)
    counts = stored(count_pairs(docs, files, text), "token-pairs")
    a_id = F.shiftright("pair", PAIR_BITS)
    most = counts.groupBy(a_id.alias("a")).agg(F.max("documents").alias("most"))
    judged = stored(counts.join(most, a_id == most["a"]).select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")), "token-pair-counts")
    # the frequent pairs are those above the lowest power of two that few enough pairs reach
    sizes = sorted(judged.groupBy(F.floor(F.log2("documents")).alias("level")).count().collect(), reverse=True)
    within = [r["level"] for r, total in zip(sizes, np.cumsum([r["count"] for r in sizes])) if total <= frequent]
    border = 1 << min(within) if within else 1 << 62
    table = judged.where(F.col("documents") >= border).orderBy("pair").toArrow()
    known = spark.sparkContext.broadcast([np.asarray(table[c].combine_chunks() if table.num_rows else pa.array([], k)) for c, k in
                                          (("pair", pa.int64()), ("documents", pa.int64()), ("best", pa.int8()))])
    all_known = len(within) == len(sizes)

    new = StructType.fromDDL(f"{DIGEST}, n_best long, count_sum long, rare_pairs array<long>, rare_times array<long>")
    kept = docs.drop(*new.names)
    schema = StructType(kept.schema.fields + new.fields)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_parts(batch, text):
                added = digest(AlignedChunks(part[text], tokenizer_pair(*files)), *known.value)
                yield pa.RecordBatch.from_arrays(part.columns + added, names=schema.names)

    aligned = kept.mapInArrow(align, schema)
    if all_known:
        return aligned.drop("rare_pairs", "rare_times")
    aligned = stored(aligned, "aligned-texts")
    rare = aligned.where(F.size("rare_pairs") > 0).dropDuplicates(["groups_sha256"])  # equal groups have equal links
    rare = rare.select("groups_sha256", F.explode(F.arrays_zip("rare_pairs", "rare_times")).alias("link"))
    rare = rare.select("groups_sha256", F.col("link.rare_pairs").alias("pair"), F.col("link.rare_times").alias("times"))
    sums = rare.join(judged.where(F.col("documents") < border), "pair").groupBy(F.col("groups_sha256").alias("checksum")).agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("documents")).alias("more_count"))
    joined = aligned.join(sums, F.col("groups_sha256") == F.col("checksum"), "left")
    more = lambda c, extra: (F.col(c) + F.coalesce(F.col(extra), F.lit(0))).alias(c)
    return joined.select(*[more(c, {"n_best": "more_best", "count_sum": "more_count"}[c]) if c in ("n_best", "count_sum") else aligned[c]
                           for c in aligned.columns if c not in ("rare_pairs", "rare_times")])


def digest(chunks: AlignedChunks, pairs: np.ndarray, documents: np.ndarray, best: np.ndarray) -> list[pa.Array]:
    """The new columns for the texts behind ``chunks``, and their links whose count isn't among the given ones."""
    used, owner = chunks.texts()
    texts = len(chunks.text_starts) - 1
    place = np.minimum(np.searchsorted(pairs, chunks.pairs), max(len(pairs) - 1, 0))
    known = pairs[place] == chunks.pairs if len(pairs) else np.zeros(len(chunks.pairs), bool)
    place = place[known]
    by_chunk = lambda values: np.bincount(chunks.pair_chunk[known], weights=values, minlength=chunks.count).astype(np.int64)
    links = by_chunk(chunks.times[known] * best[place]) if len(place) else np.zeros(chunks.count, np.int64)
    sums = np.zeros(chunks.count, np.int64)
    np.add.at(sums, chunks.pair_chunk[known], chunks.times[known] * documents[place])
    starts = np.searchsorted(owner, np.arange(texts + 1))
    totals = [np.concatenate([[0], np.cumsum(x[used])]) for x in (*chunks.sizes, chunks.groups, chunks.links, links, sums)]
    n_a, n_b, n_groups, n_links, n_best, count_sum = (pa.array(t[starts[1:]] - t[starts[:-1]], pa.int64()) for t in totals)
    whole = joined(chunks.spelling.take(pa.array(used)), starts, ";")
    sums_of_text = pa.array([hashlib.sha256(s.as_buffer()).hexdigest() if len(s.as_buffer() or b"") else "" for s in whole], pa.string())
    unknown = np.flatnonzero(~known)
    unknown_starts = np.searchsorted(chunks.pair_chunk[unknown], np.arange(chunks.count + 1))
    low, high = unknown_starts[used], unknown_starts[used + 1]
    at = unknown[ranges(low, high)]
    offsets = np.concatenate([[0], np.cumsum(high - low)])[starts]
    rare = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(x[at], pa.int64())) for x in (chunks.pairs, chunks.times)]
    return [n_a, n_b, n_groups, n_links, sums_of_text, n_best, count_sum, *rare]


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    prepare(spark)
    tokenizers = os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, os.path.join(tokenizers, "byte_bpe_50k.tiktoken"), os.path.join(tokenizers, "piece_bpe_32k.model"))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
