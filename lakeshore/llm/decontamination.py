"""Finding benchmark passages in documents by multi-pattern search.

Patterns are windows of ten consecutive words of a benchmark item; an item with
fewer words is one shorter pattern. The search is Wu and Manber's, over words:
a table tells from the last two words of the current position how far the next
possible match lies, buckets by a hash of the pattern's last words select the
patterns worth comparing, and a word-by-word comparison confirms a match. All
documents of a part advance together, each at its own position.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in
lower case. NULL and empty texts have no words and no matches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.batches import ALPHANUMERIC, add_columns, words_of
from lakeshore.session import prepare
from lakeshore.tables import read_table

WINDOW = 10
# Benchmark text searched for in one pass; a larger benchmark takes more passes.
BLOCK_CHARS = 32_000_000
# Long documents are cut into overlapping lanes that advance side by side.
LANE = 1024


def mix(values: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Hash pairs of word numbers."""
    mixed = (values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ (more.astype(np.uint64) + np.uint64(0x7F4A7C15))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


@dataclass
class PatternTable:
    """Patterns of one length with their shift table and suffix buckets."""

    patterns: np.ndarray  # one row of word numbers for each pattern
    shifts: np.ndarray
    suffixes: np.ndarray  # sorted hashes of the patterns' last words

    @property
    def length(self) -> int:
        return self.patterns.shape[1]

    @classmethod
    def build(cls, patterns: np.ndarray) -> PatternTable:
        length = patterns.shape[1]
        bits = max(12, int(np.ceil(np.log2(patterns.size + 1))) + 2)
        block = min(2, length)
        shifts = np.full(1 << bits, length - block + 1, np.int32)
        for end in range(block - 1, length):
            at = cls.last_words(patterns[:, : end + 1], block) & np.uint64(len(shifts) - 1)
            np.minimum.at(shifts, at.astype(np.int64), length - 1 - end)
        suffixes = cls.last_words(patterns, min(4, length))
        order = np.argsort(suffixes, kind="stable")
        return cls(patterns[order], shifts, suffixes[order])

    @staticmethod
    def last_words(rows: np.ndarray, count: int) -> np.ndarray:
        hashed = np.zeros(len(rows), np.uint64)
        for k in range(count, 0, -1):
            hashed = mix(hashed, rows[:, -k])
        return hashed

    def matches(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last word's place and pattern number of every match within a document."""
        m, block = self.length, min(2, self.length)
        lanes, ends = [], []
        for start, end in zip(starts[:-1], starts[1:]):
            first = np.arange(start + m - 1, end, LANE)
            lanes.append(first)
            ends.append(np.minimum(first + LANE, end))
        at, end = np.concatenate(lanes or [[]]).astype(np.int64), np.concatenate(ends or [[]]).astype(np.int64)
        possible = []
        while len(at):
            hashed = np.zeros(len(at), np.uint64)
            for k in range(block - 1, -1, -1):
                hashed = mix(hashed, words[at - k])
            shift = self.shifts[(hashed & np.uint64(len(self.shifts) - 1)).astype(np.int64)]
            possible.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            on = at < end
            at, end = at[on], end[on]
        at = np.concatenate(possible or [np.zeros(0, np.int64)])
        hashed = np.zeros(len(at), np.uint64)
        for k in range(min(4, m) - 1, -1, -1):
            hashed = mix(hashed, words[at - k])
        low, high = np.searchsorted(self.suffixes, hashed, "left"), np.searchsorted(self.suffixes, hashed, "right")
        at, pattern = np.repeat(at, high - low), ranges(low, high)
        for k in range(m):
            same = words[at - (m - 1 - k)] == self.patterns[pattern, k]
            at, pattern = at[same], pattern[same]
        return at, pattern


def ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The numbers from each ``low`` up to its ``high``, one after the other."""
    sizes = high - low
    return np.repeat(low - np.concatenate([[0], np.cumsum(sizes)[:-1]]) if len(low) else low, sizes) + np.arange(sizes.sum())


class BenchmarkBlock:
    """Search tables for a block of benchmark items."""

    def __init__(self, items: pa.Array, texts: pa.Array, window: int):
        words, starts = words_of(texts, ALPHANUMERIC)
        encoded = words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        numbers = np.asarray(encoded.indices, dtype=np.int64) + 1
        by_length: dict[int, list] = {}
        for item, start, end in zip(items.to_pylist(), starts[:-1], starts[1:]):
            length = min(window, end - start)
            if length and item is not None:
                rows = np.lib.stride_tricks.sliding_window_view(numbers[start:end], length)
                by_length.setdefault(int(length), []).append((np.full(len(rows), item, np.int64), rows))
        self.tables = []
        for parts in by_length.values():
            owners, rows = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
            distinct, which = np.unique(rows, axis=0, return_inverse=True)
            table = PatternTable.build(distinct)
            place = np.unique(table.patterns, axis=0, return_inverse=True)[1].ravel()
            back = np.empty(len(place), np.int64)
            back[place] = np.arange(len(place))
            pairs = np.unique(np.stack([back[which.ravel()], owners]), axis=1)
            first = np.searchsorted(pairs[0], np.arange(len(distinct) + 1))
            self.tables.append((table, first, pairs[1]))

    def search(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words of each text (as starts), which words are hit, and (text, item) pairs."""
        words, starts = words_of(texts, ALPHANUMERIC)
        numbers = np.asarray(pc.fill_null(pc.index_in(words, self.vocabulary), -1), dtype=np.int64) + 1
        edges = np.zeros(len(numbers) + 1, np.int64)
        texts_found, items_found = [], []
        for table, first, owners in self.tables:
            at, pattern = table.matches(numbers, starts)
            np.add.at(edges, at - table.length + 1, 1)
            np.add.at(edges, at + 1, -1)
            text = np.searchsorted(starts, at, "right") - 1
            low, high = first[pattern], first[pattern + 1]
            texts_found.append(np.repeat(text, high - low))
            items_found.append(owners[ranges(low, high)])
        none = [np.zeros(0, np.int64)]
        pairs = np.unique(np.stack([np.concatenate(texts_found or none), np.concatenate(items_found or none)]), axis=1)
        return starts, np.cumsum(edges[:-1]) > 0, pairs[0], pairs[1]


def mark_benchmark_words(docs: DataFrame, items: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Add what each document shares with the benchmark ``items`` (item_id, text).

    New columns: ``n_words``; ``hits``, the runs of words inside matches as
    flat pairs of first word and end; ``hit_items``, the items with a match.
    A benchmark larger than one block is searched for in several passes.
    """
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_CHARS))
    marked = docs.withColumns({"hits": F.array().cast("array<int>"), "hit_items": F.array().cast("array<long>")})
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).select("item_id", "text").toArrow().combine_chunks()
        column = lambda name, kind: pc.cast(rows[name].combine_chunks() if rows.num_rows else pa.array([], kind), kind)
        block = BenchmarkBlock(column("item_id", pa.int64()), column("text", pa.string()), window)
        marked = with_block(marked, block, text)
    return marked


def with_block(docs: DataFrame, block: BenchmarkBlock, text: str) -> DataFrame:
    """Merge one block's matches into ``hits`` and ``hit_items``."""
    earlier = docs.withColumnsRenamed({"hits": "_hits", "hit_items": "_hit_items"})

    def search(part: pa.RecordBatch) -> list:
        starts, hit, texts, items = block.search(part[text])
        runs, found = [], np.split(items, np.searchsorted(texts, np.arange(1, part.num_rows)))
        found = [sorted({*old, *new.tolist()}) for old, new in zip(part["_hit_items"].to_pylist(), found)]
        for old, start, end in zip(part["_hits"].to_pylist(), starts[:-1], starts[1:]):
            own = hit[start:end]
            if old:
                own = own.copy()
                for low, high in zip(old[::2], old[1::2]):
                    own[low:high] = True
            runs.append(np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8))).astype(np.int32))
        return [pa.array(np.diff(starts), pa.int64()), pa.array(runs, pa.list_(pa.int32())), pa.array(found, pa.list_(pa.int64()))]

    return add_columns(earlier, text, "n_words long, hits array<int>, hit_items array<long>", search).drop("_hits", "_hit_items")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: words, words inside benchmark passages, and the items they come from."""
    prepare(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = mark_benchmark_words(docs, read_table(spark, folder, "benchmark"))
    signed = F.transform("hits", lambda place, i: F.when(i % 2 == 1, place).otherwise(-place).cast("long"))
    names = F.array_join(F.array_sort(F.col("hit_items").cast("array<string>")), ",")
    return marked.select(
        "doc_id", "n_words", F.aggregate(signed, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
