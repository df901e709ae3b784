"""Packing tokenized documents into sequences of a fixed capacity.

Documents longer than the capacity are cut into full pieces and a rest. Pieces
are then planned by length alone, so planning costs the same for any number of
documents: from the longest down, a piece's gap is filled exactly by one, two
or three other lengths that add up to it, as long as all of them are available,
and what remains goes to the fullest open sequence that still has room.

Every document ends with ``END_ID``. NULL and empty texts are one such token.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.batches import small_parts, stored
from lakeshore.llm.decontamination import ranges
from lakeshore.session import prepare
from lakeshore.tables import read_table

CAPACITY = 4096
END_ID = 1
# Distinct words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
# Pieces of one length that are numbered in the same task.
NUMBERED_TOGETHER = 200_000

# Letters and then ASCII marks without the apostrophe: the tokenizer always
# separates the two, so they can be looked up on their own. The dotted capital
# I is left out, since its lower case form ends with a combining mark.
WORD_AND_MARKS = r'^(?P<word>[^\PL\x{130}]+)(?P<marks>[!-&(-/:-@\[-`{-~]*)$'


class WordIds:
    """Token ids of white-space separated chunks, remembered between batches."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {"": 0}
        self.lengths, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def numbers(self, words: list[str]) -> np.ndarray:
        """Numbers of the words in ``lengths``, tokenizing those not seen yet."""
        new = [w for w in words if w not in self.known]
        if new:
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            self.known.update(zip(new, range(len(self.lengths), len(self.lengths) + len(new))))
            self.lengths = np.concatenate([self.lengths, np.fromiter(map(len, encoded), np.int64, len(encoded))])
            self.ids = np.concatenate([self.ids, np.fromiter((i for e in encoded for i in e), np.uint32)])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text's ids start."""
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        chunks = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        encoded = chunks.flatten().dictionary_encode()
        parts = pc.extract_regex(encoded.dictionary, WORD_AND_MARKS)
        whole = pc.is_null(parts)
        first = pc.if_else(whole, encoded.dictionary, pc.struct_field(parts, "word"))
        marks = pc.fill_null(pc.if_else(whole, "", pc.struct_field(parts, "marks")), "")
        both = pa.concat_arrays([first, marks]).dictionary_encode()
        numbers = self.numbers(both.dictionary.to_pylist())[np.asarray(both.indices)].reshape(2, -1)
        used = numbers.T[np.asarray(encoded.indices)].ravel()
        lengths, ends = self.lengths[used], np.cumsum(self.lengths)[used]
        starts = np.concatenate([[0], np.cumsum(lengths)])
        bounds = np.asarray(chunks.offsets, dtype=np.int64) - chunks.offsets[0].as_py()
        return self.ids[ranges(ends - lengths, ends)], starts[2 * bounds]


@lru_cache(maxsize=1)
def word_ids(tokenizer_file: str) -> WordIds:
    """One table of known words for each Python worker."""
    return WordIds(tokenizer_file)


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and cut them into pieces of at most ``capacity`` tokens.

    Returns doc_id, piece, start, length and ids_crc32, the checksum of the
    piece's ids as little-endian 32-bit numbers; with ``with_ids`` also ``ids``.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer_file)
        for batch in batches:
            for part in small_parts(batch, "text"):
                ids, starts = encoder.encode(part["text"])
                rows, pieces, begins, lengths, sums, kept = [], [], [], [], [], []
                for row, (low, high) in enumerate(zip(starts[:-1], starts[1:])):
                    own = np.append(ids[low:high], END_ID).astype("<u4")
                    for start in range(0, len(own), capacity):
                        piece = own[start : start + capacity]
                        rows.append(row)
                        pieces.append(start // capacity)
                        begins.append(start)
                        lengths.append(len(piece))
                        sums.append(zlib.crc32(piece.tobytes()))
                        if with_ids:
                            kept.append(piece.astype(np.int32))
                columns = [part["doc_id"].take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32())]
                columns += [pa.array(x, pa.int64()) for x in (begins, lengths, sums)]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(kept, pa.list_(pa.int32()))] * with_ids, names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    ids = ", ids array<int>" if with_ids else ""
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long{ids}"
    )


class Plan:
    """Places for pieces, planned from the number of pieces of each length.

    ``runs`` holds rows (length, first, count, sequence, offset): the pieces of
    this length numbered from ``first`` go to ``count`` sequences in a row.
    """

    def __init__(self, counts: np.ndarray):
        self.left = counts.astype(np.int64).copy()  # by length, 0 to capacity
        self.used = np.zeros_like(self.left)
        self.capacity = len(counts) - 1
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.fill_exactly()
        self.fill_rest()

    def put(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.runs.append((length, int(self.used[length]), count, sequence, offset))
        self.used[length] += count
        self.left[length] -= count

    def put_together(self, lengths: list[int]) -> None:
        """Open as many sequences of these lengths as the available pieces allow."""
        count = int(min(self.left[x] // lengths.count(x) for x in lengths))
        offset = 0
        for length in lengths:
            self.put(length, count, self.sequences, offset)
            offset += length
        self.sequences += count

    def pair(self, total: int) -> list[int]:
        """Two available lengths that add up to ``total``, the larger one as large as possible."""
        small = np.arange(1, total // 2 + 1)
        enough = (self.left[small] > 0) & (self.left[total - small] > (small == total - small))
        return [int(total - small[enough][0]), int(small[enough][0])] if enough.any() else []

    def complement(self, gap: int) -> list[int]:
        """One, two or three available lengths that fill ``gap`` exactly."""
        if self.left[gap] > 0:
            return [gap]
        if found := self.pair(gap):
            return found
        for largest in np.flatnonzero(self.left[: gap - 1] > 0)[::-1]:
            if 3 * largest < gap:
                break
            self.left[largest] -= 1
            found = self.pair(int(gap - largest))
            self.left[largest] += 1
            if found:
                return [int(largest), *found]
        return []

    def fill_exactly(self) -> None:
        if self.left[self.capacity]:
            self.put_together([self.capacity])
        for length in range(self.capacity - 1, 0, -1):
            while self.left[length] > 0:
                self.left[length] -= 1
                found = self.complement(self.capacity - length)
                self.left[length] += 1
                if not found:
                    break
                self.put_together([length, *found])

    def fill_rest(self) -> None:
        """Best fit by falling length; sequences with equal gaps are handled together."""
        rooms: list[list[tuple[int, int]]] = [[] for _ in range(self.capacity + 1)]  # by gap: (first sequence, count)
        for length in range(self.capacity, 0, -1):
            while self.left[length] > 0:
                gap = next((g for g in range(length, self.capacity) if rooms[g]), self.capacity)
                if gap == self.capacity:
                    rooms[gap].append((self.sequences, int(self.left[length])))
                    fresh = True
                else:
                    fresh = False
                first, count = rooms[gap].pop()
                each = min(gap // length, int(self.left[length]))
                many = min(count, int(self.left[length]) // each)
                for k in range(each):
                    self.put(length, many, first, self.capacity - gap + k * length)
                if fresh:
                    self.sequences += many
                elif many < count:
                    rooms[gap].append((first + many, count - many))
                if gap > each * length:
                    rooms[gap - each * length].append((first, many))


def numbered_by_length(pieces: DataFrame, total: int) -> DataFrame:
    """Add ``number``, counting the pieces of each length from 0.

    A common length is numbered in several groups at once, each of which starts
    after the pieces of the groups before it.
    """
    groups = 1 + total // NUMBERED_TOGETHER
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("_size"))
    offsets = sizes.select("length", "_group", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32")
    return (
        grouped.withColumn("_place", F.row_number().over(within) - 1)
        .join(offsets, ["length", "_group"])
        .withColumn("number", F.col("_before") + F.col("_place"))
        .drop("_group", "_before", "_place")
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and its gapless ``offset`` there.

    ``pieces`` must give the same rows each time it is read, as a stored table does.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[length] = count
    runs = np.array(sorted(Plan(counts).runs) or np.zeros((0, 5)), np.int64).reshape(-1, 5)
    keys = runs[:, 0] << 48 | runs[:, 1]
    numbered = numbered_by_length(pieces, int(counts.sum()))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in numbered.drop("number").schema)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (np.asarray(batch[c], dtype=np.int64) for c in ("length", "number"))
            run = runs[np.searchsorted(keys, length << 48 | number, "right") - 1]
            columns = [batch[c] for c in batch.schema.names if c != "number"]
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array(run[:, 3] + number - run[:, 1]), pa.array(run[:, 4])],
                names=[c for c in batch.schema.names if c != "number"] + ["sequence_id", "offset"],
            )

    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and pack ``docs`` (doc_id, text)."""
    return pack_pieces(stored(cut_documents(docs, tokenizer_file, capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a sequence of 4,096 tokens.

    The tokenizer is ``word_bpe_49k.json`` in the folder that the environment
    variable TOKENIZER_DIR names, unless another file is given.
    """
    prepare(spark)
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_table(spark, folder, "documents"), path)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
