"""Context-triggered piecewise hashing of texts.

A hash of the last seven bytes decides where a text is cut, so an edit only
moves the cuts around it. Each piece becomes one of 64 letters. A fingerprint is
``size:letters:letters``: the average piece size, the letters at that size, and
those at twice the size. The size is the smallest with at most 64 pieces, so it
follows the text's length. Fingerprints of the same size, or of one size and its
double, are compared by the edit distance of their letters.

NULL counts as the empty text, whose fingerprint has no letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeshore.llm.batches import raw_bytes, small_parts
from lakeshore.llm.decontamination import ranges

CONTEXT = 7
MOST_PIECES = 64
SMALLEST = 2  # pieces of 4 bytes on average
LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def context_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte a hash of the bytes up to it, and its level: piece sizes up to 2**level end there.

    The first bytes of a text have no full context; they are hashed alone and end no piece.
    """
    hashed = np.zeros(len(data), np.uint32)
    for k in range(CONTEXT):
        hashed[k:] += (data[: len(data) - k].astype(np.uint32) + np.uint32(1)) * np.uint32(pow(0x01000193, k + 1, 1 << 32))
    hashed ^= hashed >> np.uint32(15)
    hashed *= np.uint32(0x2C1B3C6D)
    hashed ^= hashed >> np.uint32(13)
    level = np.bitwise_count((hashed & (~hashed + np.uint32(1))) - np.uint32(1)).astype(np.uint8)
    early = ranges(bounds[:-1], np.minimum(bounds[:-1] + CONTEXT - 1, bounds[1:]))
    hashed[early], level[early] = data[early].astype(np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(7), 0
    return hashed, level


def piece_letters(sums: np.ndarray, ends_piece: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One letter for each piece of each text; the rest after the last cut is a piece, too."""
    filled = bounds[1:] > bounds[:-1]
    ends_piece[bounds[1:][filled] - 1] = True
    ends = np.flatnonzero(ends_piece) + 1
    letters = LETTERS[np.diff(sums[ends], prepend=np.uint32(0)) >> np.uint32(9) & np.uint32(63)]
    offsets = np.searchsorted(ends, bounds, "right").astype(np.int32)
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(letters)))


def fingerprint_texts(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text."""
    data, bounds = raw_bytes(texts)
    hashed, level = context_hashes(data, bounds)
    sums = np.concatenate([[np.uint32(0)], np.cumsum(hashed, dtype=np.uint32)])
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    cuts = np.bincount(text * 33 + level, minlength=33 * len(texts)).reshape(-1, 33)[:, ::-1].cumsum(axis=1)[:, ::-1]
    size = np.maximum((cuts >= MOST_PIECES).sum(axis=1), SMALLEST).astype(np.uint8)
    own = np.repeat(size, np.diff(bounds))
    parts = [piece_letters(sums, level >= own + k, bounds) for k in range(2)]
    return pc.binary_join_element_wise(pa.array(1 << size.astype(np.int64)).cast(pa.string()), *parts, ":")


def with_fingerprints(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints; ``texts`` maps each one to the new column's name."""
    kept = [f for f in docs.schema.fields if f.name not in texts and f.name not in texts.values()]
    schema = StructType(kept + [StructField(name, StringType()) for name in texts.values()])
    first = next(iter(texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_parts(batch, first, 1 << 20):
                made = [fingerprint_texts(part[text]) for text in texts]
                yield pa.RecordBatch.from_arrays([part[f.name] for f in kept] + made, names=schema.names)

    return docs.select(*[f.name for f in kept], *texts).mapInArrow(run, schema)


def likeness(a: str, b: str) -> Column:
    """How alike two fingerprint columns are: 1 for equal letters, 0 for none in place or sizes too far apart."""
    one, other = F.split(a, ":"), F.split(b, ":")
    size, other_size = one[0].cast("long"), other[0].cast("long")

    def alike(x: Column, y: Column) -> Column:
        longest = F.greatest(F.length(x), F.length(y))
        return F.when(longest == 0, 1.0).otherwise(1 - F.levenshtein(x, y) / longest)

    return (
        F.when(size == other_size, alike(one[1], other[1]))
        .when(size == 2 * other_size, alike(one[1], other[2]))
        .when(2 * size == other_size, alike(one[2], other[1]))
        .otherwise(0.0)
    )
