"""Removing byte strings that occur more than once in a corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts anywhere
else is removed. Comparing all such strings would move many times the corpus, so
they are sorted out by their anchors. The anchor of a string is the half-length
string in it with the smallest hash. Equal strings have equal anchors, and
neighbouring strings mostly share theirs, so a corpus has few anchors.

1. Anchors are compared. One that occurs once rules out all strings around it.
   If the whole stretch around an anchor occurs elsewhere, all its strings do.
2. Only where stretches share an anchor but differ are strings compared one by
   one; of equal stretches, one stands for all.

Strings are compared by 64-bit hashes. Matches never cross texts. NULL counts as
the empty text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.batches import raw_bytes, small_parts, stored
from lakeshore.llm.decontamination import ranges
from lakeshore.llm.similar_documents import joined, mixed
from lakeshore.session import prepare
from lakeshore.tables import read_table

LENGTH = 200
# Bytes of text whose anchors one task compares, about.
SHARD_BYTES = 60_000_000
LEAST_SHARDS = 64
PLACE_BITS = np.uint64(31)
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


class StringHashes:
    """Hashes of any stretch of a byte array, equal for equal stretches."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, FACTOR, np.uint64)
        powers[0] = 1
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * np.cumprod(powers)[:-1], out=self.sums[1:])
        powers[1:] = INVERSE
        self.back = np.cumprod(powers)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def anchors(data: np.ndarray, bounds: np.ndarray, hashes: StringHashes, length: int) -> tuple[np.ndarray, ...]:
    """For each run of strings with the same anchor: text, first start, last start, and hashes of anchor and stretch."""
    half = length // 2
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    at = np.arange(len(data) - half + 1)
    inner = hashes.of(at, at + half)
    least = sliding_least(inner >> PLACE_BITS << PLACE_BITS | at.astype(np.uint64), length - half + 1)
    anchor = (least & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    room = np.maximum(np.diff(bounds) - length + 1, 0)
    start = ranges(bounds[:-1], bounds[:-1] + room)
    text = np.repeat(np.arange(len(room)), room)
    anchor = anchor[start]
    first = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(text, prepend=-1))
    last = start[np.append(first[1:], len(start)) - 1] if len(first) else none
    text, low, anchor = text[first], start[first], anchor[first]
    return text, low, last, inner[anchor], hashes.of(low, last + length)


def dealt(group: np.ndarray, columns: list[np.ndarray], groups: int, name: str, names: list[str]) -> pa.RecordBatch:
    """One row for each group with the bytes of its values in each column."""
    order = np.argsort(group, kind="stable")
    cuts = np.searchsorted(group[order], np.arange(groups + 1))
    filled = np.flatnonzero(np.diff(cuts))
    packed = [pa.array([c[order[cuts[k] : cuts[k + 1]]].tobytes() for k in filled], pa.binary()) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), *packed], names=[name, *names])


def by_key(keys: np.ndarray, groups: int) -> np.ndarray:
    return (keys.view(np.uint64) % np.uint64(groups)).astype(np.int32)


def compare_anchors(shards: int):
    """Find anchors that occur more than once: ``whole`` if the stretch does, ``sent`` if its strings have to be compared."""

    def run(table: pa.Table) -> pa.Table:
        keys, low, high = (joined(table[c], np.int64) for c in ("keys", "low", "high"))
        anchor, stretch = (joined(table[c], np.uint64) for c in ("anchor", "stretch"))
        order = np.lexsort((low, keys, stretch, anchor))
        keys, low, high, anchor, stretch = keys[order], low[order], high[order], anchor[order], stretch[order]
        same = np.zeros(len(keys), bool)  # copies of a text arrive from several parts
        same[1:] = (keys[1:] == keys[:-1]) & (low[1:] == low[:-1]) & (anchor[1:] == anchor[:-1])
        keys, low, high, anchor, stretch = (x[~same] for x in (keys, low, high, anchor, stretch))
        new_anchor = np.diff(anchor, prepend=anchor[:1] + np.uint64(1)) != 0
        new_stretch = new_anchor | (np.diff(stretch, prepend=stretch[:1] + np.uint64(1)) != 0)
        group, kind = np.cumsum(new_anchor) - 1, np.cumsum(new_stretch) - 1
        whole = np.bincount(kind)[kind] > 1
        sent = new_stretch & (np.bincount(group, weights=new_stretch)[group] > 1)
        keep = whole | sent
        flags = (whole + 2 * sent).astype(np.int64)
        return pa.Table.from_batches([dealt(by_key(keys[keep], shards), [x[keep] for x in (keys, low, high, flags)], shards, "part", ["keys", "low", "high", "flags"])])

    return run


def stretches_by_text(table: pa.Table) -> pa.Table:
    """One row for each text with its stretches."""
    columns = [joined(table[c], np.int64) for c in ("keys", "low", "high", "flags")]
    order = np.lexsort((columns[1], columns[0]))
    keys, low, high, flags = (c[order] for c in columns)
    begin = np.flatnonzero(np.diff(keys, prepend=keys[:1] + 1) != 0)
    offsets = pa.array(np.append(begin, len(keys)), pa.int32())
    return pa.table([pa.array(keys[begin]), *[pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (low, high, flags)]], names=["key", "low", "high", "flags"])


def compare_strings(shards: int):
    """Find the strings that occur in more than one place."""

    def run(table: pa.Table) -> pa.Table:
        strings, keys, start = joined(table["strings"], np.uint64), joined(table["keys"], np.int64), joined(table["starts"], np.int64)
        _, which, found = np.unique(strings, return_inverse=True, return_counts=True)
        keep = found[which] > 1
        return pa.Table.from_batches([dealt(by_key(keys[keep], shards), [keys[keep], start[keep]], shards, "part", ["keys", "starts"])])

    return run


def starts_by_text(table: pa.Table) -> pa.Table:
    keys, starts = joined(table["keys"], np.int64), joined(table["starts"], np.int64)
    order = np.argsort(keys, kind="stable")
    keys, starts = keys[order], starts[order]
    begin = np.flatnonzero(np.diff(keys, prepend=keys[:1] + 1) != 0)
    return pa.table([pa.array(keys[begin]), pa.ListArray.from_arrays(pa.array(np.append(begin, len(keys)), pa.int32()), pa.array(starts))], names=["key", "starts"])


def find_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Texts that share a string with another place: key, text, and ``repeats``, starts of repeated strings as flat pairs of first and last.

    ``docs`` holds key, a hash of the text, and text. Copies of a text count as one here.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(LEAST_SHARDS, int(size // SHARD_BYTES))

    def deal_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_parts(batch, "text"):
                keys = np.asarray(part["key"])
                rows = np.unique(keys, return_index=True)[1]
                part, keys = part.take(pa.array(rows)), keys[rows]
                data, bounds = raw_bytes(part["text"])
                text, low, high, anchor, stretch = anchors(data, bounds, StringHashes(data), length)
                columns = [keys[text], low - bounds[text], high - bounds[text], anchor, stretch]
                yield dealt((anchor % np.uint64(shards)).astype(np.int32), columns, shards, "shard", ["keys", "low", "high", "anchor", "stretch"])

    def deal_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_parts(batch, "text"):
                data, bounds = raw_bytes(part["text"])
                low, high, flags = (np.asarray(part[c].flatten()) for c in ("low", "high", "flags"))
                text = np.repeat(np.arange(part.num_rows), np.asarray(part["low"].value_lengths()))
                sent = flags >= 2
                low, high, text = low[sent], high[sent] + 1, text[sent]
                start, owner = ranges(low, high), np.repeat(text, high - low)
                at = start + bounds[owner]
                strings = StringHashes(data).of(at, at + length)
                yield dealt((strings % np.uint64(shards)).astype(np.int32), [strings, np.asarray(part["key"])[owner], start], shards, "shard", ["strings", "keys", "starts"])

    binary = lambda *names: ", ".join(f"{n} binary" for n in names)
    compared = docs.select("key", "text").mapInArrow(deal_anchors, f"shard int, {binary('keys', 'low', 'high', 'anchor', 'stretch')}")
    compared = compared.groupBy("shard").applyInArrow(compare_anchors(shards), f"part int, {binary('keys', 'low', 'high', 'flags')}")
    lists = "low array<long>, high array<long>, flags array<long>"
    stretches = stored(compared.groupBy("part").applyInArrow(stretches_by_text, f"key long, {lists}"), "stretches")
    some = stored(docs.select("key", "text").join(stretches, "key").dropDuplicates(["key"]), "shared-texts")
    strings = some.mapInArrow(deal_strings, f"shard int, {binary('strings', 'keys', 'starts')}")
    strings = strings.groupBy("shard").applyInArrow(compare_strings(shards), f"part int, {binary('keys', 'starts')}")
    starts = strings.groupBy("part").applyInArrow(starts_by_text, "key long, starts array<long>")
    return some.join(starts, "key", "left")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): n_bytes, n_removed, n_spans and kept_sha256 of what is left."""
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.xxhash64(text, F.octet_length(text)).alias("key"), text.alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, text, low, high, flags, starts in zip(*(batch[c] for c in ("key", "text", "low", "high", "flags", "starts"))):
                data = text.as_py().encode()
                edges = np.zeros(len(data) + 1, np.int64)
                lows, highs = np.asarray(low.values), np.asarray(high.values)
                whole = np.asarray(flags.values) % 2 == 1
                single = np.asarray(starts.values) if starts.is_valid else np.zeros(0, np.int64)
                np.add.at(edges, np.concatenate([lows[whole], single]), 1)
                np.add.at(edges, np.concatenate([highs[whole], single]) + length, -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                spans = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
                out.append((key.as_py(), int(gone.sum()), int(spans), hashlib.sha256(kept).hexdigest()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 4, kinds)], names=["key", "removed", "spans", "kept"])

    found = find_repeats(keyed, length).mapInArrow(cut, "key long, removed long, spans long, kept string")
    sizes = keyed.select("doc_id", "key", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole"))
    copied = sizes.where(F.col("n_bytes") >= length).groupBy("key").count().where("count > 1").select("key", F.lit(True).alias("copied"))
    rows = sizes.join(found, "key", "left").join(copied, "key", "left")
    pick = lambda all_gone, part, untouched: F.when(F.col("copied"), all_gone).otherwise(F.coalesce(part, untouched))
    return rows.select(
        "doc_id", "n_bytes", pick(F.col("n_bytes"), F.col("removed"), F.lit(0)).cast("long").alias("n_removed"),
        pick(F.lit(1), F.col("spans"), F.lit(0)).cast("long").alias("n_spans"), pick(F.sha2(F.lit(""), 256), F.col("kept"), F.col("whole")).alias("kept_sha256"),
    )


def repeated_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the byte strings that occur more than once."""
    prepare(spark)
    return remove_repeats(read_table(spark, folder, "documents"))
