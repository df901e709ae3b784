"""Grouping documents whose sets of word n-grams have a high Jaccard similarity.

The global order of n-grams is partitioned vertically: it is cut into fragments
by n-gram hash, and each fragment gets its part of every document's set.

1. A fragment counts in how many different sets each of its n-grams occurs.
   N-grams of a single set can't add to an overlap and go no further.
2. Each set puts its shared n-grams in order, rarest first. Similar sets must
   have one in common near the front, where few sets meet; most have none.
3. Sets that meet are compared: overlaps are counted in each band of fragments
   separately and summed for each pair.

Equal sets are one class and are compared once. Where many similar sets meet,
all are first compared with the one that has the fewest n-grams of its own;
pairs that this already puts into one component need no comparison.

Sets are compared by n-gram hashes. Two n-grams of a pair of sets are mistaken
for each other about once in 2**38 combinations, whatever the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.batches import SPACED, add_columns, small_parts, stored, words_of
from lakeshore.llm.components import component_labels
from lakeshore.llm.decontamination import ranges
from lakeshore.session import prepare
from lakeshore.tables import read_table

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 85
# N-grams that one fragment's task holds, about.
FRAGMENT_NGRAMS = 2_000_000
LEAST_FRAGMENTS = 64
BANDS = 4
HASH_BITS = 52
TEXTS_AT_ONCE = 1 << (64 - HASH_BITS)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles as sorted hashes, where they start, and a key of each set.

    Equal sets have equal keys. A text with fewer than ``size`` words has its
    whole word sequence as one shingle.
    """
    grams, sizes, keys = [], [], []
    for first in range(0, len(texts), TEXTS_AT_ONCE):
        some = texts.slice(first, TEXTS_AT_ONCE)
        words, starts = words_of(some, SPACED)
        encoded = words.dictionary_encode()
        names = pd.util.hash_array(encoded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
        hashed = np.append(names[np.asarray(encoded.indices)], np.zeros(size, np.uint64)).astype(np.uint64)
        lengths = np.diff(starts)
        counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
        at = ranges(starts[:-1], starts[:-1] + counts)
        left = np.repeat(lengths, counts)  # a short text's shingle ends with the text
        combined = np.zeros(len(at), np.uint64)
        for k in range(size):
            combined = np.where(k < left, mixed(combined + hashed[at + k]), combined)
        owner = np.repeat(np.arange(len(some), dtype=np.uint64), counts) << np.uint64(HASH_BITS)
        distinct = np.unique(owner | (combined >> np.uint64(64 - HASH_BITS)))
        count = np.bincount((distinct >> np.uint64(HASH_BITS)).astype(np.int64), minlength=len(some))
        gram = distinct & np.uint64((1 << HASH_BITS) - 1)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(gram), dtype=np.uint64)])
        ends = np.cumsum(count)
        grams.append(gram)
        sizes.append(count)
        keys.append(mixed(sums[ends] - sums[ends - count] + count.astype(np.uint64)).view(np.int64))
    none = [np.zeros(0, np.int64)]
    return np.concatenate(grams or none), np.concatenate([[0], np.cumsum(np.concatenate(sizes or none))]), np.concatenate(keys or none)


def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers in all binary values of a column."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def fragment_blocks(docs: DataFrame, text: str, size: int, fragments: int) -> DataFrame:
    """Every set's n-grams by fragment, packed into one row for each fragment and part of a batch."""
    bits = fragments.bit_length() - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_parts(batch, text):
                grams, starts, keys = shingle_sets(part[text], size)
                _, first = np.unique(keys, return_index=True)  # a copy adds nothing
                counts = np.diff(starts)[first]
                grams, owner = grams[ranges(starts[first], starts[first] + counts)], np.repeat(np.arange(len(first)), counts)
                fragment = (grams >> np.uint64(HASH_BITS - bits)).astype(np.int64)
                order = np.argsort(fragment.astype(np.uint16) if bits <= 16 else fragment, kind="stable")
                fragment, owner, grams = fragment[order], owner[order], grams[order].astype(np.uint32)
                cuts = np.searchsorted(fragment, np.arange(fragments + 1))
                rows = []
                for k in np.flatnonzero(np.diff(cuts)):
                    own = owner[cuts[k] : cuts[k + 1]]
                    begin = np.flatnonzero(np.diff(own, prepend=-1))
                    sets = own[begin]
                    rows.append((int(k), keys[first][sets].tobytes(), counts[sets].astype(np.int32).tobytes(),
                                 np.diff(begin, append=len(own)).astype(np.int32).tobytes(), grams[cuts[k] : cuts[k + 1]].tobytes()))
                columns = list(zip(*rows)) or [[]] * 5
                kinds = [pa.int32()] + [pa.binary()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["fragment", "keys", "sizes", "counts", "grams"])

    return docs.select(text).mapInArrow(run, "fragment int, keys binary, sizes binary, counts binary, grams binary")


def shared_in_fragment(fragments: int):
    """Keep the n-grams that several sets have, with the number of sets, dealt out again by set."""

    def run(table: pa.Table) -> pa.Table:
        fragment = table["fragment"][0].as_py()
        keys, sizes, counts = joined(table["keys"], np.int64), joined(table["sizes"], np.int32), joined(table["counts"], np.int32)
        grams = joined(table["grams"], np.uint32)
        once = np.zeros(len(keys), bool)
        once[np.unique(keys, return_index=True)[1]] = True
        keep = np.repeat(once, counts)
        owner, grams = np.repeat(np.arange(len(keys)), counts)[keep], grams[keep]
        _, which, found = np.unique(grams, return_inverse=True, return_counts=True)
        shared = found[which] > 1
        owner, grams, found = owner[shared], grams[shared].astype(np.int64) | fragment << 32, found[which][shared]
        shard = (keys[owner].view(np.uint64) % np.uint64(fragments)).astype(np.int32)
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(fragments + 1))
        rows = [(int(k), *(x[order[cuts[k] : cuts[k + 1]]].astype(t).tobytes() for x, t in (
            (keys[owner], np.int64), (sizes[owner], np.int32), (grams, np.int64), (found, np.int32)))) for k in np.flatnonzero(np.diff(cuts))]
        columns = list(zip(*rows)) or [[]] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.int32()] + [pa.binary()] * 4)], names=["shard", "keys", "sizes", "grams", "found"])

    return run


def ordered_sets(percent: int):
    """Put each set's shared n-grams in order and drop sets that can't be similar to any other.

    ``own`` n-grams come first in every set. A set similar to another has a
    shared one among its first ``front``.
    """

    def run(table: pa.Table) -> pa.Table:
        keys, sizes = joined(table["keys"], np.int64), joined(table["sizes"], np.int32).astype(np.int64)
        grams, found = joined(table["grams"], np.int64), joined(table["found"], np.int32)
        order = np.lexsort((grams, found, keys))
        keys, sizes, grams = keys[order], sizes[order], grams[order]
        begin = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        shared, size = np.diff(begin, append=len(keys)), sizes[begin]
        front = size - -(-percent * size // 100) + 1
        near = size - shared < front
        begin, shared = begin[near], shared[near]
        offsets = np.concatenate([[0], np.cumsum(shared)])
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(grams[ranges(begin, begin + shared)]))
        return pa.table([pa.array(keys[begin]), pa.array(size[near]), pa.array(size[near] - shared), pa.array(front[near]), lists], names=["key", "size", "own", "front", "grams"])

    return run


def may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether two sets that meet at a place of each can be similar, judged by sizes and places."""
    size_a, size_b, at_a, at_b = (F.col(f"{x}.{c}") for c in ("size", "at") for x in (a, b))
    most = F.least(size_a - at_a, size_b - at_b)
    return (100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b)) & (
        (100 + percent) * most >= percent * (size_a + size_b)
    )


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs (a, b) of set keys that are similar: partial overlaps by band, summed for each pair."""
    cut = F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.struct(
        k.alias("band"), F.filter("grams", lambda g: F.shiftright(g, 32) % BANDS == k).alias("grams"))))
    parts = sets.select("key", "size", cut.alias("part")).select("key", "size", "part.*")
    left = parts.select(F.col("key").alias("a"), "band", F.col("size").alias("size_a"), F.col("grams").alias("grams_a"))
    right = parts.select(F.col("key").alias("b"), "band", F.col("size").alias("size_b"), F.col("grams").alias("grams_b"))
    overlaps = pairs.join(left, "a").join(right, ["b", "band"]).groupBy("a", "b").agg(
        F.sum(F.size(F.array_intersect("grams_a", "grams_b"))).alias("both"), F.first("size_a").alias("size_a"), F.first("size_b").alias("size_b"))
    return overlaps.where((100 + percent) * F.col("both") >= percent * (F.col("size_a") + F.col("size_b"))).select("a", "b")


def linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """(node, root) for all sets that are similar to another one."""
    places = sets.select("key", "size", F.posexplode(F.slice("grams", 1, F.col("front") - F.col("own"))).alias("at", "gram"), "own")
    places = places.select("gram", "key", "size", (F.col("at") + F.col("own")).alias("at"))
    order = F.struct("at", "key", "size")
    centres = places.groupBy("gram").agg(F.min(order).alias("c"), F.count("*").alias("n")).where("n > 1").select("gram", "c.*")
    met = places.alias("x").join(centres.alias("y"), "gram").where((F.col("x.key") != F.col("y.key")) & may_be_similar("x", "y", percent))
    pairs = met.select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct()
    first = stored(similar_pairs(pairs, sets, percent), "pairs")
    labels = component_labels(first)

    known = places.join(labels, places["key"] == labels["node"], "left").select("gram", "key", "size", "at", F.coalesce("root", "key").alias("root"))
    mixed_grams = known.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("gram")
    open_places = stored(known.join(mixed_grams, "gram", "left_semi"), "places")
    met = open_places.alias("x").join(open_places.alias("y"), "gram").where(
        (F.col("x.key") < F.col("y.key")) & (F.col("x.root") != F.col("y.root")) & may_be_similar("x", "y", percent))
    pairs = met.select(F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct()
    return component_labels(first.union(similar_pairs(pairs, sets, percent)))


def group_similar(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Add ``n_shingles``, ``set_key`` and ``component_id`` to ``docs`` (doc_id, text and others).

    Two documents are linked when their shingle sets' intersection is at least
    ``percent`` of their union; ``component_id`` is the smallest doc_id that a
    chain of links reaches. A document without words is linked with nothing.
    """

    def describe(part: pa.RecordBatch) -> list:
        _, starts, keys = shingle_sets(part[text], words)
        return [np.diff(starts), keys]

    described = stored(add_columns(docs.select("doc_id", text), text, "n_shingles long, set_key long", describe).drop(text), "sets")
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    fragments = max(LEAST_FRAGMENTS, 1 << (total // FRAGMENT_NGRAMS).bit_length())
    binary = "keys binary, sizes binary, grams binary, found binary"
    shared = fragment_blocks(docs, text, words, fragments).groupBy("fragment").applyInArrow(shared_in_fragment(fragments), f"shard int, {binary}")
    sets = stored(shared.groupBy("shard").applyInArrow(ordered_sets(percent), "key long, size long, own long, front long, grams array<long>"), "shared")

    labels = linked_sets(sets, percent)
    classes = described.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("least"))
    rooted = classes.join(labels, classes["set_key"] == labels["node"], "left").select("set_key", "least", F.coalesce("root", "set_key").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component"))
    components = rooted.join(least, "root").select("set_key", "component")
    own = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return described.join(components, "set_key", "left").select("doc_id", "n_shingles", "set_key", own.alias("component_id"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of shingles and the group of similar documents it belongs to."""
    prepare(spark)
    return group_similar(read_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")
