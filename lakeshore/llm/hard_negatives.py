"""Mining hard negatives: rows of another label that are almost as close to an anchor as its positives.

Scores are exact integer inner products of vectors whose components are rounded
down after scaling. They are computed for two rows at once: the components of both,
raised to be positive, are put side by side into one wide integer, which is
multiplied once with the anchor's component. A 53-bit integer fits into a double, so
the sums of these products are a plain matrix product, and its result holds both
scores in separate bits.

Anchors are taken a bounded block at a time and compared with all rows. Each task
keeps only the best rows of every anchor. The first pass over the rows finds each
anchor's positives, the second one the negatives below each positive.

Rows with a NULL label, a NULL vector, or a NULL or non-finite component take no
part. A missing component of a shorter vector counts as 0. Equal scores are ordered by
identifier. Repeated rows are rows of their own, but a row never has one with its own
identifier as its positive.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.batches import stored
from lakeshore.llm.decontamination import ranges

# Anchors that are compared with all rows in one pass, and rows of one matrix product.
ANCHORS_IN_BLOCK = 16_384
ANCHORS_AT_ONCE = 128
EXACT_BITS = 53
LOWEST = -(2.0**62)


def components(vectors: pa.Array, width: int, scale: float) -> np.ndarray:
    """The scaled vectors as a matrix of whole numbers."""
    sizes = np.asarray(vectors.value_lengths(), dtype=np.int64)
    out = np.zeros((len(vectors), width))
    out[np.repeat(np.arange(len(sizes)), sizes), ranges(np.zeros(len(sizes), np.int64), sizes)] = np.floor(
        np.asarray(vectors.flatten(), dtype=np.float64) * scale
    )
    return out


class PackedRows:
    """Rows packed two by two for exact products with any anchor of a block."""

    def __init__(self, rows: np.ndarray, least: float, bits: int):
        self.count, self.least, self.field = len(rows), least, 2.0**bits
        raised = rows - least
        half = -(-len(rows) // 2)
        self.packed = raised[:half].copy()
        self.packed[: len(rows) - half] += raised[half:] * self.field

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Inner products, one line for each anchor."""
        both = anchors @ self.packed.T
        high = np.rint(both / self.field)
        both -= high * self.field
        out = np.concatenate([both, high], axis=1)[:, : self.count]
        out += self.least * anchors.sum(axis=1)[:, None]
        return out


def field_bits(anchors: np.ndarray, least: float, greatest: float) -> int:
    """Bits that hold any product of an anchor with a raised row, and its sign."""
    bound = float(np.abs(anchors).sum(axis=1).max(initial=0)) * (greatest - least)
    bits = math.ceil(math.log2(bound + 1)) + 2
    if 2 * bits > EXACT_BITS:
        raise ValueError("the vectors' components are too large for exact scores; use a smaller scale")
    return bits


class Best:
    """The best ``count`` rows of each query seen so far: greatest score, then smallest identifier."""

    def __init__(self, queries: int, count: int):
        self.count = count
        self.query, self.score, self.row = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        self.least = np.full(queries, LOWEST)  # a row below this score can't be among the best

    def add(self, query: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        if not len(query):
            return
        query, score, row = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.row, row)))
        order = np.lexsort((row, -score, query))
        query, score, row = query[order], score[order], row[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        keep = rank < self.count
        self.query, self.score, self.row = query[keep], score[keep], row[keep]
        full = rank == self.count - 1
        self.least[query[full]] = score[full]

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(self.query), pa.array(self.score.astype(np.int64)), pa.array(self.row)], names=["query", "score", "row_id"]
        )


def without_copies(labels: np.ndarray, rows: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Rows that matter: of rows with the same label and vector, those with the smallest identifiers."""
    whole = np.ascontiguousarray(np.column_stack([labels.astype(np.float64), rows]) + 0.0)  # turns -0 into 0
    kind = np.unique(whole.view(np.dtype((np.void, whole.dtype.itemsize * whole.shape[1]))).ravel(), return_inverse=True)[1].ravel()
    order = np.lexsort((ids, kind))
    rank = np.arange(len(order)) - np.searchsorted(kind[order], kind[order])
    return order[rank < count]


class AnchorBlock:
    """A block of anchors and the two searches over all rows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, least: float, greatest: float, scale: float):
        self.ids, self.labels, self.vectors, self.scale = ids, labels, vectors, scale
        self.least, self.bits = least, field_bits(vectors, least, greatest)

    def read(self, batch: pa.RecordBatch, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, labels = np.asarray(batch["row_id"]), np.asarray(batch["label"])
        rows = components(batch["vector"], self.vectors.shape[1], self.scale)
        keep = without_copies(labels, rows, ids, count)
        return ids[keep], labels[keep], rows[keep]

    def positives(self, batches: Iterator[pa.RecordBatch], count: int) -> pa.RecordBatch:
        best = Best(len(self.ids), count)
        for batch in batches:
            ids, labels, rows = self.read(batch, count + 1)
            for label in np.intersect1d(labels, self.labels):
                own = np.flatnonzero(labels == label)
                packed = PackedRows(rows[own], self.least, self.bits)
                anchors = np.flatnonzero(self.labels == label)
                for part in np.split(anchors, range(ANCHORS_AT_ONCE, len(anchors), ANCHORS_AT_ONCE)):
                    scores = packed.scores(self.vectors[part])
                    scores[self.ids[part][:, None] == ids[own]] = LOWEST
                    if len(own) > count:  # leaves few rows of the first batches to sort
                        np.maximum.at(best.least, part, np.partition(scores, -count, axis=1)[:, -count])
                    line, column = np.nonzero((scores >= best.least[part][:, None]) & (scores > LOWEST))
                    best.add(part[line], scores[line, column], ids[own][column])
        return best.batch()

    def negatives(self, batches: Iterator[pa.RecordBatch], limits: np.ndarray, count: int, low: int, high: int) -> pa.RecordBatch:
        """Best rows of other labels for each anchor and positive; ``limits`` are the positives' scores, NaN for none."""
        width = limits.shape[1]
        best = Best(limits.size, count)
        lower, upper = np.ceil(limits * low / 100), np.floor(limits * high / 100)
        for batch in batches:
            ids, labels, rows = self.read(batch, count)
            packed = PackedRows(rows, self.least, self.bits)
            for start in range(0, len(self.ids), ANCHORS_AT_ONCE):
                part = slice(start, start + ANCHORS_AT_ONCE)
                scores = packed.scores(self.vectors[part])
                least = np.fmax(lower[part], best.least.reshape(limits.shape)[part])
                bottom = np.where(np.isnan(limits[part]), np.inf, least).min(axis=1)
                top = np.where(np.isnan(limits[part]), -np.inf, upper[part]).max(axis=1)
                line, column = np.nonzero((scores >= bottom[:, None]) & (scores <= top[:, None]))
                other = labels[column] != self.labels[part][line]
                line, column = line[other], column[other]
                found = scores[line, column]
                fits, place = np.nonzero((found[:, None] >= least[line]) & (found[:, None] <= upper[part][line]))
                best.add((start + line[fits]) * width + place, found[fits], ids[column[fits]])
        return best.batch()


def best_of_all(found: DataFrame, count: int) -> DataFrame:
    """The best rows of each query over all tasks, with their rank."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                        scale: float = 256.0) -> DataFrame:
    """For each anchor and positive, the closest rows of another label whose score lies between two shares of the positive's.

    ``rows`` holds vec_id, embedding and label; other columns are ignored. Anchors
    are rows for which ``is_anchor`` is true, and their positives the closest rows of
    their label. ``low`` and ``high`` are percentages. Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.
    """
    spark = rows.sparkSession
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    named = [F.col("vec_id").cast("long").alias("row_id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector")]
    least, greatest, width, anchors = usable.agg(
        F.min(F.array_min("embedding")), F.max(F.array_max("embedding")), F.max(F.size("embedding")), F.count(F.when(is_anchor, 1)),
    ).first()
    least, greatest = math.floor(min(least or 0, 0) * scale), math.floor(max(greatest or 0, 0) * scale)
    blocks = stored(usable.where(is_anchor).select(named).repartition(max(1, math.ceil(anchors / ANCHORS_IN_BLOCK))), "anchors")
    usable = usable.select(named)
    results = [
        mine_block(usable, spark.read.schema(blocks.schema).parquet(file), (least, greatest, width or 0, scale), positives, negatives, low, high)
        for file in (sorted(blocks.inputFiles()) if anchors else [])
    ]
    empty = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.unionByName, results or [empty])


def mine_block(rows: DataFrame, anchors: DataFrame, kind: tuple, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    """The result for one block of anchors, stored in the cluster's shared folder."""
    least, greatest, width, scale = kind
    spark = rows.sparkSession
    table = anchors.toArrow().combine_chunks()
    vectors = table["vector"].combine_chunks() if table.num_rows else pa.array([], pa.list_(pa.float32()))
    ids, labels = np.asarray(table["row_id"]), np.asarray(table["label"])
    block = spark.sparkContext.broadcast(AnchorBlock(ids, labels, components(vectors, width, scale), least, greatest, scale))
    schema = "query long, score long, row_id long"
    found = best_of_all(rows.mapInArrow(lambda batches: iter([block.value.positives(batches, positives)]), schema), positives)
    close = found.toArrow()  # at most ``positives`` rows for each anchor of the block
    query, place = np.asarray(close["query"]), np.asarray(close["rank"]) - 1
    limits = np.full((len(ids), positives), np.nan)
    limits[query, place] = np.asarray(close["score"])
    chosen = spark.createDataFrame(pa.table({
        "query": query * positives + place, "anchor_id": ids[query], "positive_id": close["row_id"], "positive_score": close["score"],
    }))
    found = best_of_all(rows.mapInArrow(lambda batches: iter([block.value.negatives(batches, limits, negatives, low, high)]), schema), negatives)
    return stored(
        found.join(chosen, "query").select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("row_id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"),
        ), "hard-negatives")
