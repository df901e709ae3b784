"""Arrow helpers shared by the corpus operators that run Python inside tasks.

Texts are handled a few megabytes at a time, so a task's memory depends on its
longest text and not on the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lakeshore.session import new_location

SLICE_BYTES = 4 << 20

# Byte tables: A-Z become lower case; separators become a space.
_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
SPACED = np.where((_BYTES >= 9) & (_BYTES <= 13), 32, _LOWER).astype(np.uint8)
ALPHANUMERIC = np.where(
    ((_LOWER >= 97) & (_LOWER <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57)) | (_BYTES >= 128), _LOWER, 32
).astype(np.uint8)


def small_parts(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of ``text`` each."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch[text]), 0), dtype=np.int64)
    group = (np.cumsum(sizes) - sizes) // limit
    cuts = np.flatnonzero(np.diff(group)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(sizes)]):
        if end > start:
            yield batch.slice(int(start), int(end - start))


def add_columns(docs: DataFrame, text: str, ddl: str, compute: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """Add the columns in ``ddl``, computed from parts of Arrow batches.

    ``compute`` returns one array for each new column. Columns of ``docs`` that
    have the name of a new column are replaced.
    """
    new = StructType.fromDDL(ddl)
    kept = docs.drop(*new.names)
    schema = StructType(kept.schema.fields + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_parts(batch, text):
                yield pa.RecordBatch.from_arrays(part.columns + [pa.array(x) for x in compute(part)], names=schema.names)

    return kept.mapInArrow(run, schema)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each text starts; NULL counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def words_of(texts: pa.Array, table: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts after mapping bytes by ``table``, and where each text's words start."""
    data, bounds = raw_bytes(texts)
    mapped = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds), pa.py_buffer(table[data]))
    lists = pc.split_pattern(mapped, " ")
    words = lists.flatten()
    filled = np.asarray(pc.greater(pc.binary_length(words), 0))
    starts = np.concatenate([[0], np.cumsum(filled)])[np.asarray(lists.offsets) - lists.offsets[0].as_py()]
    return words.filter(pa.array(filled)), starts


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back."""
    path = new_location(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
