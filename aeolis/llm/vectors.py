"""Reading vectors in Arrow batches, and gathering what the tasks made of them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeolis.sources.storage import stored

#: Vectors that a task works on at a time.
ROWS = 4096


def is_finite(vec: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    bad = F.exists(vec, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vec.isNotNull() & ~bad, F.lit(False))


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of at most ``ROWS`` rows."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def whole_numbers(vectors: pa.Array, dimension: int, scale: int) -> np.ndarray:
    """floor(scale * x) of every entry, one row for each vector; all vectors must have ``dimension`` entries."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (vectors.value_lengths().to_numpy(zero_copy_only=False) != dimension).any():
        raise ValueError(f"vectors must all have {dimension} entries")
    scaled = np.floor(entries * scale)
    if len(scaled) and np.abs(scaled).max() >= 1 << 24:
        raise ValueError(f"vector entries must be below {(1 << 24) / scale:g}")
    return scaled.astype(np.int64).reshape(-1, dimension)


def gathered(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None],
             merge: Callable[[np.ndarray, np.ndarray], np.ndarray], fan: int = 32) -> np.ndarray | None:
    """One array made of all rows: ``work`` makes one of each task's rows, ``merge`` makes one of two.

    At most ``fan`` arrays meet in a task or on the Spark driver, however many tasks there are. Each
    task's array is stored once, so a lost executor costs no second pass over the rows. None if
    no task returned an array.
    """
    def one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = work(batches)
        if made is not None:
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                              "made": pa.array([_packed(made)], pa.binary())})

    def several(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": group["part"].iloc[:1], "made": [_packed(reduce(merge, map(_unpacked, group["made"])))]})

    parts = stored(df.mapInArrow(one, "part int, made binary"), "gathered")
    groups = parts.count()
    while groups > fan:
        groups = -(-groups // fan)
        parts = stored(parts.withColumn("part", F.pmod(F.hash("part"), F.lit(groups))).groupBy("part")
                       .applyInPandas(several, "part int, made binary"), "gathered")
    found = [_unpacked(r.made) for r in parts.orderBy("part").toLocalIterator()]
    return reduce(merge, found) if found else None


def _packed(array: np.ndarray) -> bytes:
    shape = np.array([array.dtype.kind == "f", array.ndim, *array.shape], "<i8")
    return shape.tobytes() + array.astype("<f8" if array.dtype.kind == "f" else "<i8").tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    real, dims = np.frombuffer(packed, "<i8", 2)
    shape = np.frombuffer(packed, "<i8", dims, 16)
    return np.frombuffer(packed, "<f8" if real else "<i8", offset=16 + 8 * dims).reshape(shape)
