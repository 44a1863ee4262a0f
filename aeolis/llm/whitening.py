"""Whitening vectors: uncorrelated components of variance one, along the directions of most variance.

Each task reduces its centred rows to one small triangle by QR, block by block, and the triangles are
reduced to one the same way; it has the singular values and right singular vectors of the whole table. The
covariance matrix, which would square the rounding errors, is never formed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from aeolis.llm.bidiagonal import principal_directions
from aeolis.llm.vectors import gathered, is_finite, slices, whole_numbers
from aeolis.sources.storage import stored

_LONG_MAX = (1 << 63) - 1


@dataclass
class Whitening:
    """What the fit found: rows ``n``, ``sums`` of the scaled entries, and for each component its ``variance``,
    its share of all variance (``explained``) and its direction (a column of ``directions``)."""

    n: int
    sums: np.ndarray
    variance: np.ndarray
    explained: np.ndarray
    directions: np.ndarray
    scale: int
    offset: int

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """n times each row's distance from the mean, in whole numbers."""
        return x * self.n - self.sums


def _triangle(rows: np.ndarray) -> np.ndarray:
    """The triangle of a QR factorisation, filled up with zeros to a square."""
    r = np.linalg.qr(rows, mode="r")
    return np.concatenate([r, np.zeros((rows.shape[1] - len(r), rows.shape[1]))])


def fit_whitening(df: DataFrame, vec_col: str = "embedding", components: int = 8, scale: int = 1024,
                  offset: int = 100_000) -> Whitening | None:
    """Learn up to ``components`` directions from all rows, whose entries become floor(scale * x) + offset.

    Rows whose vector is null or has a null or non-finite entry are left out; with no other row there is
    no result. Directions without any variance are not returned.
    """
    vectors = df.where(is_finite(F.col(vec_col))).select(F.col(vec_col).alias("vec"))
    first = vectors.select(F.size("vec").alias("size")).first()
    if first is None:
        return None
    dimension = first["size"]

    def total(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        found = [np.append((whole_numbers(b.column(0), dimension, scale) + offset).sum(axis=0), b.num_rows) for b in slices(batches)]
        return np.sum(found, axis=0) if found else None

    *sums, n = gathered(vectors, total, np.add).tolist()
    fit = Whitening(n, np.array(sums, np.int64), np.zeros(0), np.zeros(0), np.zeros((dimension, 0)), scale, offset)

    def reduced(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        triangle = None
        for batch in slices(batches):
            rows = fit.deviations(whole_numbers(batch.column(0), dimension, scale) + offset) / n
            triangle = _triangle(rows if triangle is None else np.concatenate([triangle, rows]))
        return triangle

    triangle = gathered(vectors, reduced, lambda a, b: _triangle(np.concatenate([a, b])))
    values, directions = principal_directions(triangle, min(components, dimension))
    all_variance = (triangle ** 2).sum()
    real = values > 1e-20 * all_variance
    fit.variance, fit.directions = values[real] / n, directions[:, real]
    fit.explained = values[real] / all_variance if all_variance else values[real]
    return fit


def whitened(df: DataFrame, fit: Whitening | None, vec_col: str = "embedding") -> DataFrame:
    """``df`` with ``whitened``, the components of ``vec_col``, and ``deviation``.

    ``deviation`` is the sum of the squared whole-number distances from the mean times n, exact; it is null where it
    exceeds 64 bits. Rows whose vector is null or has a null or non-finite entry go. Input columns named like the new ones
    are replaced. If all vectors are equal, ``whitened`` is empty; without a fit there are no rows.
    """
    kept = [c for c in df.columns if c not in (vec_col, "whitened", "deviation")]
    rows = df.where(is_finite(F.col(vec_col)) if fit else F.lit(False)).select(*kept, F.col(vec_col).alias("_vec"))
    schema = StructType([*rows.drop("_vec").schema.fields, StructField("deviation", LongType()),
                         StructField("whitened", ArrayType(DoubleType()))])

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            far = fit.deviations(whole_numbers(batch.column(len(kept)), len(fit.sums), fit.scale) + fit.offset)
            if int(np.abs(far).max()) ** 2 * len(fit.sums) <= _LONG_MAX:
                squares = (far * far).sum(axis=1).tolist()
            else:
                squares = [x if x <= _LONG_MAX else None for x in (far.astype(object) ** 2).sum(axis=1)]
            found = (far / fit.n) @ (fit.directions / np.sqrt(fit.variance))
            ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(squares, pa.int64()), pa.ListArray.from_arrays(ends, found.ravel())],
                names=[*kept, "deviation", "whitened"])

    return rows.mapInArrow(projected, schema)


def identity_error(white: DataFrame, components: int) -> float:
    """Largest difference between the covariance matrix of ``whitened`` and the identity matrix."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    one = lambda i: F.col("whitened")[i]
    means = white.agg(*[F.avg(one(i)).alias(f"m{i}") for i in range(components)]).first() if components else ()
    found = white.agg(*[F.avg((one(i) - F.lit(means[i])) * (one(j) - F.lit(means[j]))).alias(f"c{i}_{j}")
                        for i, j in pairs]).first() if components else ()
    return max((abs(x - (i == j)) for x, (i, j) in zip(found, pairs) if x is not None), default=0.0)


def component_table(df: DataFrame, vec_col: str = "embedding", id_col: str = "vec_id", components: int = 8) -> DataFrame:
    """One row for each usable row of ``df`` and component, with the figures of the fit beside it.

    Columns: the id, ``component`` (from 1, by falling variance), ``n``, ``deviation``, ``whitened``, ``explained`` and
    ``identity_error``. Equal ids stand side by side. Without usable rows, or if all vectors are equal, it is empty.
    """
    fit = fit_whitening(df, vec_col, components)
    count = len(fit.variance) if fit else 0
    white = stored(whitened(df.select(id_col, vec_col), fit, vec_col), "whitened")
    error = identity_error(white, count)
    explained = F.array(*map(F.lit, fit.explained.tolist() if count else [0.0]))
    return (white.select(id_col, "deviation", F.posexplode("whitened").alias("_place", "whitened"))
            .select(id_col, (F.col("_place") + 1).cast("int").alias("component"), F.lit(fit.n if fit else 0).cast("long").alias("n"),
                    "deviation", "whitened", explained[F.col("_place")].alias("explained"), F.lit(error).alias("identity_error")))
