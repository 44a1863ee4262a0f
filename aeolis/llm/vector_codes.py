"""Compressing vectors to one byte for each part, by codebooks that a dual-tree Lloyd iteration learns.

Vectors are scaled to whole numbers and cut into equal consecutive parts; each part's codebook holds up
to ``entries`` typical values. In every pass a task builds one tree over its vectors' parts
and one over the codebook's entries and goes down both together. The distances between two boxes bound those between all
they hold, which prunes most combinations. A box of parts that is left with one entry is assigned whole,
by running sums; parts in leaves that stay uncertain are compared exactly. All arithmetic is on whole
numbers, so results do not depend on how rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from aeolis.llm.vectors import gathered, is_finite, slices, whole_numbers

#: Parts of vectors in a leaf of their tree.
LEAF = 16


class Tree:
    """A balanced tree over the rows of ``x``: at each level the boxes are halved along their widest side.

    Box i of level l holds the rows from i * n >> l on, in ``order``; boxes beyond the number of rows are empty.
    """

    def __init__(self, x: np.ndarray, depth: int):
        self.n, self.depth, self.order = len(x), depth, np.arange(len(x))
        self.low: list[np.ndarray] = []
        self.high: list[np.ndarray] = []
        for level in range(depth + 1):
            starts, rows = self.starts(np.arange(1 << level), level), x[self.order]
            self.low.append(np.minimum.reduceat(rows, starts))
            self.high.append(np.maximum.reduceat(rows, starts))
            if level < depth:
                box = np.repeat(np.arange(1 << level), np.diff(starts, append=self.n))
                widest = np.argmax(self.high[level] - self.low[level], axis=1)
                self.order = self.order[np.lexsort((rows[np.arange(self.n), widest[box]], box))]
        self.rows = x[self.order]

    def starts(self, box: np.ndarray, level: int) -> np.ndarray:
        return box * self.n >> level


def _squares(gaps: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", gaps, gaps)


def nearest(parts: Tree, entries: Tree) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry (of equals, the first) of all rows of ``parts``.

    Returns the boxes that are assigned whole, as starts, stops and entries, and the single rows
    (places in the order of the tree) with their entries.
    """
    box, entry, at, below = np.zeros(1, np.int64), np.zeros(1, np.int64), 0, 0
    whole: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while True:
        low, high = parts.low[at][box], parts.high[at][box]
        entry_low, entry_high = entries.low[below][entry], entries.high[below][entry]
        apart = np.maximum(np.maximum(low - entry_high, entry_low - high), 0)
        across = np.maximum(high - entry_low, entry_high - low)
        least, most = _squares(apart), _squares(across)
        first = np.flatnonzero(np.diff(box, prepend=-1))
        count = np.diff(first, append=len(box))
        near = least <= np.repeat(np.minimum.reduceat(most, first), count)
        box, entry = box[near], entry[near]
        if below == entries.depth:
            first = np.flatnonzero(np.diff(box, prepend=-1))
            alone = np.repeat(np.diff(first, append=len(box)) == 1, np.diff(first, append=len(box)))
            whole.append((parts.starts(box[alone], at), parts.starts(box[alone] + 1, at), entry[alone]))
            box, entry = box[~alone], entry[~alone]
            if at == parts.depth or not len(box):
                break
        if below < entries.depth:
            below += 1
            box, entry = np.repeat(box, 2), np.stack([2 * entry, 2 * entry + 1], axis=1).ravel()
            held = entries.starts(entry, below) < entries.starts(entry + 1, below)
            box, entry = box[held], entry[held]
        if at < parts.depth:
            at += 1
            box, entry = np.concatenate([2 * box, 2 * box + 1]), np.tile(entry, 2)
            order = np.argsort(box, kind="stable")
            box, entry = box[order], entry[order]

    index = entries.order[entries.starts(np.arange(1 << entries.depth), entries.depth)]
    starts, stops, chosen = (np.concatenate(x) for x in zip(*whole))
    begin, width = parts.starts(box, at), parts.starts(box + 1, at) - parts.starts(box, at)
    row = np.repeat(begin - np.cumsum(width) + width, width) + np.arange(width.sum())
    pair = np.repeat(index[entry], width)
    gap = parts.rows[row] - entries.rows[np.argsort(entries.order)[pair]]
    best = np.full(parts.n, np.iinfo(np.int64).max)
    np.minimum.at(best, row, _squares(gap) * entries.n + pair)
    single = np.flatnonzero(best < np.iinfo(np.int64).max)
    return starts, stops, index[chosen], single, best[single] % entries.n


def _trees(x: np.ndarray, books: np.ndarray) -> Iterator[tuple[int, Tree, Tree]]:
    """For each part, the trees over the rows' parts and over its codebook."""
    n_parts, size = books.shape[0], books.shape[2]
    for i in range(n_parts):
        yield (i, Tree(x[:, i * size:(i + 1) * size], max((len(x) // LEAF).bit_length() - 1, 0)),
               Tree(books[i], (books.shape[1] - 1).bit_length()))


def part_sums(x: np.ndarray, books: np.ndarray) -> np.ndarray:
    """For each part and entry, the number of rows nearest to it and their sum."""
    sums = np.zeros((books.shape[0], books.shape[1], books.shape[2] + 1), np.int64)
    for i, parts, entries in _trees(x, books):
        counted = np.concatenate([np.ones((len(x), 1), np.int64), parts.rows], axis=1)
        running = np.concatenate([np.zeros_like(counted[:1]), np.cumsum(counted, axis=0)])
        starts, stops, chosen, single, entry = nearest(parts, entries)
        np.add.at(sums[i], chosen, running[stops] - running[starts])
        np.add.at(sums[i], entry, counted[single])
    return sums


def encode(x: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every row and part, and each row's squared distances summed up."""
    codes, error = np.zeros((len(x), books.shape[0]), np.uint8), np.zeros(len(x), np.int64)
    for i, parts, entries in _trees(x, books):
        starts, stops, chosen, single, entry = nearest(parts, entries)
        width = stops - starts
        placed = np.zeros(len(x), np.int64)
        placed[np.repeat(starts - np.cumsum(width) + width, width) + np.arange(width.sum())] = np.repeat(chosen, width)
        placed[single] = entry
        codes[parts.order, i] = placed
        error[parts.order] += _squares(parts.rows - books[i][placed])
    return codes, error


@dataclass
class Codebooks:
    """``entries[p, e]`` is entry e of part p, in units of 1 / ``scale``."""

    entries: np.ndarray
    scale: int


def fit_codebooks(df: DataFrame, vec_col: str = "embedding", id_col: str = "vec_id", parts: int = 16, entries: int = 64,
                  rounds: int = 2, scale: int = 256) -> Codebooks | None:
    """Learn a codebook for each of ``parts`` parts from all rows.

    The codebooks start as the parts of the rows with the smallest ids (null last, ties by vector) and are
    moved ``rounds`` times to the floor of their parts' mean; an unused entry stays. Rows whose vector is null or has a null
    or non-finite entry are left out; with no other row there are no codebooks. Up to 256 entries.
    """
    rows = df.where(is_finite(F.col(vec_col))).select(F.col(vec_col).alias("vec"), F.col(id_col).alias("id"))
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vec").limit(entries).collect()
    if not first:
        return None
    dimension = len(first[0].vec)
    if not dimension or dimension % parts:
        raise ValueError(f"{dimension} entries do not make {parts} equal parts")
    seeds = whole_numbers(pa.array([r.vec for r in first], pa.list_(pa.float64())), dimension, scale)
    books = seeds.reshape(len(seeds), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        def work(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> np.ndarray | None:
            found = [part_sums(whole_numbers(b.column(0), dimension, scale), books) for b in slices(batches)]
            return np.sum(found, axis=0) if found else None

        sums = gathered(rows.select("vec"), work, np.add)
        count = sums[:, :, :1]
        books = np.where(count > 0, sums[:, :, 1:] // np.maximum(count, 1), books)
    return Codebooks(books, scale)


def compressed(df: DataFrame, codebooks: Codebooks | None, vec_col: str = "embedding") -> DataFrame:
    """``df`` with ``code`` (two hex digits for each part) and ``error`` (squared distance, in squared units) for ``vec_col``.

    Rows whose vector is null or has a null or non-finite entry go. Input columns named like the new ones are
    replaced. Without codebooks there are no rows.
    """
    kept = [c for c in df.columns if c not in (vec_col, "code", "error")]
    rows = df.where(is_finite(F.col(vec_col)) if codebooks else F.lit(False)).select(*kept, F.col(vec_col).alias("_vec"))
    schema = StructType([*rows.drop("_vec").schema.fields, StructField("code", StringType()), StructField("error", LongType())])

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_parts, _, size = codebooks.entries.shape
        for batch in slices(batches):
            codes, error = encode(whole_numbers(batch.column(len(kept)), n_parts * size, codebooks.scale), codebooks.entries)
            text = codes.tobytes().hex()
            digits = 2 * n_parts
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([text[i:i + digits] for i in range(0, len(text), digits)], pa.string()),
                 pa.array(error)], names=[*kept, "code", "error"])

    return rows.mapInArrow(coded, schema)
