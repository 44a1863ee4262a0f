"""Whitening and compression of vectors against direct computations; all vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aeolis.llm import jobs
from aeolis.llm.bidiagonal import principal_directions
from aeolis.llm.vector_codes import compressed, fit_codebooks
from aeolis.llm.vectors import gathered
from aeolis.llm.whitening import component_table, fit_whitening, whitened

SCHEMA = "vec_id long, embedding array<float>, label int, code string, deviation string"


def _vectors(n: int, d: int, seed: int = 3) -> np.ndarray:
    return np.random.default_rng(seed).normal(0, 0.2, (n, d)).astype(np.float32)


def _table(spark, vectors, parts: int = 5):
    rows = [(i, v if v is None else [None if x is None else float(x) for x in v], i % 3 or None, "x", None)
            for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


ODD = [None, [None] + [0.5] * 31, [float("nan")] + [0.5] * 31, [float("inf")] * 32]


def _lloyd(x: np.ndarray, parts: int, entries: int, rounds: int):
    """Codebooks and codes by comparing every part with every entry."""
    x = x.reshape(len(x), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    near = lambda: np.array([((x[:, p, None] - books[p]) ** 2).sum(2).argmin(1) for p in range(parts)])
    for _ in range(rounds):
        for p, chosen in enumerate(near()):
            for e in set(chosen.tolist()):
                books[p, e] = x[chosen == e, p].sum(axis=0) // (chosen == e).sum()
    codes = near()
    error = sum(((x[:, p] - books[p, codes[p]]) ** 2).sum(axis=1) for p in range(parts))
    return books, codes.T, error


@pytest.mark.parametrize("n, step", [(700, 1), (700, 24), (20, 1)])
def test_codes_equal_full_comparison(spark, n, step):
    vectors = _vectors(n, 32)
    vectors = np.round(vectors * step) / step if step > 1 else vectors  # few distinct values: many ties and equal rows
    table = _table(spark, [*vectors, *ODD])
    found = fit_codebooks(table)
    books, codes, error = _lloyd(np.floor(vectors.astype(float) * 256).astype(int), 16, 64, 2)
    assert (found.entries == books).all()
    rows = {r.vec_id: (r.code, r.error) for r in compressed(table, found).collect()}
    assert rows == {i: ("".join(f"{c:02x}" for c in codes[i]), error[i]) for i in range(n)}


def test_vectors_without_usable_rows(spark):
    for table in (_table(spark, ODD), _table(spark, ODD).limit(0)):
        assert fit_codebooks(table) is None and fit_whitening(table) is None
        assert compressed(table, None).collect() == [] == component_table(table).collect()
    with pytest.raises(ValueError, match="equal parts"):
        fit_codebooks(_table(spark, _vectors(3, 10)))


@pytest.mark.parametrize("shape", ["spread", "equal", "few", "flat", "far"])
def test_components_equal_eigenvectors(spark, shape):
    vectors = _vectors(600, 12) * np.linspace(1, 3, 12, dtype=np.float32)
    if shape == "equal":
        vectors = np.repeat(np.concatenate([np.eye(12), -np.eye(12)]), 5, axis=0)  # all variances are equal
    if shape == "few":
        vectors = vectors[:5]
    if shape == "flat":
        vectors[:, 3:] = 0.25
    if shape == "far":
        vectors[:, 0] += 500  # a mean far off beside small differences
    x = np.floor(vectors.astype(float) * 1024).astype(int)
    n, centred = len(x), x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    real = [i for i in reversed(range(12)) if values[i] > 1e-9 * values[-1]][:8]
    rows = component_table(_table(spark, [*vectors, None])).collect()
    assert len(rows) == n * len(real)
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    got = np.zeros((n, len(real)))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == deviation[r.vec_id] and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[real[r.component - 1]] / values.sum(), rel=1e-9)
    assert np.allclose(got.T @ got / n, np.eye(len(real)), atol=1e-9)
    if shape != "equal":
        expected = centred @ directions[:, real] / np.sqrt(values[real])
        assert np.allclose(np.abs(got), np.abs(expected), atol=1e-7)


def test_equal_vectors_have_no_components(spark):
    table = _table(spark, [[0.5] * 32] * 6)
    assert component_table(table).collect() == []
    assert {(r.deviation, len(r.whitened)) for r in whitened(table, fit_whitening(table)).collect()} == {(0, 0)}


def test_repeated_rows_and_null_ids(spark):
    table = _table(spark, _vectors(40, 32))
    table = table.unionByName(table).unionByName(table.limit(1).withColumn("vec_id", F.lit(None).cast("long")))
    codes = compressed(table, fit_codebooks(table))
    assert codes.count() == 81 and codes.select("vec_id", "code").distinct().count() == 41
    assert component_table(table).count() == 81 * 8


@pytest.mark.parametrize("matrix", [
    np.eye(6), np.diag([3.0, 3, 3, 2, 2, 1]), np.zeros((4, 4)), np.triu(np.ones((7, 7))), np.diag(10.0 ** -np.arange(9))])
def test_singular_vectors_of_special_matrices(matrix):
    values, vectors = principal_directions(matrix, len(matrix))
    assert np.allclose(values, np.linalg.svd(matrix, compute_uv=False) ** 2, atol=1e-14)
    assert np.allclose(vectors.T @ vectors, np.eye(len(matrix)), atol=1e-12)
    assert np.allclose(matrix.T @ matrix @ vectors, vectors * values, atol=1e-12)


def test_gathering_merges_a_few_at_a_time(spark):
    count = lambda batches: np.array([sum(b.num_rows for b in batches)])
    assert gathered(spark.range(0, 1000, 1, 50), count, np.add, fan=4).tolist() == [1000]


def test_jobs_on_stored_vectors(spark, small_dir):
    stored_rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").where("embedding is not null").count()
    codes = jobs.vector_compression(spark, small_dir).collect()
    assert len(codes) == stored_rows and {len(r.code) for r in codes} == {32}
    assert sum({r.label_error for r in codes}) == sum(r.error for r in codes)
    assert jobs.whitened_vectors(spark, small_dir).count() == 8 * stored_rows
