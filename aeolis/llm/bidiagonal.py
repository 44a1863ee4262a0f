"""Singular values and right singular vectors of a small square matrix, by way of a bidiagonal one.

Householder reflections reduce the matrix to an upper bidiagonal one. Its squared singular values come from
differential quotient-difference steps (dqds), which only multiply, divide and add positive numbers
and so keep their relative accuracy. A vector comes from the twisted factorisation of the shifted
matrix: one elimination from the top and one from the bottom, joined where the remainder is least.
"""

from __future__ import annotations

import numpy as np

_TINY = np.finfo(float).tiny
_SPLIT = (100 * np.finfo(float).eps) ** 2


def bidiagonalise(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and ``right``, where ``a @ right`` is some orthogonal matrix times the bidiagonal one."""
    a, n = a.astype(float).copy(), len(a)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length > 0 else v

    for i in range(n):
        v = reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        if i < n - 1:
            v = reflector(a[i, i + 1:])
            a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ v, v)
            right[:, i + 1:] -= 2 * np.outer(right[:, i + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _step(q: list[float], e: list[float], shift: float) -> float:
    """One dqds step in place; returns a lower bound of the least value left, if ``shift`` was 0."""
    d, inverse = q[0] - shift, 0.0
    for i in range(len(e)):
        inverse += 1 / max(d, _TINY)
        q[i] = d + e[i]
        ratio = q[i + 1] / q[i] if q[i] > 0 else 0.0
        e[i] *= ratio
        d = max(d * ratio - shift, 0.0) if q[i] > 0 else max(q[i + 1] - shift, 0.0)
    q[-1] = d
    return 1 / (inverse + 1 / max(d, _TINY))


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of all singular values of an upper bidiagonal matrix, largest first."""
    found: list[float] = []
    todo = [((diagonal ** 2).tolist(), (upper ** 2).tolist(), 0.0)]
    while todo:
        q, e, shifted = todo.pop()
        while len(q) > 1:
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= _SPLIT * (shifted + q[i + 1]) or e[i] <= _TINY), None)
            if cut is not None:
                todo.append((q[:cut + 1], e[:cut], shifted))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            shift = _step(q, e, 0.0) * (1 - 1e-10)
            if shift > 1e-3 * np.finfo(float).eps * shifted:
                _step(q, e, shift)
                shifted += shift
        found.append(shifted + q[0])
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multipliers from the top and from the bottom, and the remainder for each place to join them."""
    n = len(diagonal)
    a2, b2, ab = diagonal ** 2, upper ** 2, diagonal[:-1] * upper
    safe = lambda x: x if abs(x) > _TINY else np.finfo(float).eps * max(value, _TINY)
    top, s = np.zeros(n - 1), np.full(n, -value)
    for i in range(n - 1):
        pivot = safe(s[i] + a2[i])
        top[i] = ab[i] / pivot
        s[i + 1] = b2[i] * s[i] / pivot - value
    bottom, p = np.zeros(n - 1), np.full(n, a2[-1] - value)
    for i in range(n - 2, -1, -1):
        rest = safe(p[i + 1])
        pivot = safe(b2[i] + rest)
        bottom[i] = ab[i] / pivot
        p[i] = a2[i] * rest / pivot - value
    return top, bottom, s + p + value


def right_singular_vectors(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A unit vector in each column for each of ``values`` (largest first), orthogonal to each other.

    Values that agree in their first digits share directions that only their span fixes; for them the
    elimination is joined at further places until a direction outside the earlier ones is found.
    """
    n, vectors = len(diagonal), np.zeros((len(diagonal), len(values)))
    for j, value in enumerate(values):
        top, bottom, rest = _twisted(diagonal, upper, value)
        close = vectors[:, :j][:, np.abs(values[:j] - value) <= 1e-3 * values[0]]
        best, most = np.zeros(n), 0.0
        for place in np.argsort(np.abs(rest), kind="stable"):
            z = np.zeros(n)
            z[place] = 1.0
            for i in range(place - 1, -1, -1):
                z[i] = -top[i] * z[i + 1]
            for i in range(place, n - 1):
                z[i + 1] = -bottom[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= close @ (close.T @ z)
            outside = np.linalg.norm(z)
            if outside > most:
                best, most = z / outside, outside
            if most > 0.1:
                break
        vectors[:, j] = best
    return vectors


def principal_directions(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values of ``a`` and their right singular vectors, in columns."""
    size = np.abs(a).max()
    if not size > 0:
        return np.zeros(count), np.eye(len(a))[:, :count]
    diagonal, upper, right = bidiagonalise(a / size)
    values = squared_singular_values(diagonal, upper)[:count]
    vectors = right @ right_singular_vectors(diagonal, upper, values)
    vectors *= np.sign(vectors[np.argmax(np.abs(vectors), axis=0), np.arange(len(values))])
    return values * size * size, vectors
