"""Singular values and right singular vectors of a small square matrix by its bidiagonal form.

Householder reflections turn the matrix into an upper bidiagonal one. Its
singular values come from the differential quotient-difference algorithm with
shifts (dqds), which keeps even the smallest ones accurate; every vector comes
from a factorisation of the shifted matrix that is twisted where the vector is
largest.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
_TINY = np.finfo(float).tiny


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector ``v`` for which ``x - 2 v (v x)`` is a multiple of the first axis; zeros if ``x`` already is."""
    length = np.linalg.norm(x)
    if not np.any(x[1:]):
        return np.zeros_like(x)
    v = x / length
    v[0] += np.copysign(1.0, v[0])
    return v / np.linalg.norm(v)


def bidiagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``diagonal, upper, right`` with ``matrix @ right`` equal to an orthogonal matrix times the bidiagonal one."""
    work, size = np.array(matrix, dtype=float), len(matrix)
    right = np.eye(size)
    for k in range(size):
        v = _reflector(work[k:, k].copy())
        work[k:, k:] -= 2 * np.outer(v, v @ work[k:, k:])
        if k + 2 < size:
            v = _reflector(work[k, k + 1 :].copy())
            work[k:, k + 1 :] -= 2 * np.outer(work[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def _transform(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One quotient-difference step: the squares of the next matrix, whose eigenvalues are less by ``shift``, and the differences."""
    new_q, new_e, differences = [], [], []
    d = q[0] - shift
    for next_q, off in zip(q[1:], e):
        differences.append(d)
        total = d + off or _TINY
        ratio = next_q / total
        new_q.append(total)
        new_e.append(off * ratio)
        d = d * ratio - shift
    differences.append(d)
    return [*new_q, d], new_e, differences


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The squares of all singular values of an upper bidiagonal matrix, largest first.

    A step without shift yields the trace of the inverse, whose reciprocal is a lower bound for the smallest
    eigenvalue and so a safe shift. Values split off at the end, smallest first.
    """
    q, e = (diagonal**2).tolist(), (upper**2).tolist()
    found, passed = [], 0.0
    while q:
        if len(q) == 1 or e[-1] <= _EPS**2 * (passed + q[-1]):
            found.append(passed + q.pop())
            if e:
                e.pop()
            continue
        q, e, differences = _transform(q, e, 0.0)
        if min(differences) <= 0:
            continue
        shift = (1 - 4 * _EPS * len(q)) / sum(1 / d for d in differences)
        shifted_q, shifted_e, differences = _transform(q, e, shift)
        if shift > 0 and min(differences) >= 0:
            q, e, passed = shifted_q, shifted_e, passed + shift
    return np.sort(found)[::-1]


def twisted_vector(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """The unit right singular vector of an upper bidiagonal matrix for the squared singular value ``value``."""
    size = len(diagonal)
    if size == 1:
        return np.ones(1)
    floor = max(np.abs(diagonal).max(), np.abs(upper).max()) * _EPS
    pivots = np.where(np.abs(diagonal) < floor, floor, diagonal)
    squares, factors = (pivots**2).tolist(), (upper / pivots[:-1]).tolist()
    from_top, lower = [-value], []
    for d, f in zip(squares, factors):
        s = from_top[-1]
        lower.append(d * f / (d + s or _EPS * value or _TINY))
        from_top.append(lower[-1] * f * s - value)
    from_end, higher = [squares[-1] - value], []
    for d, f in zip(reversed(squares[:-1]), reversed(factors)):
        p = from_end[-1]
        ratio = d / (d * f * f + p or _EPS * value or _TINY)
        higher.append(f * ratio)
        from_end.append(p * ratio - value)
    higher.reverse()
    pivot = np.abs(np.array(from_top) + np.array(from_end[::-1]) + value)
    twist = int(np.nanargmin(pivot))
    vector = np.zeros(size)
    vector[twist] = 1.0
    for i in range(twist - 1, -1, -1):
        vector[i] = -lower[i] * vector[i + 1]
    for i in range(twist, size - 1):
        vector[i + 1] = -higher[i] * vector[i]
    return vector / np.linalg.norm(vector)


def right_singular(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``squares, vectors``: squared singular values of a square matrix, largest first, and their right vectors as columns.

    Where the bidiagonal form falls apart, its blocks are solved one by one. Vectors of equal values are any
    orthogonal basis of their space.
    """
    size = len(matrix)
    diagonal, upper, right = bidiagonalize(matrix)
    scale = max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0))
    cuts = [0, *(np.flatnonzero(np.abs(upper) <= 4 * _EPS * scale) + 1).tolist(), size]
    squares, vectors = [], []
    for first, last in zip(cuts[:-1], cuts[1:]):
        block = diagonal[first:last], upper[first : last - 1]
        for value in squared_singular_values(*block).tolist():
            vector = np.zeros(size)
            vector[first:last] = twisted_vector(*block, value)
            squares.append(value)
            vectors.append(vector)
    order = np.argsort(squares, kind="stable")[::-1]
    # Changes nothing but the vectors of values that are equal to the last digits.
    basis, signs = np.linalg.qr(np.array(vectors)[order].T)
    return np.array(squares)[order], right @ (basis * np.where(np.diag(signs) < 0, -1.0, 1.0))
