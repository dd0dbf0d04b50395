"""The largest eigenvalues of a symmetric matrix, by contour integration (FEAST).

The matrix is small (one row for each dimension of the vectors).  A contour in
the complex plane encloses the wanted interval of eigenvalues.  Solving shifted
systems at points on it projects random vectors onto their eigenvectors, and a
Rayleigh-Ritz step extracts them.  The inertia of the shifted matrix counts the
eigenvalues in the interval beforehand, so none can be missed.
"""

from __future__ import annotations

import numpy as np

_POINTS = 8
_ROUNDS = 40
_GAP = 1e-8


def _swap(a: np.ndarray, i: int, j: int) -> None:
    a[[i, j]] = a[[j, i]]
    a[:, [i, j]] = a[:, [j, i]]


def eigenvalues_above(a: np.ndarray, shift: float) -> int:
    """Number of eigenvalues over ``shift``: positive pivots of the shifted matrix (Sylvester's law)."""
    rest = a - shift * np.eye(len(a))
    tiny = np.finfo(float).eps * max(np.abs(rest).max(), np.finfo(float).tiny)
    above = 0
    while len(rest):
        _swap(rest, 0, int(np.argmax(np.abs(np.diag(rest)))))
        across = int(np.argmax(np.abs(rest[0, 1:]))) + 1 if len(rest) > 1 else 0
        if across and abs(rest[0, 0]) < 0.5 * abs(rest[0, across]):
            # A pair of rows as pivot: its determinant is negative, so it has one eigenvalue of each sign.
            _swap(rest, 1, across)
            rest[2:, 2:] -= rest[2:, :2] @ np.linalg.solve(rest[:2, :2], rest[:2, 2:])
            rest, above = rest[2:, 2:], above + 1
            continue
        pivot = rest[0, 0] if abs(rest[0, 0]) > tiny else tiny
        above += int(rest[0, 0] > 0)
        rest[1:, 1:] -= np.outer(rest[1:, 0] / pivot, rest[0, 1:])
        rest = rest[1:, 1:]
    return above


def _lower_edge(a: np.ndarray, count: int, top: float) -> tuple[float, int]:
    """A point below the ``count`` largest eigenvalues, with few others above it, and how many are."""
    low, high = -top, top
    found = len(a)
    while high - low > 1e-9 * top and found != count:
        middle = (low + high) / 2
        above = eigenvalues_above(a, middle)
        low, high, found = (middle, high, above) if above >= count else (low, middle, found)
    # The edge must not lie in a cluster, where rounding decides the count.
    while (more := eigenvalues_above(a, low - _GAP)) != found:
        low, found = low - _GAP, more
    return low - _GAP / 2, found


def largest_eigenpairs(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    size = len(a)
    count = min(count, size)
    scale = np.abs(a).sum(axis=1).max() if size else 0.0
    if not count or scale == 0:
        return np.zeros(count), np.eye(size)[:, :count]
    a = a / scale
    low, inside = _lower_edge(a, count, 1.01)
    high = 1.01
    while not eigenvalues_above(a, (low + high) / 2):
        high = (low + high) / 2
    centre, radius = (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(_POINTS)
    turn = np.exp(0.5j * np.pi * (1 - points))
    width = min(size, 2 * inside + 8)
    basis = np.random.default_rng(0).normal(size=(size, width))
    while True:
        for _ in range(_ROUNDS):
            filtered = np.zeros_like(basis)
            for z, weight in zip(turn, weights):
                solved = np.linalg.solve((centre + radius * z) * np.eye(size) - a, basis.astype(complex))
                filtered += weight / 2 * (radius * z * solved).real
            basis = np.linalg.qr(filtered)[0]
            values, inner = np.linalg.eigh(basis.T @ a @ basis)
            basis = basis @ inner
            wanted = np.argsort(-values)[:inside]
            off = np.linalg.norm(a @ basis[:, wanted] - basis[:, wanted] * values[wanted], axis=0).max()
            if off <= 4 * size * np.finfo(float).eps and (values > low).sum() == inside:
                return values[wanted[:count]] * scale, basis[:, wanted[:count]]
        if width == size:
            raise ArithmeticError("the eigenvalues do not settle")
        width = min(size, 2 * width)
        basis = np.random.default_rng(width).normal(size=(size, width))
