"""Leading eigenvectors of a symmetric matrix by FEAST: contour integrals project onto intervals of eigenvalues."""

from __future__ import annotations

import numpy as np

#: Quadrature points on the upper half of a contour.
POINTS = 8
#: Residual at which an eigenvector counts as found, in units of rounding error times the matrix's size.
SLACK = 8


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` largest eigenvalues above rounding error, falling, and their unit eigenvectors as columns.

    The spectrum is cut from above into intervals of few eigenvalues, each is solved by itself,
    and a last Rayleigh-Ritz step over all that was found makes the vectors orthonormal. An
    eigenvector's largest entry is positive.
    """
    size = len(matrix)
    top = float(np.abs(matrix).sum(axis=1).max(initial=0)) * (1 + 1e-9)
    least = top * size * np.finfo(float).eps
    high, found, parts = top, 0, []
    while found < count and high > least:
        low, inside = _interval(matrix, high, found, count, least)
        if inside:
            parts.append(_solve_interval(matrix, low, high, inside))
        high, found = low, found + inside
    if not parts:
        return np.zeros(0), np.zeros((size, 0))
    values, vectors = _rayleigh_ritz(matrix, np.hstack(parts))
    order = np.argsort(-values)[:count]
    values, vectors = values[order], vectors[:, order]
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int | None:
    """How many eigenvalues exceed ``shift``: by Sylvester's law, as many as positive pivots of the shifted matrix.

    None if a pivot is too small to trust; a slightly different shift then answers.
    """
    rest = matrix - shift * np.eye(len(matrix))
    limit = 1e-10 * np.abs(matrix).max()
    positive = 0
    for _ in range(len(matrix)):
        pivot, column = rest[0, 0], rest[1:, 0]
        if abs(pivot) <= limit:
            return None
        positive += pivot > 0
        rest = rest[1:, 1:] - np.outer(column, column / pivot)
    return int(positive)


def _interval(matrix: np.ndarray, high: float, found: int, most: int, least: float) -> tuple[float, int]:
    """The lower end of an interval below ``high``, and how many eigenvalues it holds.

    It is at most half as deep as high, and shallower while it holds over ``most`` eigenvalues,
    unless these are too close to be told apart.
    """
    low = max(high / 2, least)
    while True:
        above = eigenvalues_above(matrix, low)
        if above is None:
            low -= 1e-7 * (high - low) + 1e-12 * high
        elif above - found <= most or high - low < 1e-9 * high:
            return low, above - found
        else:
            low = (low + high) / 2


def _solve_interval(matrix: np.ndarray, low: float, high: float, inside: int) -> np.ndarray:
    """The ``inside`` eigenvectors with eigenvalues between ``low`` and ``high``.

    Where a subspace does not yield them all exactly, a larger one is tried; the whole space always does.
    """
    size = len(matrix)
    width = min(size, 2 * inside + 4)
    enough = SLACK * size * np.finfo(float).eps * np.abs(matrix).sum(axis=1).max()
    while True:
        basis = np.random.default_rng(size).standard_normal((size, width))
        for _ in range(12):
            values, vectors = _rayleigh_ritz(matrix, basis if width == size else _project(matrix, basis, low, high))
            wanted = np.argsort(np.abs(values - (low + high) / 2))[:inside]
            residual = np.abs(matrix @ vectors[:, wanted] - vectors[:, wanted] * values[wanted]).max()
            within = np.count_nonzero((values > low) & (values < high))
            if width == size or (residual <= enough and within == inside):
                return vectors[:, wanted]
            basis = vectors
        width = min(size, 2 * width)


def _project(matrix: np.ndarray, basis: np.ndarray, low: float, high: float) -> np.ndarray:
    """The contour integral of the resolvent around an interval, applied to ``basis``, by Gauss-Legendre quadrature."""
    centre, radius = (low + high) / 2, (high - low) / 2
    total = np.zeros_like(basis)
    for node, weight in zip(*np.polynomial.legendre.leggauss(POINTS), strict=True):
        turn = np.exp(0.5j * np.pi * (1 - node))
        solved = np.linalg.solve((centre + radius * turn) * np.eye(len(matrix)) - matrix, basis.astype(complex))
        total += weight / 2 * (radius * turn * solved).real
    return total


def _rayleigh_ritz(matrix: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of ``matrix`` as seen within the span of ``basis``."""
    directions, _ = np.linalg.qr(basis)
    values, within = np.linalg.eigh(directions.T @ matrix @ directions)
    return values, directions @ within
