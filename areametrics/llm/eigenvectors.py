"""Leading eigenvectors of a symmetric matrix by contour integration (FEAST).

The resolvent of the matrix, integrated around a circle, is the projector onto the eigenvectors whose
eigenvalues lie inside.  A few quadrature points filter a random block of vectors that way, the
Rayleigh-Ritz method takes eigenpairs out of the filtered block, and the inertia of two shifted
matrices says how many there must be, so none is missed.
"""

from __future__ import annotations

import numpy as np

#: Quadrature points on the upper half of the circle; the lower half mirrors it for a real matrix.
POINTS = 8
ROUNDS = 40
#: A pivot of this share of the largest other entry keeps the factors of a symmetric matrix small.
PIVOT = (1 + 17**0.5) / 8


def count_above(matrix: np.ndarray, limit: float) -> int:
    """How many eigenvalues exceed ``limit``: the positive pivots of the shifted matrix (Sylvester's law).

    Diagonal pivots are taken where one is large enough, else a block of two, which has one eigenvalue
    of either sign.
    """
    rest, positive = matrix - limit * np.eye(len(matrix)), 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        i = int(np.argmax(diagonal))
        beside = np.abs(rest - np.diag(np.diag(rest)))
        j, k = divmod(int(np.argmax(beside)), len(rest))
        if max(diagonal[i], beside[j, k]) == 0:
            break
        block = [i] if diagonal[i] >= PIVOT * beside[j, k] else [j, k]
        positive += int(rest[i, i] > 0) if len(block) == 1 else 1
        others = np.delete(np.arange(len(rest)), block)
        across = rest[np.ix_(others, block)]
        rest = rest[np.ix_(others, others)] - across @ np.linalg.solve(rest[np.ix_(block, block)], across.T)
        rest = (rest + rest.T) / 2
    return positive


def inside(matrix: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues between ``low`` and ``high``, greatest first, and their unit eigenvectors as columns."""
    size = len(matrix)
    wanted = count_above(matrix, low) - count_above(matrix, high)
    if not wanted:
        return np.zeros(0), np.zeros((size, 0))
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (1 - nodes))
    scale = np.abs(matrix).sum(axis=1).max()
    width = min(size, wanted + wanted // 2 + 4)
    block = np.random.default_rng(7).standard_normal((size, width))
    for attempt in range(ROUNDS):
        filtered = np.zeros_like(block)
        for turn, weight in zip(turns, weights):
            shifted = (centre + radius * turn) * np.eye(size) - matrix
            filtered += weight / 2 * (radius * turn * np.linalg.solve(shifted, block.astype(complex))).real
        basis = np.linalg.qr(filtered)[0]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ turned
        found = np.flatnonzero((values > low) & (values < high))
        errors = np.abs(matrix @ block[:, found] - block[:, found] * values[found]).max(axis=0, initial=0)
        if len(found) == wanted and errors.max(initial=0) <= 8 * size**0.5 * np.finfo(float).eps * scale:
            return values[found][::-1], block[:, found][:, ::-1]
        if attempt % 8 == 7 and width < size:  # a crowd of eigenvalues just outside: make room for them
            more = np.random.default_rng(attempt).standard_normal((size, min(size, 2 * width) - width))
            block, width = np.hstack((block, more)), min(size, 2 * width)
    raise ArithmeticError(f"found {len(found)} of {wanted} eigenvalues between {low} and {high}")


def leading(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a covariance, ``most`` at most, and their eigenvectors as columns.

    Eigenvalues that can't be told from zero are left out, so there may be fewer.
    """
    top = float(np.abs(matrix).sum(axis=1).max(initial=0))
    if not top:
        return np.zeros(0), np.zeros((len(matrix), 0))
    low, high = 16 * len(matrix) * np.finfo(float).eps * top, top * 1.001
    most = min(most, count_above(matrix, low))
    below = high
    while below - low > 0.01 * top:  # a cut that leaves few others inside
        middle = (low + below) / 2
        inner = count_above(matrix, middle)
        if inner < most:
            below = middle
        else:
            low = middle
            if inner <= most + 4:
                break
    values, vectors = inside(matrix, low, high)
    return values[:most], vectors[:, :most]
