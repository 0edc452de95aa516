"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

Factoring ``A - s I`` into L D L^T gives D as many negative values as ``A`` has eigenvalues below ``s``
(Sylvester's law of inertia). Such counts isolate each leading eigenvalue by bisection, Rayleigh quotient
iteration finds it and its vector with cubic convergence, and counts on both sides of it confirm its number.
"""

from __future__ import annotations

import numpy as np

GROWTH = (1 + 17**0.5) / 8  # Bunch and Parlett's bound for taking a single pivot


def _swap(matrix: np.ndarray, a: int, b: int) -> None:
    if a != b:
        matrix[[a, b]] = matrix[[b, a]]
        matrix[:, [a, b]] = matrix[:, [b, a]]


def count_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are smaller than ``shift``."""
    rest, negative = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        column = np.abs(rest[:, 0])
        first, column[0] = column[0], 0
        other = int(np.argmax(column))
        pivots = 1
        if first < GROWTH * column[other]:  # a small pivot: take another, or a pair
            row = np.abs(rest[other])
            row[other] = 0
            if first * row.max() < GROWTH * column[other] ** 2:
                if abs(rest[other, other]) >= GROWTH * row.max():
                    _swap(rest, 0, other)
                else:
                    _swap(rest, 1, other)
                    pivots = 2
        block, side, rest = rest[:pivots, :pivots], rest[pivots:, :pivots], rest[pivots:, pivots:]
        if pivots == 2:
            negative += 1  # a pair has one eigenvalue of each sign
            rest -= side @ np.linalg.solve(block, side.T)
        elif block[0, 0]:
            negative += int(block[0, 0] < 0)
            rest -= side * (side.T / block[0, 0])
    return negative


def _rayleigh(matrix: np.ndarray, value: float, vector: np.ndarray, found: np.ndarray, tolerance: float) -> tuple[float, np.ndarray]:
    """An eigenpair near ``value``, from any start ``vector``; it stays at right angles to those in ``found``."""
    for step in range(30):
        vector -= found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        if step > 1:  # two steps at the fixed value choose the vector
            value = float(vector @ matrix @ vector)
            if np.linalg.norm(matrix @ vector - value * vector) <= tolerance:
                break
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the value is exact
            vector = np.linalg.solve(matrix - (value + tolerance) * np.eye(len(matrix)), vector)
    return value, vector


def leading_pairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` of the largest eigenvalues above zero, falling, and their unit vectors as rows.

    ``matrix`` is symmetric and has no eigenvalue below zero. Equal eigenvalues get vectors at right angles.
    """
    n = len(matrix)
    top = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    tolerance = 4 * n * np.finfo(float).eps * top
    values, vectors = np.zeros(0), np.zeros((0, n))
    random = np.random.default_rng(0)
    at_least = lambda shift: n - count_below(matrix, shift)
    while top and len(values) < most and at_least(2 * tolerance) > len(values):
        number = len(values) + 1
        low, high, above_low, above_high = 2 * tolerance, top + tolerance, n, 0
        numbered = False
        while not numbered:
            middle = (low + high) / 2
            if (above := at_least(middle)) >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
            alone = above_low == number and above_high == number - 1
            if alone or high - low <= tolerance:  # within the tolerance, several eigenvalues count as equal
                value, vector = _rayleigh(matrix, (low + high) / 2, random.normal(size=n), vectors, tolerance)
                numbered = at_least(value - 2 * tolerance) >= number > at_least(value + 2 * tolerance)
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors
