"""Singular values and right singular vectors of a small square matrix, to full relative accuracy.

The matrix is brought to upper bidiagonal form by Householder reflections. The differential
quotient-difference algorithm with shifts (dqds) then finds the squares of the singular values
without a subtraction that could cancel, and a twisted factorisation at each of them gives its
vector. The work is that of one matrix whose side is the number of dimensions; no rows of a
table come here.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
#: Squares of singular values below this share of the largest possible one count as zero.
_LEAST = 1e-60


def _reflection(x: np.ndarray) -> tuple[np.ndarray, float]:
    """``v, head``: I - 2vv' maps ``x`` to ``head`` times the first unit vector."""
    head = -np.copysign(np.sqrt(x @ x), x[0])
    v = x.copy()
    v[0] -= head
    size = np.sqrt(v @ v)
    return (v / size if size else v), float(head if size else x[0])


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``diagonal, above, right`` with ``matrix = Q B right'`` for an orthogonal Q and the upper bidiagonal B."""
    a, n = matrix.astype(float), len(matrix)
    right = np.eye(n)
    diagonal, above = np.zeros(n), np.zeros(max(n - 1, 0))
    for k in range(n):
        v, diagonal[k] = _reflection(a[k:, k])
        a[k:, k + 1:] -= 2 * np.outer(v, v @ a[k:, k + 1:])
        if k + 1 < n:
            v, above[k] = _reflection(a[k, k + 1:])
            a[k + 1:, k + 1:] -= 2 * np.outer(a[k + 1:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return diagonal, above, right


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds transform; None if the shift was larger than the smallest value."""
    new_q, new_e, d = [], [], q[0] - shift
    for k, between in enumerate(e):
        if d < 0:
            return None
        total = d + between
        ratio = q[k + 1] / total if total else 1.0
        new_q.append(total)
        new_e.append(between * ratio)
        d = d * ratio - shift
    return (new_q + [d], new_e) if d >= 0 else None


def squared_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an unreduced upper bidiagonal matrix, falling."""
    q, e, taken, found = (diagonal * diagonal).tolist(), (above * above).tolist(), 0.0, []
    while q:
        if len(q) == 1 or e[-1] <= _EPS * _EPS * (taken + q[-1]):
            found.append(taken + q.pop())
            e = e[:-1]
            continue
        # The smaller value of the last two rows is near the smallest of all, mostly from above.
        a, b, c = q[-2], e[-1], q[-1]
        total = a + b + c
        guess = 2 * a * c / (total + np.sqrt(max(total * total - 4 * a * c, 0.0))) if total else 0.0
        for share in (1 - 1e-3, 0.75, 0.25, 0.0):
            after = _step(q, e, share * guess)
            if after:
                (q, e), taken = after, taken + share * guess
                break
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float, found: list[np.ndarray]) -> np.ndarray:
    """The unit vector that B'B multiplies by ``value``, at right angles to the ones ``found``.

    B'B - value is factorised from the top and from the bottom. Where the two meet with the
    smallest remainder, the vector is solved for outwards, by products alone. If that gives a
    vector found before, because two values are very close, the next best place is taken.
    """
    n = len(diagonal)
    d, ratio = diagonal * diagonal, above / diagonal[:-1]
    tiny = _EPS * _EPS * max(d.max(), value)
    down, up = np.empty(n), np.empty(n)
    to_left, to_right = np.zeros(n - 1), np.zeros(n - 1)
    down[0], up[-1] = -value, d[-1] - value
    for k in range(n - 1):
        pivot = (down[k] + d[k]) or tiny
        to_left[k] = d[k] * ratio[k] / pivot
        down[k + 1] = to_left[k] * ratio[k] * down[k] - value
    for k in range(n - 2, -1, -1):
        pivot = (above[k] * above[k] + up[k + 1]) or tiny
        to_right[k] = d[k] * ratio[k] / pivot
        up[k] = up[k + 1] * d[k] / pivot - value
    best, best_left = None, -1.0
    for twist in np.argsort(np.abs(down + up + value), kind="stable"):
        z = np.zeros(n)
        z[twist] = 1
        for k in range(twist - 1, -1, -1):
            z[k] = -to_left[k] * z[k + 1]
        for k in range(twist, n - 1):
            z[k + 1] = -to_right[k] * z[k]
        z /= np.sqrt(z @ z)
        for _ in range(2):
            for other in found:
                z -= (z @ other) * other
        left = float(np.sqrt(z @ z))
        if left > best_left:
            best, best_left = z / (left or 1.0), left
        if left > 0.5:
            break
    return best


def right_singular(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All singular values of a square matrix, falling, and the right vectors of the first ``count`` as columns."""
    diagonal, above, right = bidiagonalise(matrix)
    n = len(matrix)
    largest = np.abs(diagonal).max(initial=0) + np.abs(above).max(initial=0)
    if not largest:
        return np.zeros(n), np.eye(n)[:, :count]
    diagonal = np.where(np.abs(diagonal) < largest * _LEAST ** 0.5, largest * _LEAST ** 0.5, diagonal)
    near = np.abs(diagonal) + np.r_[np.abs(above), 0]
    cuts = np.flatnonzero(np.abs(above) <= _EPS * np.minimum(near[:-1], near[1:])) + 1
    parts = []
    for a, b in zip(np.r_[0, cuts], np.r_[cuts, n], strict=True):
        parts += [(value, a, b) for value in squared_values(diagonal[a:b], above[a:b - 1])]
    parts.sort(key=lambda p: -p[0])
    vectors = np.zeros((n, count))
    for i, (value, a, b) in enumerate(parts[:count]):
        found = [vectors[a:b, j] for j in range(i) if parts[j][1] == a]
        vectors[a:b, i] = _twisted(diagonal[a:b], above[a:b - 1], value, found)
    return np.sqrt([p[0] for p in parts]), right @ vectors
