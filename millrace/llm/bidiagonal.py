"""Singular values and right singular vectors of a small matrix by way of its bidiagonal form.

Householder reflections make the matrix bidiagonal.  The dqds algorithm (Fernando and Parlett,
1994) then finds every singular value to high relative accuracy, also the smallest.  Vectors come
from twisted factorisations, which eliminate from both ends towards the entry where the vector is
largest (Dhillon and Parlett, 2004).
"""

from __future__ import annotations

import numpy as np

NEGLIGIBLE = 1e-30  # of a squared entry
CLOSE = 1e-3  # squared singular values closer than this share of their size need care
ROUNDING = 1e-24  # a smaller share of the greatest squared singular value is a zero that rounding moved
TINY = np.finfo(float).tiny


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector w so that ``x - 2 w (w x)`` has only a first entry; zeros if it has already."""
    w = x.copy()
    if not np.any(x[1:]):
        return np.zeros_like(x)
    w /= np.abs(w).max()
    w[0] += np.copysign(np.linalg.norm(w), w[0])
    return w / np.linalg.norm(w)


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper side diagonal and right factor of ``matrix = left @ bidiagonal @ right.T``."""
    m = np.array(matrix, float)
    size = m.shape[1]
    m = np.vstack([m, np.zeros((max(0, size - len(m)), size))])
    right = np.eye(size)
    for k in range(size):
        w = _reflector(m[k:, k])
        m[k:, k:] -= 2 * np.outer(w, w @ m[k:, k:])
        if k + 2 < size:
            w = _reflector(m[k, k + 1:])
            m[k:, k + 1:] -= 2 * np.outer(m[k:, k + 1:] @ w, w)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ w, w)
    return np.diag(m).copy(), np.diag(m, 1).copy(), right


def _least_bound(q: list[float], e: list[float]) -> float:
    """A lower bound of the least eigenvalue: one over the trace of the inverse."""
    d = q[0]
    inverse = 1 / d if d > 0 else np.inf
    for i, off in enumerate(e):
        d = d * (q[i + 1] / (d + off))
        inverse += 1 / d if d > 0 else np.inf
    return 1 / inverse


def _shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds step; None if ``shift`` exceeds the least eigenvalue."""
    d, new_q, new_e = q[0] - shift, [], []
    for i, off in enumerate(e):
        if d < 0:
            return None
        new_q.append(d + off)
        ratio = q[i + 1] / new_q[-1]
        new_e.append(off * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e)


def squared_singular_values(diagonal: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, in falling order."""
    found = []
    blocks = [([float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in side], 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        while len(q) > 1:
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= NEGLIGIBLE * (moved + q[i + 1]) + TINY), None)
            if cut is not None:
                blocks.append((q[:cut + 1], e[:cut], moved))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            shift = _least_bound(q, e)
            while (step := _shifted(q, e, shift)) is None:
                shift = shift * 0.9 if shift > TINY else 0.0
            (q, e), moved = step, moved + shift
        found.append(q[0] + moved)
    return np.sort(found)[::-1]


def _twisted_vector(a: np.ndarray, b: np.ndarray, value: float, others: list[np.ndarray]) -> np.ndarray:
    """Unit eigenvector of the bidiagonal matrix's square for ``value``, at right angles to ``others``."""
    n = len(a)
    floor = np.finfo(float).eps * max(value, TINY) * 1e-3
    d = np.maximum(a * a, floor)
    lower = b / np.where(a == 0, np.sqrt(floor), a)[:n - 1]
    down, up = np.empty(n), np.empty(n)  # pivots of the eliminations from the top and from the bottom
    from_top, from_bottom = np.empty(n), np.empty(n)
    left, right = np.empty(max(n - 1, 0)), np.empty(max(n - 1, 0))

    def pivot(x: float) -> float:
        return x if abs(x) > floor else np.copysign(floor, x)

    s = -value
    for i in range(n):
        from_top[i], down[i] = s, pivot(d[i] + s)
        if i + 1 < n:
            left[i] = d[i] * lower[i] / down[i]
            s = left[i] * lower[i] * s - value
    p = d[-1] - value
    for i in range(n - 1, -1, -1):
        from_bottom[i] = p
        if i:
            up[i] = pivot(d[i - 1] * lower[i - 1] ** 2 + p)
            ratio = d[i - 1] / up[i]
            right[i - 1] = lower[i - 1] * ratio
            p = p * ratio - value
    gap = from_top + from_bottom + value
    twist = int(np.argmin(np.abs(gap)))
    pivots = np.concatenate([down[:twist], [pivot(gap[twist])], up[twist + 1:]])

    def solved(f: np.ndarray) -> np.ndarray:
        y = f.copy()
        for i in range(1, twist + 1):
            y[i] -= left[i - 1] * y[i - 1]
        for i in range(n - 2, twist - 1, -1):
            y[i] -= right[i] * y[i + 1]
        y /= pivots
        for i in range(twist - 1, -1, -1):
            y[i] -= left[i] * y[i + 1]
        for i in range(twist + 1, n):
            y[i] -= right[i - 1] * y[i - 1]
        return y

    start = np.zeros(n)
    start[twist] = 1.0
    # values that almost coincide share their vectors' space, so later ones start from all entries
    vector = start if not others else np.random.default_rng(len(others)).standard_normal(n)
    for _ in range(3 if not others else 5):
        for _ in range(2):
            for other in others:
                vector = vector - other * (other @ vector)
        vector = solved(vector / np.linalg.norm(vector))
        vector /= np.abs(vector).max()
    for _ in range(2):
        for other in others:
            vector = vector - other * (other @ vector)
    return vector / np.linalg.norm(vector)


def principal_directions(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest squared singular values, falling, and their right singular vectors as columns.

    Returns at most ``most``, and none that is zero up to rounding.
    """
    a, b, right = bidiagonalise(matrix)
    b = np.where(np.abs(b) <= np.finfo(float).eps * np.sqrt(np.abs(a[:-1] * a[1:])), 0.0, b)
    bounds = [0, *(np.flatnonzero(b == 0) + 1), len(a)]
    pairs = []
    for first, end in zip(bounds, bounds[1:]):
        for value in squared_singular_values(a[first:end], b[first:end - 1])[:most]:
            pairs.append((value, first, end))
    pairs.sort(reverse=True)
    pairs = [p for p in pairs[:most] if p[0] > ROUNDING * pairs[0][0]]
    vectors = np.zeros((len(a), len(pairs)))
    for k, (value, first, end) in enumerate(pairs):
        close = [vectors[first:end, j] for j in range(k)
                 if pairs[j][1] == first and pairs[j][0] - value <= CLOSE * pairs[j][0]]
        vectors[first:end, k] = _twisted_vector(a[first:end], b[first:end - 1], value, close)
    return np.array([p[0] for p in pairs]), right @ vectors
