"""Distances along the largest principal directions of many small covariance matrices at once.

LAPACK solves such matrices one by one and finds all their eigenpairs.  Here NumPy
goes through the steps for all matrices together and looks for the largest pairs
only: Householder reflections make each matrix tridiagonal, Laguerre's iteration
finds its largest eigenvalues, and a factorization from both ends gives their
vectors.  Matrices whose eigenvalues lie too close together, or too far apart, for
this are left to ``np.linalg.eigh``.

The last axis of every array here counts the matrices.
"""

from __future__ import annotations

import numpy as np

#: Matrices solved together: enough that NumPy spends its time on numbers, few enough for the memory of one task.
BATCH = 4096
#: Two eigenvalues are told apart when the smaller one is below this share of the larger.
APART = 0.998
#: An eigenvalue this much smaller than the largest has lost too many digits.
FAINT = 1e-8
#: Largest residual of an eigenpair, as a share of the matrix's trace.
RESIDUAL = 1e-14
STEPS = 12


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("in,in->n", a, b)


def _tridiagonal(a: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and subdiagonal of Q'aQ, and Q'y; overwrites ``a``."""
    d, y = len(a), y.copy()
    off = np.empty((d - 1, a.shape[2]))
    for k in range(d - 2):
        v = a[k + 1 :, k].copy()
        norm = np.sqrt(_dot(v, v))
        off[k] = np.where(v[0] > 0, -norm, norm)
        v[0] -= off[k]
        length = _dot(v, v)
        v *= np.sqrt(np.divide(2.0, length, out=np.zeros_like(length), where=length > 0))
        rest = a[k + 1 :, k + 1 :]
        p = np.einsum("ijn,jn->in", rest, v)
        p -= v * (0.5 * _dot(p, v))
        for i in range(len(v)):
            rest[i] -= v[i] * p
            rest[i] -= p[i] * v
        y[k + 1 :] -= v * _dot(y[k + 1 :], v)
    off[-1] = a[-1, -2]
    return np.array([a[i, i] for i in range(d)]), off, y


def _next_eigenvalue(diag: np.ndarray, off: np.ndarray, found: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    """The largest eigenvalue but those ``found``, from a start ``x`` above it."""
    left, squares = len(diag) - len(found), off * off
    for _ in range(STEPS):
        # The characteristic polynomial, its first and half its second derivative.
        p, q, r = x - diag[0], np.ones_like(x), np.zeros_like(x)
        p0, q0, r0 = np.ones_like(x), np.zeros_like(x), np.zeros_like(x)
        for a, b in zip(diag[1:], squares):
            t = x - a
            r0, r = r, t * r + q - b * r0
            q0, q = q, t * q + p - b * q0
            p0, p = p, t * p - b * p0
        g = q / p
        h = g * g - 2 * r / p
        for other in found:
            u = 1 / (x - other)
            g, h = g - u, h - u * u
        spread = np.sqrt(np.maximum((left - 1) * (left * h - g * g), 0.0))
        step = np.where(p == 0, 0.0, left / (g + np.copysign(spread, g)))
        x = x - step
        # Each step cubes the distance, so a short one was the last.
        if not (np.abs(step) > 1e-9).any():
            break
    return x


def _eigenvector(diag: np.ndarray, off: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit eigenvector for the eigenvalue ``x``, the length of its residual, and how many eigenvalues exceed ``x``."""
    d, t, squares = len(diag), diag - x, off * off
    down, up = t.copy(), t.copy()
    for i, j in zip(range(1, d), range(d - 2, -1, -1)):
        down[i] -= squares[i - 1] / down[i - 1]
        up[j] -= squares[j] / up[j + 1]
    gap = np.abs(down + up - t)
    start = gap.argmin(axis=0)
    z = (np.arange(d)[:, None] == start).astype(float)
    for i, j in zip(range(1, d), range(d - 2, -1, -1)):
        z[i] = np.where(i > start, -off[i - 1] * z[i - 1] / up[i], z[i])
        z[j] = np.where(j < start, -off[j] * z[j + 1] / down[j], z[j])
    length = np.sqrt(_dot(z, z))
    return z / length, gap.min(axis=0) / length, np.count_nonzero(down > 0, axis=0)


def _solved_together(cov: np.ndarray, y: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The distances, and which of them can be relied on."""
    total = np.trace(cov)
    diag, off, y = _tridiagonal(cov / total, y)
    found, score, sound = [], np.zeros_like(total), total > 0
    # No eigenvalue is negative and all add up to 1, so none exceeds what the others leave.
    rest = np.full_like(total, 1 + 1e-12)
    for j in range(k):
        x = _next_eigenvalue(diag, off, found, np.minimum(rest, (1 + APART) / 2 * found[-1]) if found else rest)
        vector, residual, above = _eigenvector(diag, off, x)
        score += _dot(vector, y) ** 2 / x
        # Rounding may put the eigenvalue itself above ``x``.
        sound &= (residual < RESIDUAL) & ((above == j) | (above == j + 1)) & (x > FAINT * (found[0] if found else 0.0))
        if found:
            sound &= x < APART * found[-1]
        found.append(x)
        rest = rest - x + 1e-12
    return score / total, sound & np.isfinite(score)


def _solved_singly(cov: np.ndarray, y: np.ndarray, k: int, ratio: float) -> np.ndarray:
    evals, evecs = np.linalg.eigh(cov.transpose(2, 0, 1), UPLO="L")
    lam, vec = evals[:, ::-1][:, :k], evecs[:, :, ::-1][:, :, :k]
    proj = np.einsum("dn,ndk->nk", y, vec)
    score = (proj * proj / lam).sum(axis=1)
    score[lam[:, k - 1] <= ratio * lam[:, 0]] = np.nan
    return score


def leading_distance(cov: np.ndarray, y: np.ndarray, k: int, ratio: float) -> np.ndarray:
    """Sum over the ``k`` largest eigenpairs (l, v) of each ``cov`` (d, d, n) of (v . y)² / l.

    NaN where the smallest of them is at most ``ratio`` times the largest.
    """
    out = np.empty(cov.shape[2])
    with np.errstate(all="ignore"):
        for start in range(0, len(out), BATCH):
            own = slice(start, start + BATCH)
            if len(cov) > max(k, 2) and ratio < FAINT:
                out[own], sound = _solved_together(cov[:, :, own], y[:, own], k)
            else:
                sound = np.zeros(len(out[own]), dtype=bool)
            single = start + np.flatnonzero(~sound)
            if len(single):
                out[single] = _solved_singly(cov[:, :, single], y[:, single], k, ratio)
    return out
