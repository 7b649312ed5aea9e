"""Whitened principal components of embeddings, by Chebyshev-filtered subspace iteration.

Each distinct vector counts once for the covariance V. A block of directions is
improved until the leading ones are eigenvectors to double precision:

1. A polynomial of V is applied to the block. Between the smallest eigenvalue and
   the block's smallest estimate it stays small, so that unwanted directions fade;
   above, it grows as fast as any polynomial can. Its recurrence takes one pass
   over the centred vectors X per degree, which adds up X'(XQ); V itself is
   never formed, so a pass costs width x block numbers per task, not width squared.
2. QR makes the block orthonormal again, and Rayleigh-Ritz turns it to the best
   estimates of the eigenvectors within it.
3. The residuals |Vq - eq| certify the leading ones, or the next filter follows.

Vectors shorter than the longest count as filled up with zeros. Directions in
which the vectors do not vary have no component; without vectors there are no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.vectors import matrix, packed, total, whole_vectors

#: Directions in the block beyond those asked for.
SPARE = 12
#: Residuals, and eigenvalues that count as zero, relative to the largest eigenvalue.
PRECISION = 2e-14
#: Steps of the search for the smallest eigenvalue.
STEPS = 8
#: How much one filter lets the strongest direction grow: eight digits stay for the others.
GROWTH = 1e8
SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")

Product = Callable[[np.ndarray], np.ndarray]


def smallest_eigenvalue(times: Product, width: int) -> float:
    """A lower estimate of the spectrum: Lanczos steps, less their residual."""
    basis, a, b = [np.random.default_rng(1).standard_normal(width)], [], []
    basis[0] /= np.linalg.norm(basis[0])
    for _ in range(min(STEPS, width)):
        y = times(basis[-1][:, None])[:, 0]
        a.append(basis[-1] @ y)
        for q in basis * 2:
            y -= (q @ y) * q
        b.append(np.linalg.norm(y))
        if b[-1] <= 1e-10 * abs(a[0]):
            break
        basis.append(y / b[-1])
    values, vectors = np.linalg.eigh(np.diag(a) + np.diag(b[:-1], 1) + np.diag(b[:-1], -1))
    return max(0.0, values[0] - b[-1] * abs(vectors[-1, 0]))


def damped(times: Product, q: np.ndarray, vq: np.ndarray, low: float, high: float, top: float, degree: int) -> np.ndarray:
    """A Chebyshev polynomial of V, small on [low, high] and 1 at `top`, applied to q; vq is Vq."""
    middle, half = (high + low) / 2, (high - low) / 2
    first = half / (top - middle)
    scale, before, now = first, q, (vq - middle * q) * first / half
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        before, now = now, 2 * following / half * (times(now) - middle * now) - scale * following * before
        scale = following
    return now


def eigenvectors(times: Product, width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of V and their eigenvectors, as columns."""
    size = min(width, wanted + SPARE)
    low, last = None, np.inf
    q = np.random.default_rng(0).standard_normal((width, size))
    while True:
        q = np.linalg.qr(q)[0]
        vq = times(q)
        values, turn = np.linalg.eigh((q.T @ vq + vq.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        top = values[0]
        error = np.linalg.norm(vq - q * values, axis=0)[:wanted].max()
        # Close to the precision of the sums the residual stops falling.
        if error <= PRECISION * top or (error <= 100 * PRECISION * top and error > last / 2):
            break
        last = error
        if low is None:
            low = smallest_eigenvalue(times, width)
        high = max(values[-1], low + 1e-8 * top)
        low = min(low, high - 1e-8 * top)
        at = [2 * (values[k] - low) / (high - low) - 1 for k in (0, min(wanted, size) - 1)]
        rate = [np.log(x + np.sqrt(x * x - 1)) if x > 1 else 1e-3 for x in at]
        q = damped(times, q, vq, low, high, top, int(np.clip(np.log(error / (PRECISION * top)) / rate[1] + 1, 1, max(2, np.log(GROWTH) / rate[0]))))
    kept = values[:wanted] > PRECISION * width * top
    q = q[:, :wanted][:, kept]
    return values[:wanted][kept], q * np.sign(q[abs(q).argmax(axis=0), range(q.shape[1])])


def whiten(table: DataFrame, components: int = 4) -> DataFrame:
    """One row per vector and component.

    n: distinct vectors; deviation: squared distance from their mean, times n
    squared, exact, NULL where it does not fit a long; whitened: the component's
    value, with variance 1; explained: its part of the variance; identity_error:
    how far the covariance of the whitened values is from the identity.
    """
    vectors = whole_vectors(table)
    blocks = packed(vectors.select("x").distinct())
    width = blocks.agg(F.max("width")).first()[0]
    nothing = table.sparkSession.createDataFrame([], SCHEMA)
    if not width:
        return nothing
    *sums, n = total(blocks, width, lambda x: np.append(x.sum(axis=0), len(x))).tolist()
    sums = np.array(sums)
    mean = sums / n

    def times(q: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ q)
        return total(blocks, width, product) / n

    variance = total(blocks, width, lambda x: ((x - mean) ** 2).sum()) / n
    if not variance:
        return nothing
    values, directions = eigenvectors(times, width, components)
    project = directions / np.sqrt(values)

    def moments(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ project
        return np.vstack([white.T @ white, white.sum(axis=0)])

    *products, drift = total(blocks, width, moments) / n
    identity_error = float(abs(np.array(products) - np.outer(drift, drift) - np.eye(len(values))).max())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            x = matrix(batch.column("x"), width)
            fits = ((n * x.astype(float) - sums) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = ((n * x - sums) ** 2).sum(axis=1)  # exact modulo 2 to the 64th, so exact where it fits
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), k))),
                "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(len(x) * k, n)),
                "deviation": pa.array(np.repeat(deviation, k), mask=np.repeat(~fits, k)),
                "whitened": pa.array(((x - mean) @ project).ravel()),
                "explained": pa.array(np.tile(values / variance, len(x))),
                "identity_error": pa.array(np.full(len(x) * k, identity_error))})

    return vectors.mapInArrow(rows, SCHEMA)
