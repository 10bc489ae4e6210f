"""Whitening of embeddings: uncorrelated components of unit variance.

The covariance matrix is split into components by spectral divide and conquer.  The
polar factor of the matrix, shifted by a value between its eigenvalues, is 1 on the
eigenvectors above the shift and -1 on those below, so it gives the projector onto
either side.  Both sides are then split in turn.  Polar factors come from dynamically
weighted Halley iterations (QDWH), which need only QR decompositions and a handful of
steps however close an eigenvalue lies to the shift.

Vectors are rounded to whole steps first.  All sums over them are sums of integers, so
the result does not depend on how Spark deals out the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from foldwise.session import Scratch

COMPONENTS = 4
#: Steps to a unit that vectors are rounded down to.
STEPS = 256
#: Rows whose products are added up at once.
BLOCK_ROWS = 4096

_EPS = float(np.finfo(float).eps)


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix."""
    n = len(matrix)
    x, low = matrix / np.linalg.norm(matrix), _EPS
    for _ in range(12):
        # The weights that raise the least singular value most, given that it is at least `low`.
        d = np.cbrt(4 * (1 - low**2) / low**4)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack((np.sqrt(c) * x, np.eye(n))))[0]
        new = b / c * x + (a - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        new = (new + new.T) / 2
        low = min(1.0, low * (a + b * low**2) / (1 + c * low**2))
        change, x = np.linalg.norm(new - x), new
        if low > 1 - 1e-12 and change < 1e-12 * n:
            break
    return x


def _split(matrix: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of two invariant subspaces, the one of larger eigenvalues first; None if all are equal."""
    n = len(matrix)
    mean = np.trace(matrix) / n
    spread = np.linalg.norm(matrix - mean * np.eye(n)) / np.sqrt(n)
    if spread <= 4 * _EPS * scale:
        return None
    # The mean lies between the eigenvalues; other shifts follow in case it is one of them.
    for part in (0, 0.3, -0.3, 0.1, -0.1, 0.6, -0.6):
        sign = polar_factor(matrix - (mean + part * spread) * np.eye(n))
        above = round((np.trace(sign) + n) / 2)
        if 0 < above < n and np.linalg.norm(sign @ sign - np.eye(n)) < 1e-10 * n:
            # Columns of the projector, largest first, span the upper side; the rest of the basis the lower.
            projector = (sign + np.eye(n)) / 2
            start = projector[:, _largest_columns(projector, above)]
            basis = np.linalg.qr(projector @ np.linalg.qr(start)[0], mode="complete")[0]
            return basis[:, :above], basis[:, above:]
    return None


def _largest_columns(matrix: np.ndarray, count: int) -> list[int]:
    """Columns that are far from the span of those chosen before them."""
    rest, chosen = matrix.copy(), []
    for _ in range(count):
        sizes = np.einsum("ij,ij->j", rest, rest)
        chosen.append(int(np.argmax(sizes)))
        unit = rest[:, chosen[-1]] / np.sqrt(sizes[chosen[-1]])
        rest -= np.outer(unit, unit @ rest)
    return chosen


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns."""
    scale = float(np.linalg.norm(covariance))
    done, waiting = [], [np.eye(len(covariance))]
    while waiting:
        basis = waiting.pop()
        part = basis.T @ covariance @ basis
        sides = _split((part + part.T) / 2, scale) if len(part) > 1 else None
        if sides is None:
            done.append(basis)
        else:
            waiting += [np.linalg.qr(basis @ side)[0] for side in sides]
    vectors = np.concatenate(done, axis=1)
    values = np.einsum("ij,ik,kj->j", vectors, covariance, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Whitening:
    """What whitens the vectors of one table: ``rows`` distinct ones with ``sums`` of each dimension."""

    rows: int
    sums: list[int]
    trace: float
    variances: np.ndarray
    components: np.ndarray

    def whitened(self, steps: np.ndarray) -> np.ndarray:
        """Rows of whole steps as components of unit variance; NaN for components without variance."""
        mean = np.array([s / self.rows for s in self.sums])
        scale = np.where(self.variances > 0, self.variances, np.nan)
        return (steps - mean) @ (self.components / np.sqrt(scale))


def in_steps(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """vec_id and steps, floor(STEPS * entry) of each entry; without null vectors and those with null or non-finite entries."""
    vector = f"transform({vector_col}, c -> cast(c AS double))"
    finite = "vector IS NOT NULL AND size(vector) > 0 AND forall(vector, c -> c IS NOT NULL AND abs(c) < double('Infinity'))"
    return (
        embeddings.select(F.col(id_col).cast("long").alias("vec_id"), F.expr(vector).alias("vector"))
        .where(finite)
        .select("vec_id", F.expr(f"transform(vector, c -> floor({STEPS} * c))").alias("steps"))
    )


def _exact_products(rows: np.ndarray) -> np.ndarray:
    """rows.T @ rows, exact: in floats where no sum can pass 2**53, else in integers of any size."""
    most = int(np.abs(rows).max(initial=0))
    if most * most * len(rows) < 1 << 53:
        return (rows.T.astype(float) @ rows.astype(float)).astype(np.int64).astype(object)
    return rows.T.astype(object) @ rows.astype(object)


def _totals(fit_list: DataFrame, centre: list[int] | None, size: int) -> dict[tuple[int, int], int]:
    """Sums over all vectors of each dimension (i, -1), and of products of dimensions i and j if there is a centre.

    Each task adds up its own rows; the result has at most (size + 1) * size numbers.
    """

    def parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, products = np.zeros(size, object), np.zeros((size, size), object)
        for frame in frames:
            for at in range(0, len(frame), BLOCK_ROWS):
                rows = np.stack(frame["steps"].iloc[at : at + BLOCK_ROWS]) - np.array(centre or 0)
                sums += rows.astype(object).sum(axis=0)
                if centre:
                    products += _exact_products(rows)
        for i in range(size):
            own = [sums[i], *(products[i] if centre else [])]
            yield pd.DataFrame({"i": i, "j": np.arange(-1, len(own) - 1), "total": [str(x) for x in own]})

    totals = fit_list.mapInPandas(parts, "i int, j int, total string").groupBy("i", "j")
    return {(r.i, r.j): int(r.total) for r in totals.agg(F.sum(F.col("total").cast("decimal(38, 0)")).alias("total")).collect()}


def fit_whitening(fit_list: DataFrame, most: int = COMPONENTS) -> Whitening | None:
    """Fit on ``fit_list`` (steps), a written table that holds each vector once; None if it is empty.

    Where lengths differ, only vectors of the most frequent one count, or the least of equally frequent ones.
    """
    sizes = fit_list.groupBy(F.size("steps").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return None
    size, rows = sizes["size"], sizes["count"]
    fit_list = fit_list.where(F.size("steps") == size)
    total = _totals(fit_list, None, size)
    sums = [total[i, -1] for i in range(size)]
    # Whole numbers near the mean keep the products small; what the mean lies beside them is taken off exactly.
    total = _totals(fit_list, [(2 * s + rows) // (2 * rows) for s in sums], size)
    covariance = [
        [(rows * total[i, j] - total[i, -1] * total[j, -1]) / (rows * rows) for j in range(size)] for i in range(size)
    ]
    values, components = principal_components(np.array(covariance))
    values = np.where(values > 16 * size * _EPS * abs(values[0]), values, 0.0)
    return Whitening(rows, sums, float(np.trace(covariance)), values[:most], components[:, :most])


def _exact_dot(rows: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Sums of rows * other, exact, as Python integers."""
    most = int(np.abs(rows).max(initial=0)) * max(map(abs, np.ravel(other).tolist()), default=0)
    kind = np.int64 if most * rows.shape[1] < 1 << 63 else object
    return (rows.astype(kind) * other.astype(kind)).sum(axis=1).astype(object)


def whitened(spark: SparkSession, embeddings: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """One row per usable vector of ``embeddings`` (vec_id, embedding), whitened by the distinct ones.

    Entries are first rounded down to whole steps of 1 / STEPS.  Returns vec_id; whitened,
    up to ``most`` components by falling variance; explained, the share of all variance
    each has; n, the number of distinct vectors; deviation, the exact squared distance of
    n times the vector from the sum of these; and identity_error, by how much the
    covariance of the whitened distinct vectors differs from the identity at most.

    Vectors that are null or empty, or hold a null, NaN or infinite entry, are left out, and
    so are those of another length than most have.  A component without variance is null.
    Repeated rows are returned each time but count once in the fit.  An empty table gives
    an empty result; other columns are ignored.
    """
    steps = in_steps(embeddings)
    fit_list = Scratch(spark, "whitening").table(steps.select("steps").distinct(), "distinct")
    fit = fit_whitening(fit_list, most)
    # The fit holds a few vectors of one row's length, so it travels with the function.
    size = len(fit.sums) if fit else 0

    @pandas_udf("whitened array<double>, deviation string")
    def projected(vectors: pd.Series) -> pd.DataFrame:
        rows, sums = np.stack(vectors).astype(np.int64), np.array(fit.sums, object)
        deviation = (
            fit.rows**2 * _exact_dot(rows, rows) - 2 * fit.rows * _exact_dot(rows, sums[None]) + int((sums * sums).sum())
        )
        return pd.DataFrame({"whitened": list(fit.whitened(rows)), "deviation": deviation.astype(str)})

    def of(vectors: DataFrame) -> DataFrame:
        return vectors.where(F.size("steps") == size).withColumn("out", projected("steps"))

    error, explained = None, []
    if fit:
        used = [i for i in range(len(fit.variances)) if fit.variances[i] > 0]
        pairs = [(i, j) for i in used for j in used if i <= j]
        entry = [F.abs(F.covar_pop(F.col("out.whitened")[i], F.col("out.whitened")[j]) - int(i == j)) for i, j in pairs]
        error = of(fit_list).agg(F.array_max(F.array(*entry))).first()[0] if entry else None
        explained = [float(v / fit.trace) if fit.trace else None for v in fit.variances]
    return of(steps).select(
        "vec_id",
        F.transform("out.whitened", lambda x: F.nanvl(x, F.lit(None).cast("double"))).alias("whitened"),
        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"),
        F.lit(fit.rows if fit else 0).cast("long").alias("n"),
        F.col("out.deviation").cast("decimal(38, 0)").alias("deviation"),
        F.lit(error).cast("double").alias("identity_error"),
    )
