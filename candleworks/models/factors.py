"""Principal component analysis of daily returns.

There are far more symbols than days, so the decomposition uses the day-by-day Gram matrix, which
has the same non-zero eigenvalues as the covariance of the symbols. Its eigenvectors are the
factors' daily time series, and a symbol's loadings are its projections onto them.

The Gram matrix is never materialized. In each block Lanczos iteration, every task multiplies a
block of trial vectors by its own symbols' contribution, so memory is linear in the number of days.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.analytics.returns import daily_closes, return_histories
from candleworks.scratch import materialize

# Extra trial vectors per block (oversampling), and maximum number of blocks kept in the basis.
_SPARE_PATHS, _KEPT_PASSES = 32, 8

# Convergence tolerance for the residual norm, relative to the largest eigenvalue.
_TOLERANCE = 1e-11


def _multiply_gram_matrix(
    histories: DataFrame, calendar: np.ndarray, paths: np.ndarray
) -> np.ndarray:
    """Multiply the Gram matrix of the centred returns by ``paths``, which has one row per day."""
    columns = [f"path{i}" for i in range(paths.shape[1])]

    def multiply_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        product = np.zeros_like(paths)
        for batch in batches:
            for days, returns in zip(batch["days"], batch["returns"]):
                day_indices = calendar.searchsorted(days)
                centred = returns - returns.mean()
                product[day_indices] += np.outer(centred, centred @ paths[day_indices])
        yield pd.DataFrame(product, columns=columns).assign(day=calendar)

    schema = ", ".join([*(f"{name} double" for name in columns), "day int"])
    sums = (
        histories.mapInPandas(multiply_partition, schema).groupBy("day").sum(*columns)
    )
    return np.column_stack(sums.toArrow().sort_by("day").columns[1:])


def _compute_top_eigenpairs(
    gram_matmul: Callable[[np.ndarray], np.ndarray], n_days: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` eigenvalues in descending order, and their eigenvectors as columns."""
    block_size = min(k + _SPARE_PATHS, n_days)
    basis, product = np.zeros((2, n_days, 0))
    residuals = np.random.default_rng(0).normal(size=(n_days, block_size))
    while True:
        block = np.linalg.qr(np.hstack([basis, residuals]))[0][:, basis.shape[1] :]
        basis, product = np.hstack([basis, block]), np.hstack(
            [product, gram_matmul(block)]
        )
        eigenvalues, rotation = (
            x[..., ::-1] for x in np.linalg.eigh(basis.T @ product)
        )
        is_full_basis = basis.shape[1] == n_days
        basis, product = (
            x @ rotation[:, : _KEPT_PASSES * block_size] for x in (basis, product)
        )
        residuals = (
            product[:, :block_size] - basis[:, :block_size] * eigenvalues[:block_size]
        )
        if (
            is_full_basis
            or np.linalg.norm(residuals[:, :k]) <= _TOLERANCE * eigenvalues[0]
        ):
            return eigenvalues[:k], basis[:, :k]


def compute_factor_loadings(
    candles: DataFrame, n_factors: int = 3, min_days: int = 10
) -> DataFrame:
    """Return each symbol's ``loading`` on the top factors, and their ``explained`` variance ratio.

    Each factor's loadings have unit norm and are signed so that the largest in magnitude is
    positive. Zero-variance factors are dropped.
    """
    histories = materialize(return_histories(daily_closes(candles), min_days))
    by_day = (
        histories.withColumn(
            "mean", F.expr("reduce(returns, 0D, (a, b) -> a + b) / size(returns)")
        )
        .selectExpr("mean", "inline(arrays_zip(days, returns)) AS (day, value)")
        .groupBy("day")
        .agg(F.expr("sum(pow(value - mean, 2)) AS squares"))
        .toArrow()
        .sort_by("day")
    )
    calendar = by_day["day"].to_numpy()
    total_variance = by_day["squares"].to_numpy().sum()
    eigenvalues = np.zeros(0)
    eigenvectors = np.zeros((len(calendar), 0))
    if total_variance > 0:
        gram_matmul = partial(_multiply_gram_matrix, histories, calendar)
        eigenvalues, eigenvectors = _compute_top_eigenpairs(
            gram_matmul, len(calendar), n_factors
        )
    has_variance = eigenvalues > max(1e-12 * total_variance, 1e-24)
    projection = eigenvectors[:, has_variance] / np.sqrt(eigenvalues[has_variance])

    @F.pandas_udf("array<double>")
    def project(days: pd.Series, returns: pd.Series) -> pd.Series:
        return pd.Series(
            [
                (r - r.mean()) @ projection[calendar.searchsorted(d)]
                for d, r in zip(days, returns)
            ]
        )

    loadings = histories.select(
        "symbol", F.posexplode(project("days", "returns")).alias("index", "loading")
    )
    dominant_sign = F.expr("sign(max_by(loading, struct(abs(loading), symbol)))")
    signs = [
        sign
        for _, sign in sorted(loadings.groupBy("index").agg(dominant_sign).collect())
    ]
    return loadings.select(
        "symbol",
        F.expr("index + 1 AS factor"),
        (F.col("loading") * F.get(F.lit(np.array(signs, dtype=float)), "index")).alias(
            "loading"
        ),
        F.get(F.lit(eigenvalues[has_variance] / total_variance), "index").alias(
            "explained"
        ),
    )
