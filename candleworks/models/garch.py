"""GARCH(1, 1) volatility models, one per symbol.

The variance of the next hourly return is ``omega + alpha * return^2 + beta * variance``,
initialized to the mean squared return. Spark aggregates minute candles into hourly returns, and a
task then fits each symbol by maximum likelihood: a coarse grid search, refined by Fisher scoring.

Within the fit, ``sq_returns`` is a column vector of squared returns scaled to a mean of 1. A
*point* is the reparameterization (log omega, alpha + beta, alpha / (alpha + beta)), which reduces
the constraints to box constraints.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.analytics.returns import hourly_returns
from candleworks.operators.joins import repartition_across_cores

_FIT_SCHEMA = (
    "omega double, alpha double, beta double, loss double, next_variance double"
)

_LOWER_BOUNDS = np.array([-18.0, 0.0, 0.0])
_UPPER_BOUNDS = np.array([5.0, 1 - 1e-6, 1.0])
_DAMPING_FACTORS = (1e-8, 1e-5, 1e-3, 1e-2, 0.1, 1, 10, 1000)


def _compute_decayed_sums(inputs: np.ndarray, decay: np.ndarray) -> np.ndarray:
    """Solve ``s[t] = inputs[t] + decay * s[t - 1]`` for each column by recursive doubling."""
    sums, shift = inputs.copy(), 1
    while shift < len(sums):
        sums[shift:] += decay**shift * sums[:-shift]
        shift *= 2
    return sums


def _to_garch_params(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    log_omega, persistence, alpha_ratio = points.T
    return np.exp(log_omega), persistence * alpha_ratio, persistence * (1 - alpha_ratio)


def _compute_variances(sq_returns: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return each return's conditional variance plus a one-step forecast, one column per point."""
    omega, alpha, beta = _to_garch_params(points)
    return _compute_decayed_sums(
        np.vstack([np.ones_like(omega), omega + alpha * sq_returns]), beta
    )


def _select_best_point(
    sq_returns: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the point with the lowest loss, and that loss."""
    variances = _compute_variances(sq_returns, points)[:-1]
    losses = (np.log(variances) + sq_returns / variances).mean(axis=0)
    return points[losses.argmin()], losses.min()


def _compute_fisher_scoring_steps(
    sq_returns: np.ndarray, point: np.ndarray
) -> np.ndarray:
    """Return a Fisher scoring step per damping factor, fixing coordinates at an active bound."""
    omega, _, beta = _to_garch_params(point)
    _, persistence, alpha_ratio = point
    variances = _compute_variances(sq_returns, point)[:-1]
    partials = np.hstack(
        [
            np.full_like(sq_returns, omega),
            alpha_ratio * sq_returns + (1 - alpha_ratio) * variances,
            persistence * (sq_returns - variances),
        ]
    )
    jacobian = _compute_decayed_sums(partials[:-1], beta) / variances[1:]
    neg_gradient = (jacobian * (sq_returns / variances - 1)[1:]).sum(axis=0)
    is_free = np.where(neg_gradient > 0, point < _UPPER_BOUNDS, point > _LOWER_BOUNDS)
    information = (jacobian.T @ jacobian) * np.outer(is_free, is_free)
    damping = np.outer(_DAMPING_FACTORS, information.diagonal()) + 1e-12
    return np.linalg.solve(
        information + damping[:, None] * np.eye(3), neg_gradient * is_free
    )


def _minimize_loss(sq_returns: np.ndarray, grid: np.ndarray) -> np.ndarray:
    """Start from the best point in ``grid`` and iterate until no step reduces the loss."""
    point, loss = _select_best_point(sq_returns, grid)
    while True:
        candidates = (point + _compute_fisher_scoring_steps(sq_returns, point)).clip(
            _LOWER_BOUNDS, _UPPER_BOUNDS
        )
        next_point, next_loss = _select_best_point(sq_returns, candidates)
        if not next_loss < loss - 1e-9:
            return point
        point, loss = next_point, next_loss


def _build_initial_grids() -> list[np.ndarray]:
    """Build coarse starting grids for low persistence, high persistence and decaying variance.

    Each of these regions can contain a local optimum.
    """

    def to_point(
        long_run_variance: float, persistence: float, alpha_ratio: float
    ) -> list[float]:
        return [np.log(long_run_variance * (1 - persistence)), persistence, alpha_ratio]

    def build_uniform_grid(steps: range) -> np.ndarray:
        return np.array(
            [to_point(1, n / 20, a / max(n, 1)) for n in steps for a in range(n + 1)]
        )

    def build_persistent_grid(variance: float) -> np.ndarray:
        return np.array(
            [
                to_point(variance, p, r)
                for p in (0.97, 0.99, 0.998)
                for r in (0, 0.02, 0.1)
            ]
        )

    return [
        build_uniform_grid(range(12)),
        build_uniform_grid(range(12, 20)),
        build_persistent_grid(1),
        build_persistent_grid(0.01),
    ]


_INITIAL_GRIDS = _build_initial_grids()


def _fit_series(returns: np.ndarray) -> tuple[float, ...]:
    scale = np.mean(returns**2)
    sq_returns = returns[:, None] ** 2 / scale
    point, loss = _select_best_point(
        sq_returns,
        np.array([_minimize_loss(sq_returns, grid) for grid in _INITIAL_GRIDS]),
    )
    omega, alpha, beta = _to_garch_params(point)
    next_variance = _compute_variances(sq_returns, point)[-1, 0] * scale
    return omega * scale, alpha, beta, loss + np.log(scale), next_variance


def fit_garch(candles: DataFrame, min_returns: int = 30) -> DataFrame:
    """Fit a model for every symbol with at least ``min_returns`` hourly returns, not all zero.

    ``loss`` is the mean of ``ln(variance) + return^2 / variance``.
    """

    @F.pandas_udf(_FIT_SCHEMA)
    def fit_udf(series: pd.Series) -> pd.DataFrame:
        columns = ["omega", "alpha", "beta", "loss", "next_variance"]
        return pd.DataFrame(map(_fit_series, series), columns=columns)

    return (
        repartition_across_cores(hourly_returns(candles), "symbol")
        .groupBy("symbol")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(time, log_return))).log_return AS returns"
            ),
            F.expr("count(*) AS n_returns"),
            F.expr("any(log_return != 0) AS moved"),
        )
        .where(f"moved AND n_returns >= {min_returns}")
        .withColumn("fit", fit_udf("returns"))
        .select("symbol", "n_returns", "fit.*")
    )
