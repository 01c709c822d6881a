"""A hidden Markov model of calm and turbulent markets, shared by all symbols.

Hourly returns are divided by the square root of the elapsed time and by the symbol's median
nonzero absolute move, so that one model fits symbols of any liquidity and volatility. Each regime
emits these standardized returns (*shocks*) from a Student t distribution. Both regimes share a
small heavy-tailed outlier component for bad prints, so outliers carry no information about the
regime. Zero returns have fixed likelihoods that favour the calm regime, in both training and
labelling, and are excluded from scale estimation to keep the calm scale from collapsing to zero.
A regime transition can occur in any hour, including hours with no observation.

Training uses expectation-maximization (EM). In each iteration, tasks run the forward-backward
algorithm per symbol, and Spark sums the sufficient statistics used to update the parameters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.analytics.returns import hourly_returns
from candleworks.market import HOUR
from candleworks.operators.joins import repartition_across_cores
from candleworks.scratch import materialize

_DEGREES_OF_FREEDOM = 8
_T_DENSITY_AT_ZERO = 0.3867

# Outliers (bad prints) follow a Cauchy distribution.
_OUTLIER_FRACTION = 0.01
_OUTLIER_SCALE = 50

# Likelihood of a zero return in each regime, up to a common factor.
_ZERO_RETURN_LIKELIHOODS = (1.0, 0.5)

# Capped below 0.5 so that a regime is more likely to persist for another hour than to end.
_MAX_EXIT_PROBABILITY = 0.49

# Expected sufficient statistics per regime: shock count, weighted sum of squared shocks, hours
# spent in the regime, and exit count.
_STATISTICS_SCHEMA = (
    "regime int, log_likelihood double, n_shocks double, squares double, n_hours double, "
    "n_exits double"
)


@dataclass(frozen=True)
class RegimeModel:
    """Shock scales and hourly exit probabilities (``leave``), each ordered (calm, turbulent)."""

    scales: tuple[float, float] = (1.0, 2.0)
    leave: tuple[float, float] = (0.01, 0.02)

    def transitions(self, hours: np.ndarray) -> np.ndarray:
        """Return a transition matrix, indexed [from, to], for each duration in ``hours``."""
        stationary = np.array(self.leave[::-1]) / sum(self.leave)
        decay = (1 - sum(self.leave)) ** hours
        return stationary + decay[:, None, None] * (np.eye(2) - stationary)

    def spread(self, shocks: np.ndarray) -> np.ndarray:
        """Return the t density's base term, ``1 + (shock / scale)^2 / dof``, for each regime."""
        return 1 + (shocks[:, None] / self.scales) ** 2 / _DEGREES_OF_FREEDOM

    def genuine_densities(self, shocks: np.ndarray) -> np.ndarray:
        """Return the weighted non-outlier density per shock and regime, or 0 for zero shocks."""
        peak_densities = (
            (1 - _OUTLIER_FRACTION) * _T_DENSITY_AT_ZERO / np.array(self.scales)
        )
        is_nonzero = shocks[:, None] != 0
        return (
            is_nonzero
            * peak_densities
            * self.spread(shocks) ** (-(_DEGREES_OF_FREEDOM + 1) / 2)
        )

    def densities(self, shocks: np.ndarray) -> np.ndarray:
        """Return the emission likelihood per shock and regime, including the outlier component."""
        outlier_densities = (
            _OUTLIER_FRACTION * _OUTLIER_SCALE / np.pi / (_OUTLIER_SCALE**2 + shocks**2)
        )
        mixture_densities = self.genuine_densities(shocks) + outlier_densities[:, None]
        return np.where(
            shocks[:, None] != 0, mixture_densities, _ZERO_RETURN_LIKELIHOODS
        )


def _compute_prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute the normalized prefix products of 2 x 2 matrices by recursive doubling."""
    products = matrices / matrices.sum(axis=(1, 2), keepdims=True)
    shift = 1
    while shift < len(products):
        combined = products[:-shift] @ products[shift:]
        products[shift:] = combined / combined.sum(axis=(1, 2), keepdims=True)
        shift *= 2
    return products


def _compute_posteriors(
    model: RegimeModel, times: np.ndarray, shocks: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return each shock's joint (previous, current) regime posterior, and the log-likelihood."""
    hours = np.diff(times / HOUR, prepend=-np.inf)
    step_matrices = model.transitions(hours) * model.densities(shocks)[:, None, :]
    forward = _compute_prefix_products(step_matrices).sum(axis=1)
    backward = _compute_prefix_products(step_matrices[::-1].transpose(0, 2, 1)).sum(
        axis=1
    )[::-1]
    forward_joint = np.vstack([[0.5, 0.5], forward[:-1]])[:, :, None] * step_matrices
    joint = forward_joint * np.vstack([backward[1:], [0.5, 0.5]])[:, None, :]
    return (
        joint / joint.sum(axis=(1, 2), keepdims=True),
        np.log(forward_joint.sum(axis=(1, 2))).sum(),
    )


def _compute_expected_transitions(
    model: RegimeModel, hours: np.ndarray, posteriors: np.ndarray
) -> np.ndarray:
    """Compute expected hourly transition counts, including transitions in unobserved hours."""
    stationary, hourly_transition = model.transitions(np.array([np.inf, 1]))
    components = np.stack([stationary, np.eye(2) - stationary])
    decay = 1 - sum(model.leave)
    geometric_sum = (1 - decay**hours) / (1 - decay)
    # The k-hour transition matrix is components[0] + decay^k * components[1]. Summing over the hour
    # in which a transition occurs gives these weights for the components before and after it.
    weights = np.array(
        [[hours, geometric_sum], [geometric_sum, hours * decay ** (hours - 1)]]
    )
    endpoint_weights = np.einsum(
        "pqt,tab->pqab", weights, posteriors / model.transitions(hours)
    )
    return hourly_transition * np.einsum(
        "pqab,pai,qjb->ij", endpoint_weights, components, components
    )


def _compute_sufficient_statistics(
    model: RegimeModel, times: np.ndarray, shocks: np.ndarray
) -> list[tuple]:
    """Compute one symbol's sufficient statistics as one ``_STATISTICS_SCHEMA`` row per regime."""
    posteriors, log_likelihood = _compute_posteriors(model, times, shocks)
    weights = (
        posteriors.sum(axis=1)
        * model.genuine_densities(shocks)
        / model.densities(shocks)
    )
    squares = (
        shocks[:, None] ** 2 * (1 + 1 / _DEGREES_OF_FREEDOM) / model.spread(shocks)
    )
    transition_counts = _compute_expected_transitions(
        model, np.diff(times) / HOUR, posteriors[1:]
    )
    return [
        (
            regime,
            log_likelihood,
            weights[:, regime].sum(),
            weights[:, regime] @ squares[:, regime],
            transition_counts[regime].sum(),
            transition_counts[regime, 1 - regime],
        )
        for regime in (0, 1)
    ]


def _run_em_step(model: RegimeModel, histories: DataFrame) -> tuple[RegimeModel, float]:
    """Run one EM iteration. Return the updated model and the input model's mean log-likelihood."""

    def compute_batch_statistics(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch_histories = zip(batch["times"], batch["shocks"])
            yield pd.DataFrame(
                row
                for history in batch_histories
                for row in _compute_sufficient_statistics(model, *history)
            )

    statistics = histories.mapInPandas(compute_batch_statistics, _STATISTICS_SCHEMA)
    sums = (F.sum(name).alias(name) for name in statistics.drop("regime").columns)
    totals = statistics.groupBy("regime").agg(*sums).collect()
    if not totals:
        return model, 0.0
    # One pseudo-observation from the input model keeps an unused regime's parameters well defined.
    params_by_scale = sorted(
        (
            sqrt(
                (total.squares + model.scales[total.regime] ** 2) / (total.n_shocks + 1)
            ),
            min(
                (total.n_exits + model.leave[total.regime]) / (total.n_hours + 1),
                _MAX_EXIT_PROBABILITY,
            ),
        )
        for total in totals
    )
    n_shocks = sum(total.n_shocks for total in totals)
    return RegimeModel(*zip(*params_by_scale)), totals[0].log_likelihood / max(
        n_shocks, 1
    )


def build_shock_histories(minutes: DataFrame) -> DataFrame:
    """Build one row per symbol with time-ordered hourly ``times``, ``returns`` and ``shocks``."""
    time_scaled_return = F.expr(f"log_return * sqrt({HOUR} / elapsed)")
    return (
        repartition_across_cores(
            hourly_returns(minutes).withColumn("move", time_scaled_return), "symbol"
        )
        .groupBy("symbol")
        .agg(
            F.expr("sort_array(collect_list(struct(time, log_return, move))) AS hours"),
            F.expr("coalesce(median(nullif(abs(move), 0)), 1) AS usual"),
        )
        .selectExpr(
            "symbol",
            "hours.time AS times",
            "hours.log_return AS returns",
            "transform(hours.move, move -> move / usual) AS shocks",
        )
    )


def fit_regimes(histories: DataFrame, tolerance: float = 5e-5) -> RegimeModel:
    """Run EM until the log-likelihood per shock improves by less than ``tolerance``."""
    model = RegimeModel()
    best_log_likelihood = -np.inf
    while True:
        model, log_likelihood = _run_em_step(model, histories.select("times", "shocks"))
        if not log_likelihood - best_log_likelihood >= tolerance:
            return model
        best_log_likelihood = log_likelihood


def label_regimes(minutes: DataFrame, model: RegimeModel | None = None) -> DataFrame:
    """Label every hourly return ``calm`` or ``turbulent``, training a model unless one is given.

    ``p_turbulent`` is a smoothed probability: it uses the symbol's full history, including later
    hours.
    """
    histories = materialize(build_shock_histories(minutes))
    model = model or fit_regimes(histories)

    @F.pandas_udf("array<double>")
    def compute_turbulent_probabilities(
        times: pd.Series, shocks: pd.Series
    ) -> pd.Series:
        symbol_posteriors = (
            _compute_posteriors(model, *history)[0] for history in zip(times, shocks)
        )
        return pd.Series(
            [posteriors[:, :, 1].sum(axis=1) for posteriors in symbol_posteriors]
        )

    return (
        histories.withColumn(
            "chances", compute_turbulent_probabilities("times", "shocks")
        )
        .selectExpr(
            "symbol",
            "inline(arrays_zip(times, returns, chances)) AS (time, log_return, p_turbulent)",
        )
        .withColumn("regime", F.expr("if(p_turbulent > 0.5, 'turbulent', 'calm')"))
    )
