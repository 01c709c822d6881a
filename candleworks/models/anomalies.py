"""Anomaly scores for minute candles: pumps, wash trading, feed faults and novel patterns.

There are no labels, so the model fits a baseline of normal behaviour. Per symbol, it estimates the
typical price move, candle height and volume from quantiles, which are robust to the anomalies.
Across the market, it estimates the covariance of those features and how often trade sizes repeat
by chance. Every score is in standard deviations from that baseline.

* ``pump``: a price rise together with a volume spike.
* ``wash``: high volume without price movement, or repeated trades of the same size.
* ``fault``: a price move that immediately reverts, a large range without matching volume, or a
  candle that is inconsistent with itself or its captured trades.
* ``novelty``: the Mahalanobis distance of the candle's shape, which also catches other patterns.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.analytics.returns import MINUTE_BLOCK_SECONDS
from candleworks.functions.times import bucket_start
from candleworks.market import MINUTE
from candleworks.operators.joins import LookupTable
from candleworks.operators.ordered import with_bounded_window
from candleworks.schemas import VALUE_COLUMNS
from candleworks.scratch import materialize

# Minimum standard deviation for each feature, so that a single tick on a pegged symbol does not
# produce an infinite z-score.
_MIN_SPREAD = {
    "move": 1e-4,
    "next_move": 1e-4,
    "body": 1e-4,
    "height": 5e-3,
    "log_volume": 0.25,
}

# Single-candle features. Moves span two candles, so they would also flag an anomaly's neighbour.
_SHAPE_FEATURES = ("body", "height", "log_volume")

# Distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
_INTERDECILE_RANGE_SIGMAS = 2.563

# Minutes with a shape feature beyond this z-score are excluded from the market-wide baseline.
_NORMAL_Z_LIMIT = 4

# Fixed score for an inconsistent candle, regardless of the size of the error.
_INCONSISTENCY_SCORE = 8.0


@dataclass(frozen=True)
class AnomalyBaseline:
    """Baseline statistics of normal minute candles.

    ``profiles`` holds the centre and spread of every feature per symbol, ``covariance`` is the
    covariance matrix of the standardized body, height and volume, and ``repeat_rate`` is the
    probability that a trade repeats the size of another in the same minute.
    """

    profiles: LookupTable
    covariance: np.ndarray
    repeat_rate: float

    def excess(self, measure: str, predictor: str) -> Column:
        """Return the standardized residual of ``measure`` regressed on ``predictor``."""
        i = _SHAPE_FEATURES.index(measure)
        j = _SHAPE_FEATURES.index(predictor)
        slope = self.covariance[i, j] / self.covariance[j, j]
        residual_std = np.sqrt(self.covariance[i, i] - slope * self.covariance[i, j])
        return (F.col(measure) - F.col(predictor) * float(slope)) / float(residual_std)

    def distance(self) -> Column:
        """Return the Mahalanobis distance of a candle's shape features from the baseline."""
        whitened = (
            sum(F.col(name) * weight for name, weight in zip(_SHAPE_FEATURES, weights))
            for weights in np.linalg.inv(np.linalg.cholesky(self.covariance)).tolist()
        )
        return reduce(F.hypot, whitened)

    def repetition(self) -> Column:
        """Score excess repeated trade sizes as the square root of their Poisson deviance."""
        observed = F.col("n_repeats")
        expected = (F.col("n_sized") - 1) * self.repeat_rate
        deviance = 2 * (observed * F.ln(observed / expected) - observed + expected)
        return F.when((observed > 0) & (observed > expected), F.sqrt(F.abs(deviance)))


def compute_minute_features(candles: DataFrame, trades: DataFrame) -> DataFrame:
    """Compute features from each minute candle, its two neighbours and deduplicated ``trades``."""
    minute = bucket_start(F.unix_seconds("ts"), MINUTE).alias("time")
    trade_stats = trades.groupBy("symbol", minute).agg(
        F.expr("count_if(size > 0) AS n_sized"),
        F.expr(
            "count_if(size > 0) - count(DISTINCT if(size > 0, size, NULL)) AS n_repeats"
        ),
        F.expr("sum(size) AS trade_volume"),
        F.expr("min(price) AS trade_low"),
        F.expr("max(price) AS trade_high"),
    )
    point = F.struct("time", "close")
    windowed = with_bounded_window(
        candles.select("symbol", "time", *VALUE_COLUMNS),
        ["symbol"],
        "time",
        bucket_start("time", MINUTE_BLOCK_SECONDS),
        lambda window: {
            "last": F.lag(point).over(window),
            "next": F.lead(point).over(window),
        },
        before=1,
        after=1,
    )
    return windowed.join(trade_stats, ["symbol", "time"], "left").selectExpr(
        "symbol",
        "time",
        f"(ln(close) - ln(last.close)) * sqrt({MINUTE} / (time - last.time)) AS move",
        f"(ln(next.close) - ln(close)) * sqrt({MINUTE} / (next.time - time)) AS next_move",
        "ln(close) - ln(open) AS body",
        "sqrt(abs(ln(high) - ln(low))) AS height",
        "ln(volume) AS log_volume",
        "n_sized",
        "n_repeats",
        # Trade capture has outages, so only flag trades that exceed the candle's range or volume.
        """least(open, close, high, trade_low) < low
            OR greatest(open, close, trade_high) > high
            OR greatest(trade_volume, 0) > volume * 1.001 AS contradictory""",
    )


def _standardize_features(features: DataFrame, profiles: LookupTable) -> DataFrame:
    """Convert the features to per-symbol z-scores, filling missing values with 0."""
    z_scores = {
        name: F.expr(
            f"coalesce(({name} - usual_{name}.centre) / usual_{name}.spread, 0)"
        )
        for name in _MIN_SPREAD
    }
    return profiles.attach_to(features, spread_by="time", how="left").withColumns(
        z_scores
    )


def _build_feature_profile(measure: str) -> Column:
    deciles = F.percentile_approx(measure, [0.1, 0.5, 0.9])
    spread = F.greatest(
        (deciles[2] - deciles[0]) / _INTERDECILE_RANGE_SIGMAS,
        F.lit(_MIN_SPREAD[measure]),
    )
    return F.struct(deciles[1].alias("centre"), spread.alias("spread")).alias(
        f"usual_{measure}"
    )


def fit_baseline(features: DataFrame) -> AnomalyBaseline:
    """Fit the baseline to the output of :func:`compute_minute_features`."""
    profiles = LookupTable(
        features.groupBy("symbol").agg(*map(_build_feature_profile, _MIN_SPREAD))
    )
    moments_sql = ", ".join(
        f"coalesce(avg({a} * {b}), 0)" for a in _SHAPE_FEATURES for b in _SHAPE_FEATURES
    )
    # Smoothing with a pseudocount of one repeat in 100 minutes keeps the rate above zero.
    rate_sum_sql = "coalesce(sum(try_divide(n_repeats, n_sized - 1)), 0)"
    moments, repeat_rate = (
        _standardize_features(features, profiles)
        .filter(
            " AND ".join(f"abs({name}) < {_NORMAL_Z_LIMIT}" for name in _SHAPE_FEATURES)
        )
        .selectExpr(
            f"array({moments_sql})",
            f"({rate_sum_sql} + 1) / (count_if(n_sized > 1) + 100)",
        )
        .first()
    )
    # Shrinkage towards the identity keeps the matrix invertible for constant or tiny inputs.
    identity = np.eye(len(_SHAPE_FEATURES))
    covariance = 0.8 * np.reshape(moments, identity.shape) + 0.2 * identity
    return AnomalyBaseline(profiles, covariance, repeat_rate)


def score_features(
    features: DataFrame, baseline: AnomalyBaseline, threshold: float
) -> DataFrame:
    """Return the four anomaly scores per minute, their maximum as ``score``, and a ``kind``.

    ``kind`` is the highest-scoring of pump, wash and fault if it reaches ``threshold``, ``novel``
    if only the novelty score does, and ``normal`` otherwise.
    """
    is_high_volume = F.expr("log_volume > 2")
    zero = F.lit(0.0)
    scores_by_kind = {
        "pump": F.when(
            is_high_volume, F.expr("sqrt(2 * greatest(move, 0) * log_volume)")
        ).otherwise(zero),
        "wash": F.greatest(
            zero, baseline.excess("log_volume", "height"), baseline.repetition()
        ),
        "fault": F.greatest(
            F.expr("if(move * next_move < 0, least(abs(move), abs(next_move)), 0)"),
            F.when(~is_high_volume, baseline.excess("height", "log_volume")),
            F.when(F.col("contradictory"), _INCONSISTENCY_SCORE),
        ),
    }
    scored = _standardize_features(features, baseline.profiles).select(
        "symbol",
        "time",
        *(score.alias(f"{kind}_score") for kind, score in scores_by_kind.items()),
        baseline.distance().alias("novelty_score"),
    )
    candidates = (
        F.expr(f"struct({kind}_score AS score, '{kind}' AS kind)")
        for kind in scores_by_kind
    )
    best = F.greatest(*candidates)
    score = F.greatest(best["score"], "novelty_score")
    kind = F.when(best["score"] >= threshold, best["kind"]).when(
        score >= threshold, "novel"
    )
    return scored.withColumns({"score": score, "kind": kind.otherwise("normal")})


def score_minutes(
    candles: DataFrame, trades: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Fit a baseline to all minute ``candles`` and deduplicated ``trades``; score each candle."""
    features = materialize(compute_minute_features(candles, trades))
    return score_features(features, fit_baseline(features), threshold)
