"""Logistic regression for the probability that the next minute closes higher.

One-minute price moves are dominated by bid-ask bounce: a close near the candle's high tends to be
followed by a lower one. The features capture this, and are bounded or compressed so that a bad
tick can't dominate the fit.
"""

from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.analytics.returns import MINUTE_BLOCK_SECONDS
from candleworks.functions.times import TimeLike, bucket_start, to_whole_epoch_seconds
from candleworks.market import MINUTE
from candleworks.operators.ordered import with_bounded_window
from candleworks.scratch import materialize

_RECENT_CANDLES = 10

# ``usual`` is the symbol's rolling mean log range, which normalizes features across symbols.
_FEATURES = (
    "sign(open - close)",
    "asinh(1000 * (ln(open) - ln(close)))",
    "tanh((ln(open) - ln(close)) / usual)",
    "tanh((ln(high) - ln(close)) / usual)",
    "tanh((ln(low) - ln(close)) / usual)",
    f"if(previous.time = time - {MINUTE}, tanh((ln(previous.close) - ln(close)) / usual), 0)",
)

# Coefficients are rounded because nondeterministic aggregation order affects their last digits.
_DECIMALS = 6

_MAX_LOG_ODDS = 20


@dataclass(frozen=True)
class MoveModel:
    """Log odds of an up move as a linear function of the features."""

    intercept: float
    weights: tuple[float, ...] = ()

    def probability(self) -> Column:
        """Return the up-move probability, in (0, 1), for rows from :func:`build_move_examples`."""
        terms = (F.get("features", i) * weight for i, weight in enumerate(self.weights))
        log_odds = sum(terms, F.lit(self.intercept))
        clipped = F.greatest(
            F.least(log_odds, F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS)
        )
        return 1 / (1 + F.exp(-clipped))


def build_move_examples(candles: DataFrame) -> DataFrame:
    """Build examples with a ``went_up`` label and backward-looking ``features``.

    Only candles whose next minute exists and closes at a different price are included.
    """
    point = F.struct("time", "close")
    log_range = F.expr("abs(ln(high) - ln(low))")
    windowed = with_bounded_window(
        candles.select("symbol", "time", "low", "high", "open", "close"),
        ["symbol"],
        "time",
        bucket_start("time", MINUTE_BLOCK_SECONDS),
        lambda window: {
            "previous": F.lag(point).over(window),
            "next": F.lead(point).over(window),
            "usual": F.avg(log_range).over(window.rowsBetween(-_RECENT_CANDLES, 0))
            + 1e-6,
        },
        before=_RECENT_CANDLES,
        after=1,
    )
    return windowed.filter(
        f"next.time = time + {MINUTE} AND next.close != close"
    ).select(
        "symbol",
        "time",
        F.expr("next.close > close AS went_up"),
        F.array(*map(F.expr, _FEATURES)).alias("features"),
    )


def fit_move_model(examples: DataFrame) -> MoveModel:
    """Fit on all ``examples``, falling back to a smoothed base rate if either class is missing."""
    n_up, n_down = examples.selectExpr(
        "count_if(went_up)", "count_if(NOT went_up)"
    ).first()
    if not n_up or not n_down:
        return MoveModel(log((n_up + 1) / (n_down + 1)))
    training = examples.select(
        F.col("went_up").cast("double").alias("label"),
        array_to_vector(F.col("features")).alias("features"),
    )
    # The L2 penalty acts as a fixed prior: it stabilizes small samples and vanishes on large ones.
    estimator = LogisticRegression(
        regParam=20 / (n_up + n_down), tol=1e-5, maxIter=2**31 - 1
    )
    lr_model = estimator.fit(training)
    weights = tuple(round(float(weight), _DECIMALS) for weight in lr_model.coefficients)
    return MoveModel(round(lr_model.intercept, _DECIMALS), weights)


def score_moves(candles: DataFrame, train_until: TimeLike) -> DataFrame:
    """Train on labels known before ``train_until``, and predict ``p_up`` for later examples."""
    cutoff = to_whole_epoch_seconds(train_until)
    examples = materialize(build_move_examples(candles))
    model = fit_move_model(examples.filter(f"time + {MINUTE} < {cutoff}"))
    return examples.filter(f"time >= {cutoff}").select(
        "symbol", "time", "went_up", model.probability().alias("p_up")
    )
