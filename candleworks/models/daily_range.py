"""A linear model, pooled across symbols, that forecasts a day's price range from recent ranges."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions.prices import log_ratio
from candleworks.functions.times import (
    TimeLike,
    epoch_to_utc_date,
    to_whole_epoch_seconds,
)
from candleworks.scratch import materialize

_FEATURES = ("previous", "recent")
_RECENT_DAYS = 5

# Keeps the logarithm finite on days without price movement.
_MIN_RANGE = 0.001


@dataclass(frozen=True)
class RangeModel:
    """Regression coefficients for the previous day's range and the five-day mean range."""

    intercept: float
    slopes: tuple[float, ...]

    def prediction(self) -> Column:
        """Return the forecast expression for rows from :func:`build_range_examples`."""
        terms = (F.col(name) * slope for name, slope in zip(_FEATURES, self.slopes))
        return sum(terms, F.lit(self.intercept))


def build_range_examples(candles: DataFrame) -> DataFrame:
    """Return each day's ``actual`` log range and features, from a symbol's sixth trading day on."""
    window = Window.partitionBy("symbol").orderBy("day")
    daily_ranges = candles.groupBy(
        "symbol", epoch_to_utc_date("time").alias("day")
    ).agg(
        F.ln(F.abs(log_ratio(F.max("high"), F.min("low"))) + _MIN_RANGE).alias("actual")
    )
    with_features = daily_ranges.withColumns(
        {
            "number": F.row_number().over(window),
            "previous": F.lag("actual").over(window),
            "recent": F.avg("actual").over(window.rowsBetween(-_RECENT_DAYS, -1)),
        }
    )
    return with_features.filter(f"number > {_RECENT_DAYS}").drop("number")


def fit_range_model(examples: DataFrame) -> RangeModel | None:
    """Fit by least squares from means and covariances computed in a single pass.

    Returns None if ``examples`` is empty. Collinear features give the minimum-norm solution.
    """
    columns = (*_FEATURES, "actual")
    n_examples, means, covariances = examples.agg(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(*(F.array(*(F.covar_pop(a, b) for b in columns)) for a in _FEATURES)),
    ).first()
    if n_examples == 0:
        return None
    # Treat a feature that varies only by floating-point noise as constant.
    moments = np.where(np.abs(covariances) > 1e-24, covariances, 0.0)
    slopes = np.linalg.lstsq(moments[:, :-1], moments[:, -1], rcond=1e-12)[0]
    return RangeModel(float(means[-1] - slopes @ means[:-1]), tuple(slopes.tolist()))


def forecast_ranges(candles: DataFrame, train_until: TimeLike) -> DataFrame:
    """Fit on the days before ``train_until`` and forecast that day and all later ones."""
    examples = materialize(build_range_examples(candles))
    is_training = F.col("day") < epoch_to_utc_date(
        F.lit(to_whole_epoch_seconds(train_until))
    )
    model = fit_range_model(examples.filter(is_training))
    predicted = model.prediction() if model else F.lit(None).cast("double")
    return examples.filter(~is_training).select(
        "symbol", "day", "actual", predicted.alias("predicted")
    )
