"""Queries that train and apply models on the stored minute candles."""

from pyspark.sql import DataFrame, SparkSession

from candleworks.functions.times import TimeLike
from candleworks.models import (
    anomalies,
    daily_range,
    factors,
    garch,
    next_move,
    regimes,
    segments,
)
from candleworks.operators.trades import get_valid_trades
from candleworks.queries.inputs import landed, load_minute_candles

# Training cutoff: forecasting models train on data before this date and score the rest.
TRAIN_UNTIL = "2024-03-01"


def forecast_daily_range(
    spark: SparkSession, data_dir: str, train_until: TimeLike = TRAIN_UNTIL
) -> DataFrame:
    """Fit a pooled regression of daily price range on lagged ranges and forecast later days."""
    return daily_range.forecast_ranges(
        load_minute_candles(spark, data_dir), train_until
    )


def predict_next_move(
    spark: SparkSession, data_dir: str, train_until: TimeLike = TRAIN_UNTIL
) -> DataFrame:
    """Model the probability that the next minute closes higher and score later candles."""
    return next_move.score_moves(load_minute_candles(spark, data_dir), train_until)


def fit_garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model to each symbol's hourly returns and forecast one-step-ahead variance."""
    return garch.fit_garch(load_minute_candles(spark, data_dir))


def segment_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four segments by activity, price range and turnover."""
    return segments.segment(load_minute_candles(spark, data_dir))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three common factors of daily returns and each symbol's loadings."""
    return factors.compute_factor_loadings(load_minute_candles(spark, data_dir))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit latent low- and high-volatility regimes and label each symbol's hourly returns.

    Returns symbol, time, log_return, p_turbulent and regime.
    """
    return regimes.label_regimes(load_minute_candles(spark, data_dir))


def score_candle_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline and score every minute candle for pumps, wash trading and data faults.

    Returns symbol, time, pump_score, wash_score, fault_score, novelty_score, score and kind.
    """
    trades_df = get_valid_trades(landed(spark, data_dir, "trade_ticks"))
    return anomalies.score_minutes(load_minute_candles(spark, data_dir), trades_df)
