"""Test models against NumPy reference computations and simulated data with known ground truth."""

from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest

from candleworks.market import DAY, HOUR
from candleworks.models import (
    anomalies,
    daily_range,
    factors,
    garch,
    next_move,
    regimes,
    segments,
)
from candleworks.queries import models
from candleworks.queries.inputs import DAILY_CTE, MINUTES_CTE, build_day_sql
from candleworks.schemas import CANDLES_SCHEMA, TRADE_TICKS_SCHEMA
from candleworks.scratch import materialize
from tests.builders import candle
from tests.comparison import collect_sorted_rows, run_sql, to_pandas
from tests.made_up_market import FEBRUARY_START, MARCH_START, utc_datetime
from tests.settings import overridden


def query_minute_candles(data_dir, sql):
    return run_sql(data_dir, f"WITH {MINUTES_CTE} {sql}").to_pandas()


def area_under_curve(scores, labels):
    labels = np.asarray(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def make_hourly_candles(symbol, returns, hours=None):
    closes = np.exp(np.cumsum(returns))
    return [
        candle(FEBRUARY_START + h * HOUR, closes[h], symbol)
        for h in hours or range(len(closes))
    ]


def test_range_forecasts_match_least_squares(spark, data_dir):
    examples = query_minute_candles(
        data_dir,
        f"""SELECT *, 1 AS one, lag(actual) OVER past AS previous,
            avg(actual) OVER (past ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS recent
        FROM (SELECT symbol, {build_day_sql("time")} AS day,
            ln(0.001 + abs(ln(max(high) / min(low)))) AS actual FROM minutes GROUP BY ALL)
        WINDOW past AS (PARTITION BY symbol ORDER BY day)
        QUALIFY row_number() OVER past > 5 ORDER BY symbol, day""",
    )
    features = examples[["one", "previous", "recent"]].to_numpy()
    is_holdout = (examples["day"] >= date(2024, 3, 1)).to_numpy()
    weights = np.linalg.lstsq(features[~is_holdout], examples["actual"][~is_holdout])[0]
    forecasts = to_pandas(models.forecast_daily_range(spark, data_dir)).sort_values(
        ["symbol", "day"]
    )
    assert forecasts["actual"].to_numpy() == pytest.approx(
        examples["actual"][is_holdout].to_numpy()
    )
    assert forecasts["predicted"].to_numpy() == pytest.approx(
        features[is_holdout] @ weights, abs=1e-9
    )


def test_range_forecasts_with_constant_or_no_history(frame):
    constant_df = frame(
        CANDLES_SCHEMA, [candle(MARCH_START + day * DAY) for day in range(-9, 1)]
    )
    ((predicted,),) = collect_sorted_rows(
        daily_range.forecast_ranges(constant_df, MARCH_START), "predicted"
    )
    assert predicted == pytest.approx(np.log(0.001))
    assert set(
        collect_sorted_rows(
            daily_range.forecast_ranges(constant_df, FEBRUARY_START), "predicted"
        )
    ) == {(None,)}


def test_next_move_beats_candle_body_baseline_on_holdout(spark, sample_dir):
    expected = query_minute_candles(
        sample_dir,
        f"""SELECT a.symbol, a.time, b.close > a.close AS went_up, ln(a.open / a.close) AS body
        FROM minutes a JOIN minutes b ON a.symbol = b.symbol AND b.time = a.time + 60
        WHERE a.close <> b.close AND a.time >= {MARCH_START}""",
    )
    scored = to_pandas(models.predict_next_move(spark, sample_dir))
    merged = scored.merge(expected)
    assert len(scored) == len(merged) == len(expected)
    labels = merged["went_up"]
    assert area_under_curve(merged["p_up"], labels) >= area_under_curve(
        merged["body"], labels
    )
    assert ((merged["p_up"] - labels) ** 2).mean() < 0.25


def test_next_move_scores_are_deterministic_without_lookahead(spark, frame):
    closes = np.exp(np.random.default_rng(1).normal(0, 0.01, 900))
    rows = [
        candle(MARCH_START + 60 * (i - 700), close) for i, close in enumerate(closes)
    ]
    full_scores = collect_sorted_rows(
        next_move.score_moves(frame(CANDLES_SCHEMA, rows), MARCH_START)
    )
    with overridden(spark, "spark.sql.shuffle.partitions", 3):
        prefix_scores = collect_sorted_rows(
            next_move.score_moves(frame(CANDLES_SCHEMA, rows[799::-1]), MARCH_START)
        )
    assert len(prefix_scores) == 99 and prefix_scores == full_scores[:99]


def test_next_move_falls_back_to_base_rate_for_single_class(frame):
    rising_df = frame(
        CANDLES_SCHEMA, [candle(MARCH_START + 60 * i, 100.0 + i) for i in range(-9, 2)]
    )
    assert collect_sorted_rows(
        next_move.score_moves(rising_df, MARCH_START), "p_up"
    ) == [(pytest.approx(0.9),)]


def garch_loss(returns, omega, alpha, beta):
    """Compute the GARCH(1,1) loss and one-step-ahead variance with a reference loop."""
    variance, total_loss = np.mean(returns**2), 0.0
    for value in returns:
        total_loss += np.log(variance) + value**2 / variance
        variance = omega + alpha * value**2 + beta * variance
    return total_loss / len(returns), variance


def test_garch_fits_are_consistent_and_beat_grid_search(spark, data_dir):
    closes = query_minute_candles(
        data_dir,
        "SELECT symbol, time // 3600, arg_max(close, time) AS close FROM minutes "
        "GROUP BY ALL ORDER BY ALL",
    )
    returns_by_symbol = {
        symbol: np.diff(np.log(close))
        for symbol, close in closes.groupby("symbol")["close"]
    }
    fits = models.fit_garch_volatility(spark, data_dir).collect()
    eligible = {
        symbol
        for symbol, returns in returns_by_symbol.items()
        if len(returns) >= 30 and returns.any()
    }
    assert {fit.symbol for fit in fits} == eligible
    alphas, betas = np.array([(a, b) for a in range(20) for b in range(20 - a)]).T / 20
    for fit in fits:
        returns = returns_by_symbol[fit.symbol]
        assert fit.n_returns == len(returns)
        assert (
            fit.omega > 0 and min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta < 1
        )
        recomputed = garch_loss(returns, fit.omega, fit.alpha, fit.beta)
        assert (fit.loss, fit.next_variance) == pytest.approx(recomputed, rel=1e-8)
        omegas = np.mean(returns**2) * (1 - alphas - betas)
        assert fit.loss <= garch_loss(returns, omegas, alphas, betas)[0].min() + 1e-7


def test_garch_recovers_simulated_parameters(frame):
    variance, returns = 1e-4, []
    for shock in np.random.default_rng(1).normal(size=8000):
        returns.append(shock * variance**0.5)
        variance = 4e-6 + 0.13 * returns[-1] ** 2 + 0.83 * variance
    fit = garch.fit_garch(
        frame(CANDLES_SCHEMA, make_hourly_candles("A-USD", returns))
    ).first()
    observed = np.array(returns[1:])
    estimate = np.array([fit.omega, fit.alpha, fit.beta])
    perturbed_params = estimate * np.array(list(product([0.999, 1, 1.001], repeat=3)))
    assert fit.loss <= garch_loss(observed, *perturbed_params.T)[0].min() + 1e-9
    # The true parameters must lie in the 95% likelihood-ratio confidence region (3 degrees of freedom).
    assert (
        0
        <= (garch_loss(observed, 4e-6, 0.13, 0.83)[0] - fit.loss) * len(observed)
        < 7.81
    )


def test_symbols_are_assigned_to_nearest_centroid(spark, data_dir):
    expected = query_minute_candles(
        data_dir,
        """SELECT ln(count(*)), avg(abs(ln(high / low))),
            ln(1 + avg(close * if(volume > 0, volume, 0)))
        FROM minutes GROUP BY symbol ORDER BY symbol""",
    ).to_numpy()
    actual = to_pandas(models.segment_symbols(spark, data_dir)).sort_values("symbol")
    assert actual[["activity", "swing", "turnover"]].to_numpy() == pytest.approx(
        expected
    )
    labels = actual["segment"].to_numpy()
    assert pd.unique(labels).tolist() == [0, 1, 2, 3]
    points = expected / expected.std(axis=0)
    centroids = np.array(
        [points[labels == segment_id].mean(axis=0) for segment_id in range(4)]
    )
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).all()
    with overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        rerun_rows = collect_sorted_rows(
            models.segment_symbols(spark, data_dir), "symbol", "segment"
        )
    assert rerun_rows == list(zip(actual["symbol"], labels))


@pytest.mark.parametrize(
    ("prices", "expected"), [([2, 2], [0, 0]), ([5, 2, 5, 9], [0, 1, 0, 2])]
)
def test_segment_count_is_capped_by_distinct_feature_vectors(frame, prices, expected):
    rows = [
        candle(FEBRUARY_START, float(price), f"S{i}") for i, price in enumerate(prices)
    ]
    actual = collect_sorted_rows(
        segments.segment(frame(CANDLES_SCHEMA, rows)), "symbol", "segment"
    )
    assert [segment_id for _, segment_id in actual] == expected


def test_factors_match_svd(spark, data_dir):
    returns = run_sql(data_dir, f"WITH {DAILY_CTE} FROM daily").to_pandas()
    matrix = returns.pivot(index="day", columns="symbol", values="log_return")
    matrix = matrix.loc[:, matrix.count() >= 10]
    _, singular_values, components = np.linalg.svd((matrix - matrix.mean()).fillna(0))
    actual = to_pandas(models.return_factors(spark, data_dir)).sort_values("symbol")
    assert len(actual) == 3 * len(matrix.columns)
    for factor_id, rows in actual.groupby("factor"):
        component = components[factor_id - 1]
        expected_loadings = component * np.sign(component[np.abs(component).argmax()])
        assert rows["loading"].to_numpy() == pytest.approx(expected_loadings, abs=1e-9)
        explained_ratio = singular_values[factor_id - 1] ** 2 / np.sum(
            singular_values**2
        )
        assert rows["explained"].to_numpy() == pytest.approx(explained_ratio)


def test_factors_match_svd_for_over_twenty_years_of_history(frame):
    returns = np.random.default_rng(3).normal(0, 0.01, (8000, 5))
    closes = np.exp(np.vstack([np.zeros(5), returns]).cumsum(axis=0))
    rows = [
        candle(day * DAY, close, f"S{n}") for (day, n), close in np.ndenumerate(closes)
    ]
    actual = to_pandas(factors.compute_factor_loadings(frame(CANDLES_SCHEMA, rows)))
    loadings = actual.pivot(
        index="factor", columns="symbol", values="loading"
    ).to_numpy()
    components = np.linalg.svd(returns - returns.mean(axis=0), full_matrices=False).Vh[
        :3
    ]
    assert np.abs(loadings) == pytest.approx(np.abs(components), abs=1e-9)


def test_top_eigenpairs_converge_on_noise_requiring_restarts():
    returns = np.random.default_rng(4).normal(size=(900, 700))
    eigenvalues, eigenvectors = factors._compute_top_eigenpairs(
        lambda x: returns.T @ (returns @ x), 700, 3
    )
    _, singular_values, components = np.linalg.svd(returns)
    assert eigenvalues == pytest.approx(singular_values[:3] ** 2)
    assert np.abs(eigenvectors.T) == pytest.approx(np.abs(components[:3]), abs=1e-8)


def test_zero_return_hours_count_as_elapsed_time_but_not_as_shocks():
    shocks = np.array([0, 1.0, 0, 0, -1.0, 0])
    calm, turbulent = regimes._compute_sufficient_statistics(
        regimes.RegimeModel(), np.arange(6) * HOUR, shocks
    )
    _, _, n_shocks, _, n_hours, _ = np.add(calm, turbulent)
    assert (n_shocks, n_hours) == pytest.approx((2, 5), rel=1e-3)


def test_zero_variance_factors_are_dropped(frame):
    doubling_rows = [
        candle(FEBRUARY_START + day * DAY, 2.0**day, "STEADY") for day in range(13)
    ]
    varying_rows = [
        candle(FEBRUARY_START + day * DAY, 1.0 + day % 3, "MOVING") for day in range(13)
    ]
    assert factors.compute_factor_loadings(
        frame(CANDLES_SCHEMA, doubling_rows)
    ).isEmpty()
    loadings_df = factors.compute_factor_loadings(
        frame(CANDLES_SCHEMA, doubling_rows + varying_rows)
    )
    assert collect_sorted_rows(
        loadings_df, "symbol", "factor", "round(loading, 9)", "round(explained, 9)"
    ) == [
        ("MOVING", 1, 1, 1),
        ("STEADY", 1, 0, 1),
    ]


def test_regime_posteriors_match_brute_force_path_enumeration():
    model = regimes.RegimeModel(scales=(0.8, 2.5), leave=(0.1, 0.3))
    hours = np.array([0, 1, 4, 6])
    shocks = np.array([0.3, -2.5, 4.0, 0.1])
    stationary, transition_matrix = model.transitions(np.array([np.inf, 1]))
    likelihood = 0.0
    turbulent_mass = np.zeros(4)
    transition_mass = np.zeros((2, 2))
    for path in map(np.array, product([0, 1], repeat=7)):
        path_prob = (
            stationary[0, path[0]] * transition_matrix[path[:-1], path[1:]].prod()
        )
        path_prob *= model.densities(shocks)[np.arange(4), path[hours]].prod()
        likelihood = likelihood + path_prob
        turbulent_mass = turbulent_mass + path_prob * path[hours]
        np.add.at(transition_mass, (path[:-1], path[1:]), path_prob)
    pair_posteriors, log_likelihood = regimes._compute_posteriors(
        model, hours * HOUR, shocks
    )
    assert log_likelihood == pytest.approx(np.log(likelihood))
    assert regimes._compute_expected_transitions(
        model, np.diff(hours), pair_posteriors[1:]
    ) == pytest.approx(transition_mass / likelihood)
    assert pair_posteriors[:, :, 1].sum(axis=1) == pytest.approx(
        turbulent_mass / likelihood
    )


def test_hidden_regimes_are_recovered_across_scales_gaps_and_outliers(frame):
    rng = np.random.default_rng(1)
    rows = make_hourly_candles("PEGGED", np.zeros(50))
    ground_truth = []
    for symbol, scale, trade_prob in (
        ("BUSY", 1e-3, 1.0),
        ("WILD", 3e-2, 0.9),
        ("THIN", 1e-2, 0.4),
    ):
        is_turbulent = np.repeat(rng.random(25) < 0.3, 60)
        returns = rng.normal(size=1500) * scale * np.where(is_turbulent, 4, 1)
        returns[700:702] += [50 * scale, -50 * scale]
        traded_hours = np.flatnonzero(rng.random(1500) < trade_prob).tolist()
        rows += make_hourly_candles(symbol, returns, traded_hours)
        ground_truth += [
            (symbol, FEBRUARY_START + hour * HOUR, flag)
            for hour, flag in enumerate(is_turbulent)
        ]
    labelled = to_pandas(regimes.label_regimes(frame(CANDLES_SCHEMA, rows)))
    assert len(labelled) == len(rows) - 4
    assert set(labelled[labelled["symbol"] == "PEGGED"]["regime"]) == {"calm"}
    merged = labelled.merge(
        pd.DataFrame(ground_truth, columns=["symbol", "time", "truth"])
    )
    is_correct = (merged["regime"] == "turbulent") == merged["truth"]
    assert is_correct.groupby(merged["symbol"]).mean().min() > 0.93


def test_frequent_outliers_are_not_fitted_as_a_regime(frame):
    rng = np.random.default_rng(2)
    log_closes = np.cumsum(rng.normal(0, 0.01, 2000)) + 3 * (rng.random(2000) < 0.02)
    rows = make_hourly_candles("A-USD", np.diff(log_closes))
    model = regimes.fit_regimes(
        materialize(regimes.build_shock_histories(frame(CANDLES_SCHEMA, rows)))
    )
    assert model.scales[1] < 2 * model.scales[0]


def simulate_minute_trades(rng, price, size_scale, kind):
    """Return synthetic prices and sizes for one minute of normal, pump or wash trading."""
    n_trades = 1 + rng.poisson(5)
    log_returns = rng.normal(0, 4e-4, n_trades)
    sizes = rng.lognormal(0, 0.7, n_trades)
    if kind == "pump":
        log_returns = rng.normal(5e-4, 4e-4, 30)
        sizes = rng.lognormal(1, 0.7, 30)
    if kind == "wash":
        log_returns = rng.normal(0, 1e-5, 40)
        sizes = np.full(40, 2.0)
    return price * np.exp(np.cumsum(log_returns)), sizes * size_scale


def test_injected_anomalies_are_detected_and_classified(frame):
    rng = np.random.default_rng(1)
    candles, trades, ground_truth = [], [], []
    for symbol, price, size_scale in (("DEAR", 5e4, 1e-3), ("CHEAP", 1e-4, 1e6)):
        for time in range(FEBRUARY_START, FEBRUARY_START + 90_000, 60):
            kind = rng.choice(
                ["normal", "pump", "wash", "fault"], p=[0.97, 0.01, 0.01, 0.01]
            )
            prices, sizes = simulate_minute_trades(rng, price, size_scale, kind)
            price = prices[-1]
            close = price * (1.02 if kind == "fault" else 1)
            values = (
                prices.min(),
                max(prices.max(), close),
                prices[0],
                close,
                sizes.sum(),
            )
            candles.append((symbol, 60, time, *values, 1))
            minute_trades = enumerate(zip(prices, sizes))
            trades += [
                (len(candles), pos, symbol, utc_datetime(time), *trade)
                for pos, trade in minute_trades
            ]
            ground_truth.append((symbol, time, kind))
    scored = to_pandas(
        anomalies.score_minutes(
            frame(CANDLES_SCHEMA, candles), frame(TRADE_TICKS_SCHEMA, trades)
        )
    )
    merged = scored.merge(
        pd.DataFrame(ground_truth, columns=["symbol", "time", "truth"])
    )
    assert len(merged) == len(candles) and np.isfinite(merged["score"]).all()
    assert area_under_curve(merged["score"], merged["truth"] != "normal") > 0.99
    recall = (merged["kind"] == merged["truth"]).groupby(merged["truth"]).mean()
    assert recall["normal"] > 0.99 and recall.min() > 0.85


def test_every_hourly_return_is_assigned_a_regime(spark, data_dir):
    hours = query_minute_candles(
        data_dir, "SELECT DISTINCT symbol, time // 3600 FROM minutes"
    )
    labelled = to_pandas(models.volatility_regimes(spark, data_dir))
    assert len(labelled) == len(hours) - hours["symbol"].nunique()
    assert labelled["p_turbulent"].between(0, 1).all()
    assert set(labelled["regime"]) == {"calm", "turbulent"}


def test_every_minute_is_scored_and_invalid_candles_are_flagged(spark, data_dir):
    minutes = query_minute_candles(
        data_dir, "SELECT symbol, time, low > high AS impossible FROM minutes"
    )
    scored = to_pandas(models.score_candle_anomalies(spark, data_dir)).merge(
        minutes, how="outer"
    )
    assert len(scored) == len(minutes) and scored.notna().all(axis=None)
    assert "normal" not in set(scored[scored["impossible"]]["kind"])
