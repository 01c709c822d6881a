"""Queries for returns, indicators, rankings and cross-symbol analytics."""

from pyspark.sql import DataFrame, SparkSession

from candleworks.analytics import (
    conversion,
    correlation,
    indicators,
    portfolios,
    rankings,
    returns,
)
from candleworks.analytics.cointegration import find_cointegrated_pairs
from candleworks.analytics.exits import barrier_exits
from candleworks.queries.inputs import (
    DAILY_CTE,
    MINUTES_CTE,
    build_day_sql,
    load_minute_candles,
    build_month_sql,
)

_HOURS_CTE = f"""{MINUTES_CTE},
hours AS (
    SELECT symbol, minutes.time // 3600 * 3600 AS time, min(low) AS low, max(high) AS high,
        arg_max(close, minutes.time) AS close
    FROM minutes GROUP BY ALL)"""

_PAIRS_CTE = f"""{DAILY_CTE},
pairs AS MATERIALIZED (
    SELECT a.symbol, b.symbol AS peer, corr(a.log_return, b.log_return) AS correlation,
        count(*) AS n_days
    FROM daily a JOIN daily b ON a.day = b.day AND a.symbol <> b.symbol
    WHERE a.log_return IS NOT NULL AND b.log_return IS NOT NULL
    GROUP BY ALL
    HAVING n_days >= 10
        AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return))"""


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily closes, log returns and cumulative growth from minute candles."""
    closes_df = returns.daily_closes(load_minute_candles(spark, data_dir))
    return closes_df.select("symbol", "day", "close", "log_return", "growth")


DAILY_RETURNS_SQL = f"""
WITH {DAILY_CTE}
SELECT symbol, day, close, log_return,
    close / arg_min(close, day) OVER (PARTITION BY symbol) AS growth
FROM daily"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized and range-based (Parkinson) volatility from minute candles."""
    return returns.daily_volatility(load_minute_candles(spark, data_dir))


REALIZED_VOLATILITY_SQL = f"""
WITH {MINUTES_CTE},
steps AS (
    SELECT *, ln(close / lag(close) OVER (PARTITION BY symbol, day ORDER BY time)) AS step
    FROM (SELECT *, {build_day_sql("time")} AS day FROM minutes))
SELECT symbol, day, count(step) AS n_returns, sqrt(sum(step ^ 2)) AS realized,
    sqrt(sum(ln(high / low) ^ 2 / (4 * ln(2)))) AS range_based
FROM steps GROUP BY ALL"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery times."""
    return returns.max_drawdowns(load_minute_candles(spark, data_dir))


MAX_DRAWDOWN_SQL = f"""
WITH {MINUTES_CTE},
falls AS (
    SELECT symbol, time, max(close) OVER (PARTITION BY symbol ORDER BY time) AS peak,
        1 - close / peak AS drawdown
    FROM minutes),
worst AS (
    SELECT * FROM falls
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, time) = 1)
SELECT symbol, drawdown, min(m.time) FILTER (drawdown > 0 AND close = peak) AS peak_time,
    min(w.time) FILTER (drawdown > 0) AS trough_time,
    min(m.time) FILTER (drawdown > 0 AND m.time > w.time AND close >= peak) AS recovery_time
FROM worst w JOIN minutes m USING (symbol) GROUP BY ALL"""


def moving_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands on hourly closes (20-bar SMA, two standard deviations)."""
    return indicators.bollinger_bands(load_minute_candles(spark, data_dir))


MOVING_BANDS_SQL = f"""
WITH {_HOURS_CTE}
SELECT symbol, time, close, avg(close) OVER recent AS sma,
    sma + 2 * stddev_pop(close) OVER recent AS upper_band,
    sma - 2 * stddev_pop(close) OVER recent AS lower_band
FROM hours WINDOW recent AS (PARTITION BY symbol ORDER BY time ROWS 19 PRECEDING)
QUALIFY count(*) OVER recent = 20"""


def rolling_24h_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 24-hour low, high, open and volume for each minute candle."""
    return indicators.trailing_day(load_minute_candles(spark, data_dir))


ROLLING_24H_STATS_SQL = f"""
WITH {MINUTES_CTE}
SELECT symbol, time, min(low) OVER past AS low_24h, max(high) OVER past AS high_24h,
    first_value(open) OVER past AS open_24h, sum(volume) OVER past AS volume_24h,
    count(*) OVER past AS n_candles
FROM minutes WINDOW past AS (PARTITION BY symbol ORDER BY time RANGE 86399 PRECEDING)"""


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-period EMAs, MACD and signal line over all minute candles."""
    return indicators.compute_macd(load_minute_candles(spark, data_dir))


EMA_MACD_SQL = f"""
WITH RECURSIVE {MINUTES_CTE},
numbered AS MATERIALIZED (
    SELECT symbol, time, close, row_number() OVER (PARTITION BY symbol ORDER BY time) AS n
    FROM minutes),
walk AS (
    SELECT symbol, time, n, close AS ema12, close AS ema26, CAST(0 AS DOUBLE) AS signal
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT c.symbol, c.time, c.n, ema12 + 2 / 13 * (close - ema12) AS fast,
        ema26 + 2 / 27 * (close - ema26) AS slow, signal + 2 / 10 * (fast - slow - signal)
    FROM walk JOIN numbered c ON c.symbol = walk.symbol AND c.n = walk.n + 1)
SELECT symbol, time, ema12, ema26, ema12 - ema26 AS macd, signal FROM walk"""


def rsi_and_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period relative strength index and average true range on hourly bars."""
    return indicators.compute_rsi_and_atr(load_minute_candles(spark, data_dir))


RSI_AND_TRUE_RANGE_SQL = f"""
WITH RECURSIVE {_HOURS_CTE},
steps AS MATERIALIZED (
    SELECT symbol, time, row_number() OVER in_order AS n, lag(close) OVER in_order AS p,
        greatest(close - p, 0) AS gain, greatest(p - close, 0) AS loss,
        greatest(high, p) - least(low, p) AS span
    FROM hours WINDOW in_order AS (PARTITION BY symbol ORDER BY time)),
walk AS (
    SELECT symbol, max(time) AS time, max(n) AS n, avg(gain) AS up, avg(loss) AS down,
        avg(span) AS atr
    FROM steps WHERE n BETWEEN 2 AND 15 GROUP BY symbol HAVING count(*) = 14
    UNION ALL
    SELECT s.symbol, s.time, s.n, (13 * up + gain) / 14, (13 * down + loss) / 14,
        (13 * atr + span) / 14
    FROM walk JOIN steps s ON s.symbol = walk.symbol AND s.n = walk.n + 1)
SELECT symbol, time, 100 * up / nullif(up + down, 0) AS rsi, atr FROM walk"""


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top five gainers and top five losers."""
    return rankings.biggest_movers(load_minute_candles(spark, data_dir))


TOP_MOVERS_SQL = f"""
WITH {DAILY_CTE}
SELECT day, 'gainer' AS side,
    CAST(row_number() OVER (PARTITION BY day ORDER BY ratio DESC, symbol) AS INTEGER) AS place,
    symbol, ratio
FROM daily WHERE ratio > 1 QUALIFY place <= 5
UNION ALL
SELECT day, 'loser',
    CAST(row_number() OVER (PARTITION BY day ORDER BY ratio, symbol) AS INTEGER) AS place,
    symbol, ratio
FROM daily WHERE ratio < 1 QUALIFY place <= 5"""


def liquidity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols by monthly turnover within their quote currency."""
    return rankings.turnover_ranks(load_minute_candles(spark, data_dir))


LIQUIDITY_RANKING_SQL = f"""
WITH {MINUTES_CTE},
months AS (
    SELECT {build_month_sql("time")} AS ym, symbol, split_part(symbol, '-', 2) AS quote,
        sum(close * volume) AS turnover, count(*) AS active_minutes
    FROM minutes WHERE volume > 0 AND len(string_split(symbol, '-')) = 2 GROUP BY ALL)
SELECT *, turnover / sum(turnover) OVER (PARTITION BY ym, quote) AS share,
    CAST(row_number() OVER (PARTITION BY ym, quote ORDER BY turnover DESC, symbol) AS INTEGER)
        AS place
FROM months"""


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's top five peers by correlation of daily returns."""
    return correlation.closest_peers(load_minute_candles(spark, data_dir))


CORRELATED_PEERS_SQL = f"""
WITH {_PAIRS_CTE}
SELECT symbol, CAST(row_number()
        OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer) AS INTEGER) AS place,
    peer, correlation, n_days
FROM pairs QUALIFY place <= 5"""


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into connected components linked by strongly correlated daily returns."""
    return correlation.linked_clusters(load_minute_candles(spark, data_dir))


CORRELATION_CLUSTERS_SQL = f"""
WITH RECURSIVE {_PAIRS_CTE},
links AS (SELECT symbol, peer FROM pairs WHERE correlation >= 0.7),
reach AS (
    SELECT symbol, symbol AS member FROM daily
    UNION SELECT reach.symbol, peer FROM reach JOIN links ON links.symbol = member)
SELECT symbol, min(member) AS cluster, count(*) AS cluster_size,
    (SELECT count(*) FROM links WHERE links.symbol = reach.symbol) AS n_links
FROM reach GROUP BY symbol"""


def cross_quote_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean, min and max ratio of each asset's USDT price to its USD price."""
    return conversion.quote_premium(load_minute_candles(spark, data_dir))


CROSS_QUOTE_PREMIUM_SQL = f"""
WITH {MINUTES_CTE}
SELECT usd.symbol[:-5] AS base, {build_day_sql("usd.time")} AS day, count(*) AS n_minutes,
    avg(usdt.close / usd.close) AS mean_ratio, min(usdt.close / usd.close) AS min_ratio,
    max(usdt.close / usd.close) AS max_ratio
FROM minutes usd JOIN minutes usdt ON usdt.symbol = usd.symbol || 'T' AND usdt.time = usd.time
WHERE ends_with(usd.symbol, '-USD') GROUP BY ALL"""


def usd_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's daily USD rate, using multi-hop cross rates where necessary."""
    return conversion.dollar_rates(load_minute_candles(spark, data_dir))


USD_CONVERSION_RATES_SQL = f"""
WITH RECURSIVE {DAILY_CTE},
arcs AS MATERIALIZED (
    SELECT day, symbol, unnest(parts) AS asset, unnest(list_reverse(parts)) AS towards,
        unnest([close, 1 / close]) AS worth
    FROM (SELECT *, string_split(symbol, '-') AS parts FROM daily) WHERE len(parts) = 2),
routes(day, asset, hops, via, usd_rate) USING KEY (day, asset) AS (
    SELECT DISTINCT day, asset, 0, CAST(NULL AS VARCHAR), CAST(1 AS DOUBLE)
    FROM arcs WHERE asset = 'USD'
    UNION ALL
    SELECT a.day, a.asset, min(hops) + 1, min(symbol), arg_min(worth * usd_rate, symbol)
    FROM arcs a JOIN routes r ON r.day = a.day AND r.asset = a.towards
    WHERE NOT EXISTS (SELECT 1 FROM recurring.routes k WHERE k.day = a.day AND k.asset = a.asset)
    GROUP BY a.day, a.asset)
SELECT * FROM (SELECT DISTINCT day, asset FROM arcs) LEFT JOIN routes USING (day, asset)"""


def backtest_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a moving-average crossover strategy per symbol, net of fees, vs. buy-and-hold."""
    return portfolios.crossover_results(load_minute_candles(spark, data_dir))


BACKTEST_CROSSOVER_SQL = f"""
WITH {_HOURS_CTE},
positions AS (
    SELECT *, row_number() OVER run >= slow
        AND avg(close) OVER (run ROWS fast - 1 PRECEDING)
            > 1.000000001 * avg(close) OVER (run ROWS slow - 1 PRECEDING) AS holds
    FROM hours, unnest([5, 10, 20]) f(fast), unnest([50, 100, 200]) s(slow)
    WINDOW run AS (PARTITION BY symbol, fast, slow ORDER BY time)),
steps AS (
    SELECT *, lag(holds, 1, false) OVER run AS held, close / lag(close) OVER run AS ratio
    FROM positions WINDOW run AS (PARTITION BY symbol, fast, slow ORDER BY time))
SELECT symbol, fast, slow, count(*) FILTER (holds <> held) AS n_trades,
    product(if(held, ratio, 1) * if(holds <> held, 0.999, 1) ORDER BY time) AS final_equity,
    arg_max(close, time) / arg_min(close, time) AS buy_and_hold
FROM steps GROUP BY ALL"""


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily turnover-weighted index of all USD symbols, rebalanced monthly."""
    return portfolios.turnover_index(load_minute_candles(spark, data_dir))


MARKET_INDEX_SQL = f"""
WITH {MINUTES_CTE},
dollars AS (SELECT *, {build_day_sql("time")} AS day FROM minutes WHERE ends_with(symbol, '-USD')),
closes AS (SELECT symbol, day, arg_max(close, time) AS close FROM dollars GROUP BY ALL),
calendar AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
    FROM dollars),
members AS (
    SELECT symbol, last_day(day) AS base_day, arg_max(close, time) AS base,
        sum(close * volume) FILTER (volume > 0) AS weight
    FROM dollars GROUP BY ALL HAVING weight > 0),
changes AS (
    SELECT d.day, sum(weight * (close / base)) / sum(weight) AS ratio, count(*) AS n_members,
        count(*) FILTER (c.day < d.day) AS n_stale
    FROM calendar d JOIN members m ON last_day(d.day) = last_day(base_day + 1)
    ASOF JOIN closes c ON c.symbol = m.symbol AND c.day <= d.day GROUP BY ALL)
SELECT day, 100 * coalesce((
        SELECT product(e.ratio) FROM changes e
        WHERE e.day = calendar.day OR e.day < calendar.day AND e.day = last_day(e.day)
    ), 1) AS level,
    coalesce(n_members, 0) AS n_members, coalesce(n_stale, 0) AS n_stale
FROM calendar LEFT JOIN changes USING (day)"""


def simulate_stop_and_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a buy at each minute close with a 2% stop-loss, 4% take-profit and 24h timeout."""
    return barrier_exits(load_minute_candles(spark, data_dir))


SIMULATE_STOP_AND_TARGET_SQL = f"""
WITH {MINUTES_CTE},
entries AS (
    SELECT symbol, time, close AS entry_price, close * 0.98::DOUBLE AS stop,
        close * 1.04::DOUBLE AS target, time + 86400 AS deadline,
        max(time) OVER (PARTITION BY symbol) AS last_time
    FROM minutes),
exits AS (
    SELECT e.*, c.time AS sold_at, c.open, c.close, CASE
        WHEN c.time > e.time AND low <= stop THEN 'stop'
        WHEN c.time > e.time AND high >= target THEN 'target'
        WHEN last_time < deadline THEN 'open' ELSE 'timeout' END AS outcome
    FROM entries e JOIN minutes c ON c.symbol = e.symbol AND c.time BETWEEN e.time AND deadline
    QUALIFY row_number() OVER (PARTITION BY e.symbol, e.time
        ORDER BY if(outcome IN ('stop', 'target'), c.time, NULL) NULLS LAST, c.time DESC) = 1)
SELECT symbol, time, entry_price, outcome, if(outcome = 'open', NULL, sold_at) AS exit_time,
    CASE outcome WHEN 'stop' THEN least(stop, open) WHEN 'target' THEN target
        WHEN 'timeout' THEN close END AS exit_price
FROM exits"""


def screen_cointegrated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of USD symbols whose hedged spread is mean-reverting (Engle-Granger test)."""
    return find_cointegrated_pairs(
        load_minute_candles(spark, data_dir).filter("endswith(symbol, '-USD')")
    )


SCREEN_COINTEGRATED_PAIRS_SQL = f"""
WITH {MINUTES_CTE},
hours AS (
    SELECT symbol, time // 3600 AS hour, ln(arg_max(close, time)) AS price
    FROM minutes WHERE ends_with(symbol, '-USD') GROUP BY ALL),
common AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, a.hour, a.price AS y, b.price AS x
    FROM hours a JOIN hours b ON a.hour = b.hour AND a.symbol < b.symbol),
hedges AS (
    SELECT symbol_a, symbol_b, count(*) AS n_hours, regr_slope(y, x) AS hedge_ratio,
        avg(y) AS mean_y, avg(x) AS mean_x
    FROM common GROUP BY ALL HAVING n_hours >= 10 AND min(x) < max(x) AND min(y) < max(y)),
spreads AS (
    SELECT *, y - mean_y - hedge_ratio * (x - mean_x) AS spread,
        lag(spread) OVER (PARTITION BY symbol_a, symbol_b ORDER BY hour) AS previous,
        spread - previous AS change
    FROM common JOIN hedges USING (symbol_a, symbol_b)),
slopes AS (
    SELECT *, sum(previous * change) OVER pair / sum(previous ** 2) OVER pair AS reversion
    FROM spreads WINDOW pair AS (PARTITION BY symbol_a, symbol_b))
SELECT symbol_a, symbol_b, n_hours, hedge_ratio, reversion, reversion
    / sqrt(sum((change - reversion * previous) ** 2) / (n_hours - 2) / sum(previous ** 2)) AS t_stat
FROM slopes GROUP BY symbol_a, symbol_b, n_hours, hedge_ratio, reversion
HAVING max(abs(spread)) > 1e-6 AND t_stat < -3.34
    AND sum((change - reversion * previous) ** 2) > 1e-24 * sum(change ** 2)"""
