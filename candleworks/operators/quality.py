"""Data quality rules and cross-source reconciliation for stored and archived candles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.functions.symbols import (
    month_from_path,
    symbol_from_path,
    is_archive_path,
)
from candleworks.functions.times import bucket_start, epoch_to_utc_date, year_month
from candleworks.market import DAY, GRANULARITIES, MINUTE
from candleworks.operators.candles import (
    current_candles,
    deduplicate_by_rank,
    get_minute_candles,
    resample,
)
from candleworks.operators.joins import salted_join, with_non_null_keys
from candleworks.operators.ordered import (
    WindowFrame,
    WindowAggregate,
    with_balanced_blocks,
    with_bounded_window,
    with_running_aggregates,
)
from candleworks.schemas import CANDLE_KEY, PRICE_COLUMNS, SERIES_KEY, VALUE_COLUMNS
from candleworks.scratch import materialize

_INVALID_REASON = """CASE
    WHEN low IS NULL OR high IS NULL OR open IS NULL OR close IS NULL THEN 'missing_price'
    WHEN least(low, high, open, close) <= 0 THEN 'nonpositive_price'
    WHEN low > high THEN 'low_above_high'
    WHEN least(open, close) < low OR greatest(open, close) > high THEN 'outside_range'
    WHEN volume < 0 THEN 'negative_volume'
END"""


def validate_candles(candles: DataFrame) -> DataFrame:
    """Return the current candles with a validation failure ``reason``, which is null if valid."""
    return current_candles(candles).withColumn("reason", F.expr(_INVALID_REASON))


def count_archive_issues(rows: DataFrame) -> DataFrame:
    """Count misfiled, duplicate and conflicting rows per symbol and monthly folder of an archive.

    The archive doesn't record granularity, so it is inferred as the coarsest one that all
    timestamps align to.
    """
    archive_rows = rows.filter(is_archive_path("path"))
    folder_columns = [
        symbol_from_path("path").alias("symbol"),
        month_from_path("path").alias("ym"),
    ]
    values = F.struct(*VALUE_COLUMNS)
    timestamp_stats = (
        archive_rows.groupBy(*folder_columns, "time")
        .agg(
            F.count("*").alias("n"),
            (F.min(values) < F.max(values)).alias("in_conflict"),
        )
        .withColumn("own_month", year_month("time"))
    )
    granularity_exprs = (
        f"if(every(time % {granularity} = 0), {granularity}, NULL)"
        for granularity in GRANULARITIES
    )
    counts = timestamp_stats.groupBy("symbol", "ym").agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("count(*) AS n_times"),
        F.expr("sum(if(own_month = ym, 0, n)) AS n_misfiled"),
        F.expr("count_if(in_conflict) AS n_conflicts"),
        F.expr(f"greatest({', '.join(granularity_exprs)}) AS granularity"),
    )
    file_counts = (
        archive_rows.select("path")
        .distinct()
        .groupBy(*folder_columns)
        .agg(F.count("*").alias("n_files"))
    )
    return file_counts.join(counts, ["symbol", "ym"])


def build_revision_history(candles: DataFrame) -> DataFrame:
    """Build the revision history of every candle whose values changed between versions.

    A revision is valid from ``from_version`` until ``to_version``. Redelivering unchanged values
    does not create a revision.
    """
    values = F.struct(*VALUE_COLUMNS)
    versions = deduplicate_by_rank(candles, (*CANDLE_KEY, "version"), VALUE_COLUMNS)
    revised_keys = (
        versions.groupBy(*CANDLE_KEY)
        .agg((F.min(values) < F.max(values)).alias("changed"))
        .filter("changed")
    )
    histories = salted_join(
        versions, revised_keys, CANDLE_KEY, spread_by="version", how="left_semi"
    )
    changes = with_bounded_window(
        with_balanced_blocks(histories, CANDLE_KEY, ["version"]),
        CANDLE_KEY,
        "version",
        F.col("block"),
        lambda window: {"repeats": values.eqNullSafe(F.lag(values).over(window))},
        before=1,
    ).filter("NOT repeats")
    revisions = with_running_aggregates(
        materialize(changes),
        CANDLE_KEY,
        ["version"],
        "block",
        revision=WindowAggregate("sum", F.lit(1)),
        to_version=WindowAggregate("min", "version", WindowFrame.AFTER),
    )
    return revisions.selectExpr(
        *CANDLE_KEY,
        "int(revision) AS revision",
        "version AS from_version",
        "to_version",
        *VALUE_COLUMNS,
    )


def compare_granularities(
    candles: DataFrame, volume_tolerance: float = 1e-6
) -> DataFrame:
    """Compare each downloaded coarse candle with one resampled from the stored minute candles."""
    resampled = resample(get_minute_candles(candles)).select(
        *CANDLE_KEY, "n_minutes", F.struct(*VALUE_COLUMNS).alias("implied")
    )
    prices_match = " AND ".join(
        f"{price} <=> implied.{price}" for price in PRICE_COLUMNS
    )
    max_volume_diff = (
        f"{volume_tolerance}D * greatest(abs(volume), abs(implied.volume))"
    )
    status = f"""CASE
        WHEN n_minutes IS NULL THEN 'no_minutes'
        WHEN NOT ({prices_match}) THEN 'price_differs'
        WHEN volume <=> implied.volume OR abs(volume - implied.volume) <= {max_volume_diff} THEN 'match'
        ELSE 'volume_differs'
    END"""
    coarse_candles = current_candles(candles.filter(f"granularity > {MINUTE}"))
    return coarse_candles.join(resampled, list(CANDLE_KEY), "left").selectExpr(
        *CANDLE_KEY, "coalesce(n_minutes, 0) AS n_minutes", f"{status} AS status"
    )


def compare_delivered_with_stored(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Count ``delivered`` candles that are missing or outdated in the store, per series and month.

    Either case means that a page landed but was never stored, and should be ingested again.
    """

    def get_current_versions(candles: DataFrame, alias: str) -> DataFrame:
        version_struct = F.struct("version", *VALUE_COLUMNS).alias(alias)
        return current_candles(candles).select(*CANDLE_KEY, version_struct)

    return (
        get_current_versions(delivered, "delivered")
        .join(get_current_versions(stored, "stored"), list(CANDLE_KEY), "left")
        .groupBy(*SERIES_KEY, year_month("time").alias("ym"))
        .agg(
            F.expr("count(*) AS n_delivered"),
            F.expr("count_if(stored IS NULL) AS n_missing"),
            F.expr("count_if(stored < delivered) AS n_outdated"),
        )
    )


def compare_trades_with_candles(
    trades: DataFrame, minute_candles: DataFrame
) -> DataFrame:
    """Reconcile deduplicated ``trades`` with minute candles, per symbol and day with any trades."""
    candles_with_day = with_non_null_keys(
        minute_candles.withColumn("day", epoch_to_utc_date("time")), "day"
    )
    # collect_set pre-aggregates sets of at most 1,440 minutes before the shuffle. A distinct count would
    # tie the aggregate to the join's partitioning, which keeps Spark from splitting a skewed minute.
    trade_stats = (
        trades.withColumn("time", bucket_start(F.unix_seconds("ts"), MINUTE))
        .join(candles_with_day.drop("day"), ["symbol", "time"], "left")
        .groupBy("symbol", epoch_to_utc_date("time").alias("day"))
        .agg(
            F.expr("bigint(size(collect_set(if(low IS NULL, NULL, time)))) AS n_both"),
            F.expr(
                "bigint(size(collect_set(if(low IS NULL, time, NULL)))) AS n_trades_only"
            ),
            F.expr("count_if(price < low OR price > high) AS n_outside"),
            F.expr("sum(size) AS size"),
        )
    )
    candle_stats = candles_with_day.groupBy("symbol", "day").agg(
        F.count("*").alias("n_stored"), F.sum("volume").alias("volume")
    )
    return trade_stats.join(candle_stats, ["symbol", "day"], "left").selectExpr(
        "symbol",
        "day",
        "n_both",
        "n_trades_only",
        "coalesce(n_stored, 0) - n_both AS n_candle_only",
        "n_outside",
        "coalesce(size, 0) AS trade_volume",
        "coalesce(volume, 0) AS candle_volume",
    )


def find_price_spikes(
    minute_candles: DataFrame, radius: int = 5, lower: float = 0.8, upper: float = 1.2
) -> DataFrame:
    """Find closes below ``lower`` or above ``upper`` times the centered rolling median.

    The window covers the candle itself and ``radius`` candles on either side. The median is robust
    to the spike but still tracks a real level shift.
    """
    windowed = with_bounded_window(
        minute_candles.select("symbol", "time", "close"),
        ["symbol"],
        "time",
        bucket_start("time", 16 * DAY),
        lambda window: {
            "closes": F.collect_list("close").over(window.rowsBetween(-radius, radius))
        },
        before=radius,
        after=radius,
    )
    return (
        windowed.filter(f"size(closes) = {2 * radius + 1}")
        .selectExpr(
            "symbol",
            "time",
            "close",
            f"get(sort_array(closes), {radius}) AS median_close",
        )
        .filter(~F.expr("close / median_close").between(lower, upper))
    )
