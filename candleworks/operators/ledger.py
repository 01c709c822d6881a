"""Compute each response's effect on the candle store, as if a batch were applied sequentially."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleworks.market import DAY
from candleworks.operators.candles import current_candles, deduplicate_by_rank
from candleworks.operators.ordered import (
    BLOCK_ROW_LIMIT,
    WindowFrame,
    WindowAggregate,
    with_running_aggregates,
)
from candleworks.operators.responses import explode_candles
from candleworks.schemas import CANDLE_COLUMNS, CANDLE_KEY, SERIES_KEY, VALUE_COLUMNS
from candleworks.scratch import staged

_COUNTS = ("n_added", "n_revised", "n_unchanged")


def _block(id_column: str) -> Column:
    """Assign existing rows to the first block and bucket new rows by id to spread them across tasks."""
    return F.expr(f"if(is_new, shiftright({id_column}, 16), {-(2**62)})")


def _union_with_new_flag(existing: DataFrame, new: DataFrame) -> DataFrame:
    return existing.selectExpr("*", "false AS is_new").unionByName(
        new.selectExpr("*", "true AS is_new"), allowMissingColumns=True
    )


def _build_version_struct() -> Column:
    return F.struct("version", *VALUE_COLUMNS)


def _has_version_skew(pages: DataFrame, max_pages: int | None = None) -> bool:
    """Check whether a candle may have too many versions for one task, using page counts per day."""
    if max_pages is not None and max_pages <= BLOCK_ROW_LIMIT:
        return False
    days_expr = f"explode(array_distinct(transform(candles.time, time -> time div {DAY}))) AS day"
    pages_per_day = (
        pages.selectExpr(*SERIES_KEY, days_expr).groupBy(*SERIES_KEY, "day").count()
    )
    return pages_per_day.filter(F.col("count") > BLOCK_ROW_LIMIT).count() > 0


def _compare_versions_single_shuffle(
    offered: DataFrame, stored: DataFrame
) -> DataFrame:
    """Deduplicate ``offered`` and attach the preceding version as ``before``, in one shuffle.

    Keeps the highest-ranked row per candle and version. ``before`` is the highest-ranked row among
    the stored versions and earlier versions in the batch.
    """
    # Put time first because sorting is fastest when the leading column has high cardinality.
    version_window = Window.partitionBy("time", *SERIES_KEY).orderBy(
        "is_new", "version", *map(F.desc, VALUE_COLUMNS)
    )
    compared = _union_with_new_flag(stored.select(*CANDLE_COLUMNS), offered).select(
        "*",
        F.max(_build_version_struct())
        .over(version_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("before"),
        F.lag(F.expr("if(is_new, version, NULL)"))
        .over(version_window)
        .alias("last_offered"),
    )
    return compared.filter("is_new AND version IS DISTINCT FROM last_offered")


def _compare_versions_in_blocks(offered: DataFrame, stored: DataFrame) -> DataFrame:
    """Like :func:`_compare_versions_single_shuffle`, with extra stages to spread a candle's versions across tasks."""
    offered = deduplicate_by_rank(offered, [*CANDLE_KEY, "version"], VALUE_COLUMNS)
    affected_keys = offered.select(*CANDLE_KEY).distinct()
    existing = current_candles(
        stored.join(affected_keys.hint("merge"), list(CANDLE_KEY), "left_semi")
    )
    compared = with_running_aggregates(
        _union_with_new_flag(existing, offered),
        CANDLE_KEY,
        ["is_new", "version"],
        _block("version"),
        before=WindowAggregate("max", _build_version_struct(), WindowFrame.BEFORE),
    )
    return compared.filter("is_new")


def _compute_page_changes(
    pages: DataFrame, stored: DataFrame, max_pages: int | None = None
) -> DataFrame:
    """Count each page's added, revised and unchanged candles.

    Each candle is compared with its highest preceding version, whether stored or in the batch.
    """
    compare = (
        _compare_versions_in_blocks
        if _has_version_skew(pages, max_pages)
        else _compare_versions_single_shuffle
    )
    compared = compare(explode_candles(pages), stored)
    has_same_values = F.expr(
        " AND ".join(f"{name} <=> before.{name}" for name in VALUE_COLUMNS)
    )
    is_added = F.isnull("before")
    is_revised = (_build_version_struct() > F.col("before")) & ~has_same_values
    conditions = is_added, is_revised, ~is_added & ~is_revised
    counts = (
        F.count_if(condition).alias(name)
        for name, condition in zip(_COUNTS, conditions)
    )
    return compared.groupBy(F.col("version").alias("response_id")).agg(*counts)


@contextmanager
def account_for(
    pages: DataFrame, stored: DataFrame, sizes: DataFrame, max_pages: int | None = None
) -> Iterator[DataFrame]:
    """Yield a DataFrame of change counts per distinct response, valid only within the context.

    ``pages`` is the output of ``responses.parse_responses``. ``stored`` must include all stored
    candles affected by the pages, and ``sizes`` holds each series' ``n_stored``. Both reflect the
    state before the batch.

    Responses are applied in id order. Among a page's distinct timestamps, ``n_added`` counts new
    candles, ``n_revised`` counts those whose values change, and ``n_unchanged`` counts the rest,
    including those superseded by a newer stored version. ``n_stored`` is the size of the series
    after the response is applied.

    A series' responses and the versions of a heavily skewed candle are spread across tasks. Passing
    ``max_pages``, an upper bound on the page count, can skip the skew check. The counts and sizes
    are staged together so that both are computed only once.
    """
    responses = pages.select(
        "response_id", *SERIES_KEY, "received_at", "failed", "n_bad"
    ).distinct()
    counts = _compute_page_changes(pages, stored, max_pages)
    changes = responses.join(counts, "response_id", "left").fillna(0, _COUNTS)
    with staged(
        _union_with_new_flag(
            sizes.selectExpr(*SERIES_KEY, "n_stored AS n_added"), changes
        )
    ) as staged_counts:
        running_totals = with_running_aggregates(
            staged_counts,
            SERIES_KEY,
            ["is_new", "response_id"],
            _block("response_id"),
            n_stored=WindowAggregate("sum", "n_added"),
        )
        yield running_totals.filter("is_new").select(*changes.columns, "n_stored")
