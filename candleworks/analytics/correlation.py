"""Nearest peers and clusters of symbols by correlation of daily returns.

Each pair is correlated over the days common to both symbols, so no index can prune pairs and an
exact result must evaluate all of them. The full set of pairs is never materialized as rows. Symbols
are hashed into blocks, which are large because each is shuffled once per other block. A task takes
two blocks, multiplies their return matrices one small *tile* at a time, and emits only a few rows
per symbol.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from candleworks.analytics.returns import daily_closes, return_histories
from candleworks.operators.graph import connected_components
from candleworks.operators.joins import repartition_across_cores, salted_join
from candleworks.scratch import materialize
from candleworks.session import get_parallelism

BLOCK_SYMBOLS = 24_000
TILE_SYMBOLS = 1500

# Batch size, in pairs times days, for recomputing imprecise correlations.
_RECOMPUTED_CELLS = 1 << 20

# Correlations that agree to nine decimal places are treated as ties.
_TIE_SCALE = 1e9

# Below this ratio of variance to mean square, sums of products suffer catastrophic cancellation.
_CANCELLATION = 1e-4


@dataclass(frozen=True)
class _Block:
    """Dense return matrices with one row per symbol in code point order and one column per day."""

    symbols: np.ndarray
    returns: np.ndarray
    centred: np.ndarray
    present: np.ndarray
    ranks: np.ndarray

    @classmethod
    def unpack(cls, histories: pd.DataFrame, calendar: np.ndarray) -> "_Block":
        returns, centred, present, ranks = np.zeros((4, len(histories), len(calendar)))
        for row, (days, values) in enumerate(
            zip(histories["days"], histories["returns"])
        ):
            columns = calendar.searchsorted(days)
            returns[row, columns] = values
            # Correlation is shift-invariant, and centring keeps the sums of products small.
            centred[row, columns] = values - values.mean()
            present[row, columns] = 1
            ranks[row, columns] = np.unique(values, return_inverse=True)[1]
        return cls(histories["symbol"].to_numpy(), returns, centred, present, ranks)


@dataclass(frozen=True)
class _Tile:
    """Correlations of ``rows`` with ``columns``; NaN where two symbols aren't comparable."""

    rows: np.ndarray
    columns: np.ndarray
    correlation: np.ndarray
    n_days: np.ndarray

    def from_both_sides(self) -> list["_Tile"]:
        """Return the tile and, unless it is on the diagonal, its transpose."""
        if self.rows is self.columns:
            return [self]
        return [self, _Tile(self.columns, self.rows, self.correlation.T, self.n_days.T)]


def _pairwise_moments(
    values: np.ndarray, other: _Block, n: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sum and ``n^2`` times its variance over days shared with each other row."""
    sums = values @ other.present.T
    return sums, n * (values**2 @ other.present.T) - sums**2


def _two_pass_correlation(
    left: _Block, right: _Block, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Correlate each row ``i`` with row ``j``, centring both on their common days."""
    common_mask = left.present[i] * right.present[j]
    x, y = (
        common_mask
        * (values - np.average(values, axis=1, weights=common_mask, keepdims=True))
        for values in (left.returns[i], right.returns[j])
    )
    return (x * y).sum(axis=1) / np.linalg.norm(x, axis=1) / np.linalg.norm(y, axis=1)


def _correlate(left: _Block, right: _Block, min_days: int) -> _Tile:
    n = left.present @ right.present.T
    # Ranks are small integers, so their variance is exactly zero when the returns are constant.
    is_comparable = (
        (n >= min_days)
        & (_pairwise_moments(left.ranks, right, n)[1] > 0)
        & (_pairwise_moments(right.ranks, left, n.T)[1].T > 0)
    )
    if left is right:
        np.fill_diagonal(is_comparable, False)
    sum_x, scaled_var_x = _pairwise_moments(left.centred, right, n)
    sum_y, scaled_var_y = (
        moment.T for moment in _pairwise_moments(right.centred, left, n.T)
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        scaled_cov = n * (left.centred @ right.centred.T) - sum_x * sum_y
        correlation = np.where(
            is_comparable, scaled_cov / np.sqrt(scaled_var_x * scaled_var_y), np.nan
        )
    is_imprecise = (scaled_var_x <= _CANCELLATION * sum_x**2) | (
        scaled_var_y <= _CANCELLATION * sum_y**2
    )
    pairs = np.argwhere(is_comparable & is_imprecise)
    for batch in np.array_split(
        pairs, len(pairs) * left.present.shape[1] // _RECOMPUTED_CELLS + 1
    ):
        correlation[*batch.T] = _two_pass_correlation(left, right, *batch.T)
    return _Tile(left.symbols, right.symbols, correlation.clip(-1, 1), n)


def _iter_tiles(key: tuple, histories: pd.DataFrame, min_days: int) -> Iterator[_Tile]:
    """Yield the tiles of two blocks, or of a block with itself, one at a time to bound memory."""
    calendar = np.unique(np.concatenate(histories["days"].tolist()))

    def split_block(block: int) -> list[pd.DataFrame]:
        block_rows = histories[histories["block"] == block].sort_values("symbol")
        return [
            block_rows[start : start + TILE_SYMBOLS]
            for start in range(0, len(block_rows), TILE_SYMBOLS)
        ]

    is_diagonal = key[0] == key[1]
    right_chunks = split_block(key[1])
    for i, left_chunk in enumerate(split_block(key[0])):
        left = _Block.unpack(left_chunk, calendar)
        if is_diagonal:
            yield _correlate(left, left, min_days)
        for right_chunk in right_chunks[i + 1 :] if is_diagonal else right_chunks:
            yield _correlate(left, _Block.unpack(right_chunk, calendar), min_days)


def _group_by_block_pair(
    closes: DataFrame, min_days: int, block_symbols: int
) -> GroupedData:
    """Hash return histories into blocks and group them by block pair.

    Blocks hold about ``block_symbols`` symbols, or fewer if that improves parallelism.
    """
    histories = materialize(return_histories(closes, min_days))
    n_symbols = histories.count()
    blocks_for_parallelism = min(
        sqrt(2 * get_parallelism(closes.sparkSession)), n_symbols / TILE_SYMBOLS
    )
    n_blocks = ceil(max(1, n_symbols / block_symbols, blocks_for_parallelism))
    replicated = (
        histories.withColumn("block", F.pmod(F.hash("symbol"), n_blocks))
        .selectExpr("*", f"explode(sequence(0, {n_blocks - 1})) AS other")
        .selectExpr(
            "*", "least(block, other) AS first", "greatest(block, other) AS second"
        )
    )
    return repartition_across_cores(replicated, "first", "second").groupBy(
        "first", "second"
    )


def _top_k_per_row(tile: _Tile, places: int) -> pd.DataFrame:
    """Return the ``places`` most correlated comparable columns for each row."""
    n_columns = len(tile.columns)
    quantized = np.rint(tile.correlation * _TIE_SCALE)
    sort_key = np.nan_to_num(np.arange(n_columns) - quantized * n_columns, nan=np.inf)
    top_indices = (
        sort_key.argpartition(places, axis=1)[:, :places]
        if n_columns > places
        else sort_key.argsort()
    )
    rows = np.indices(top_indices.shape)[0].ravel()
    columns = top_indices.ravel()
    peers = {
        "symbol": tile.rows[rows],
        "peer": tile.columns[columns],
        "correlation": tile.correlation[rows, columns],
        "level": quantized[rows, columns],
        "n_days": tile.n_days[rows, columns].astype(np.int64),
    }
    return pd.DataFrame(peers).dropna()


def closest_peers(
    minutes: DataFrame,
    places: int = 5,
    min_days: int = 10,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Rank each symbol's most correlated peers among all other symbols.

    Two symbols are comparable if they have returns on at least ``min_days`` common days and neither
    is constant over those days.
    """

    def find_candidates(key: tuple, histories: pd.DataFrame) -> pd.DataFrame:
        tiles = _iter_tiles(key, histories, min_days)
        views = (view for tile in tiles for view in tile.from_both_sides())
        peers = pd.concat(_top_k_per_row(view, places) for view in views)
        ranked = peers.sort_values(["level", "peer"], ascending=[False, True])
        return ranked.groupby("symbol").head(places)

    candidates = _group_by_block_pair(
        daily_closes(minutes), min_days, block_symbols
    ).applyInPandas(
        find_candidates,
        "symbol string, peer string, correlation double, level double, n_days bigint",
    )
    rank_window = Window.partitionBy("symbol").orderBy(F.desc("level"), "peer")
    return (
        candidates.withColumn("place", F.row_number().over(rank_window))
        .where(f"place <= {places}")
        .select("symbol", "place", "peer", "correlation", "n_days")
    )


def _local_clusters(tile: _Tile, threshold: float) -> pd.DataFrame:
    """Return each linked symbol's degree in the tile and its component's root symbol (``hub``)."""
    adjacency = tile.correlation >= threshold
    symbols = tile.rows
    if tile.rows is not tile.columns:
        symbols = np.concatenate([tile.rows, tile.columns])
        adjacency = np.pad(adjacency, [(0, len(tile.columns)), (len(tile.rows), 0)])
    adjacency = adjacency | adjacency.T
    roots = np.full(len(symbols), -1)
    for root in symbols.argsort():
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    components = pd.DataFrame(
        {"symbol": symbols, "hub": symbols[roots], "n_links": adjacency.sum(axis=1)}
    )
    return components[components["n_links"] > 0]


def linked_clusters(
    minutes: DataFrame,
    threshold: float = 0.7,
    min_days: int = 10,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Cluster symbols into connected components linked by correlations of at least ``threshold``.

    Each cluster is labelled with its smallest symbol. A tile emits one edge per symbol instead of
    every link, so the graph stays sparse even when all symbols are correlated.
    """

    def build_edges(key: tuple, histories: pd.DataFrame) -> pd.DataFrame:
        tiles = _iter_tiles(key, histories, min_days)
        edges = pd.concat(_local_clusters(tile, threshold) for tile in tiles)
        return edges.groupby(["symbol", "hub"], as_index=False).sum()

    closes = materialize(daily_closes(minutes).select("symbol", "day", "log_return"))
    edges = materialize(
        _group_by_block_pair(closes, min_days, block_symbols).applyInPandas(
            build_edges, "symbol string, hub string, n_links bigint"
        )
    )
    labels = connected_components(edges.select("symbol", "hub")).toDF(
        "symbol", "cluster"
    )
    members = (
        closes.selectExpr("symbol", "symbol AS cluster", "0L AS n_links")
        .unionByName(edges.drop("hub"), allowMissingColumns=True)
        .unionByName(labels, allowMissingColumns=True)
        .groupBy("symbol")
        .agg(F.min("cluster").alias("cluster"), F.sum("n_links").alias("n_links"))
    )
    sizes = labels.groupBy("cluster").agg(F.count("*").alias("n_others"))
    return salted_join(
        members, sizes, ["cluster"], spread_by="symbol", how="left"
    ).selectExpr(
        "symbol", "cluster", "coalesce(n_others, 0) + 1 AS cluster_size", "n_links"
    )
