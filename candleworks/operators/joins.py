"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.operators.bloom import BloomFilter
from candleworks.scratch import materialize_with_metrics
from candleworks.session import get_parallelism

# Broadcast threshold, compared against the table's size when serialized as JSON.
BROADCAST_BYTES = 32 << 20

_FEWEST_SALTS = 16

# Target rows per salt bucket when splitting a skewed key. Finer splits aren't worth the overhead.
_PIECE_ROWS = 256


class MaterializedTable:
    """A ``table`` materialized by a single job that also collects its size and extra ``metrics``.

    Metric values are stored in ``figures``. ``is_small`` is true if the table can be broadcast.
    """

    def __init__(self, table: DataFrame, **metrics: Column):
        size_bytes = F.sum(F.octet_length(F.to_json(F.struct("*"))))
        self.table, self.figures = materialize_with_metrics(
            table, n_rows=F.count("*"), n_bytes=size_bytes, **metrics
        )
        self.is_small = (self.figures["n_bytes"] or 0) <= BROADCAST_BYTES


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join many ``rows`` per key to a ``table`` with one row per key, without broadcasting.

    Each key is split by a salt derived from the ``spread_by`` column, with more salts on larger
    clusters. Adaptive query execution splits any partition that is still too large. The salt is a
    hash, so it is deterministic across task retries. ``how`` may be ``inner``, ``left``,
    ``left_semi`` or ``left_anti``.
    """
    n_salts = max(_FEWEST_SALTS, isqrt(get_parallelism(rows.sparkSession)))
    salted_rows = rows.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(n_salts)))
    replicated_table = table.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {n_salts - 1}))")
    )
    return salted_rows.join(replicated_table.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Like :func:`salted_join`, but salts only hot keys, each with up to one salt per task.

    Most rows of ``table`` are therefore shuffled only once, at the cost of a second scan of
    ``rows`` to count keys. Only the top N keys are broadcast, where N is the number of tasks: any
    other key has less than one task's share of the rows.
    """
    n_tasks = get_parallelism(rows.sparkSession)
    hot_keys = F.broadcast(
        rows.groupBy(*on)
        .agg(
            F.least(F.ceil(F.count("*") / _PIECE_ROWS), F.lit(n_tasks)).alias("_pieces")
        )
        .filter("_pieces > 1")
        .orderBy(F.desc("_pieces"), *on)
        .limit(n_tasks)
    )
    n_salts = F.coalesce("_pieces", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, list(on), "left")
            .withColumn("_salt", salt)
            .drop("_pieces")
        )

    salted_rows = with_salt(rows, F.pmod(F.xxhash64(spread_by), n_salts))
    replicated_table = with_salt(table, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_rows.join(replicated_table.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


class LookupTable(MaterializedTable):
    """A table with one row per key, materialized and sized once for reuse across joins.

    Tables up to ``BROADCAST_BYTES`` are broadcast, which avoids shuffling the other side.
    Larger tables are joined with :func:`salted_join`.
    """

    def __init__(self, table: DataFrame, on: Sequence[str] = ("symbol",)):
        super().__init__(table)
        self._on = list(on)

    def attach_to(
        self, rows: DataFrame, spread_by: str | None, how: str = "inner"
    ) -> DataFrame:
        """Join this table to ``rows``, which may be a streaming DataFrame.

        Pass ``spread_by=None`` to skip salting when ``rows`` has about one row per key.
        """
        if self.is_small:
            return rows.join(F.broadcast(self.table), self._on, how)
        if spread_by is None:
            return rows.join(self.table.hint("merge"), self._on, how)
        return salted_join(rows, self.table, self._on, spread_by, how)

    def thin_out(self, rows: DataFrame) -> DataFrame:
        """Drop most unmatched ``rows`` with a Bloom filter if a join would shuffle them."""
        if self.is_small:
            return rows
        return BloomFilter(self.table.select(*self._on), self.figures["n_rows"]).sift(
            rows
        )

    def matching(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Return the ``rows`` whose key is in this table (a left semi join)."""
        return self.attach_to(self.thin_out(rows), spread_by, "left_semi").select(
            *rows.columns
        )


def build_symbol_lookup(symbols: DataFrame) -> LookupTable:
    """Build a lookup table of distinct ``symbol`` values for filtering other DataFrames."""
    return LookupTable(symbols.select("symbol").distinct())


def with_non_null_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Add a not-null filter on ``keys`` as an optimizer hint. The caller must ensure no nulls.

    Spark treats all Parquet columns as nullable, so it adds such a filter to each plan branch that
    joins on them. The branches then differ, which prevents reuse of the scan and shuffle.
    """
    return rows.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` to full parallelism before a compute-intensive step.

    Adaptive query execution sizes partitions by bytes and would otherwise create too few tasks.
    """
    return rows.repartition(get_parallelism(rows.sparkSession), *keys)
