"""Map-side membership tests against a key set of any size, without shuffling the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.operators.bloom import BloomFilter
from candleworks.operators.joins import MaterializedTable


class KeySet(MaterializedTable):
    """The keys in the ``on`` columns of a ``table``, used to prefilter rows before a shuffle.

    A small table is broadcast and gives exact results. For a larger table, a Bloom filter is
    broadcast instead, and the downstream join must remove its false positives. Rows with a null
    in their key may or may not pass the filter.
    """

    def __init__(self, table: DataFrame, on: Sequence[str], **metrics: Column):
        super().__init__(table, **metrics)
        self._on = list(on)

    def sift(self, rows: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Filter to rows that may match a key on the ``on`` columns (default: all key columns)."""
        keys = self.table.select(*on or self._on)
        if self.is_small:
            return rows.join(F.broadcast(keys), keys.columns, "left_semi")
        return BloomFilter(keys, self.figures["n_rows"]).sift(rows)

    def flag(self, rows: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean column marking rows that pass :meth:`sift`. Table keys must be distinct."""
        keys = self.table.select(*self._on)
        if self.is_small:
            flagged_keys = F.broadcast(keys.withColumn(flag_column, F.lit(True)))
            return rows.join(flagged_keys, self._on, "left").fillna(False, flag_column)
        return BloomFilter(keys, self.figures["n_rows"]).flag(rows, flag_column)
