"""A size-bounded Bloom filter for key sets that are too large to broadcast."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A block has eight 64-bit words. Including its index, it takes 96 bytes when broadcast, so the
# largest filter takes 32 MB.
_WORDS_PER_BLOCK = 8
MAX_BLOCKS = (32 << 20) // 96

# Gives a false positive rate of about 0.1%.
_BITS_PER_KEY = 16


class BloomFilter:
    """A blocked Bloom filter (Putze et al., 2007) over ``keys``, which has at most ``n_keys`` rows.

    Each key hashes to one block and sets one bit in each of several of its words. The blocks are
    stored as a DataFrame, built with ``bit_or`` and probed with a broadcast join, so both steps
    use whole-stage codegen. There are no false negatives. The size is capped at ``MAX_BLOCKS``,
    after which the false positive rate rises: 1% with 18 million keys and 25% with 60 million.
    """

    def __init__(self, keys: DataFrame, n_keys: int):
        self._fields = keys.schema.fields
        self.n_blocks = min(
            n_keys * _BITS_PER_KEY // (64 * _WORDS_PER_BLOCK) + 1, MAX_BLOCKS
        )
        optimal_probes = round(
            self.n_blocks * 64 * _WORDS_PER_BLOCK / max(n_keys, 1) * math.log(2)
        )
        self._n_probes = min(max(optimal_probes, 1), _WORDS_PER_BLOCK)
        words = (
            F.expr(f"bit_or({mask}) AS _word{i}")
            for i, mask in enumerate(self._masks())
        )
        self._blocks = self._placed(keys).groupBy("_block").agg(*words)

    def flag(self, rows: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean column that is true for all matching rows, plus a few false positives."""
        missing_bits = " | ".join(
            f"({mask} & ~_word{i})" for i, mask in enumerate(self._masks())
        )
        probed = self._placed(rows).join(F.broadcast(self._blocks), "_block", "left")
        flagged = probed.withColumn(flag_column, F.expr(f"({missing_bits}) <=> 0"))
        return flagged.drop("_picks", *self._blocks.columns)

    def sift(self, rows: DataFrame) -> DataFrame:
        """Filter to the rows that :meth:`flag` marks as possible matches."""
        return self.flag(rows, "_passes").filter("_passes").drop("_passes")

    def _placed(self, rows: DataFrame) -> DataFrame:
        # Cast to the key types first, because equal numbers of different types hash differently.
        key_hash = F.xxhash64(
            *(F.col(field.name).try_cast(field.dataType) for field in self._fields)
        )
        block = F.pmod(key_hash, F.lit(self.n_blocks))
        return rows.withColumns({"_block": block, "_picks": F.xxhash64(key_hash)})

    def _masks(self) -> list[str]:
        """Build SQL for each word's bit mask. The top byte of ``_picks`` selects words to skip."""
        return [
            f"if(pmod(shiftright(_picks, 56) + {word}, {_WORDS_PER_BLOCK}) < {self._n_probes},"
            f" shiftleft(1L, int(shiftright(_picks, {6 * word}) & 63)), 0L)"
            for word in range(_WORDS_PER_BLOCK)
        ]
