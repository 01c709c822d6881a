"""Scaled sketches, which keep a text's shingle hashes in the lowest ``1 / scale`` of the range.

This is FracMinHash (Irber et al., 2022). Whether a shingle is kept depends on that shingle alone.
A sketch therefore grows with its text, a paragraph's sketch is a subset of its book's, and the
sketch of many texts is the union of their sketches. Only built-in Spark expressions are used.

If a text is so short that no hash is below the threshold, its minimum hash is kept instead, so that
unrelated short texts don't appear similar. Only a null text or one without words has an empty
sketch. Equal texts have equal sketches, independent of any other row or column.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.llm.shingles import SHINGLE_WORDS, bind_once, shingle_hashes


@dataclass(frozen=True)
class ScaledSketch:
    """Builds and compares sketches, which are sorted arrays of longs.

    Only sketches with the same ``scale`` and shingle ``width`` can be compared or merged.
    """

    scale: int = 8
    width: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if self.scale < 1 or self.width < 1:
            raise ValueError("The scale and the shingle width must be at least 1.")

    @property
    def threshold(self) -> int:
        """The inclusive upper bound for sampled hashes."""
        return -(2**63) + 2**64 // self.scale - 1

    def of(self, text: Column | str) -> Column:
        """Compute the sketch of a full text, ignoring differences in case and whitespace."""
        return self._retain(shingle_hashes(text, self.width))

    def merge(self, *sketches: Column | str) -> Column:
        """Merge ``sketches`` into the sketch of the union of their texts' shingles."""
        return self._retain(F.concat(*sketches))

    def merge_by(self, df: DataFrame, key: str, sketch: Column | str) -> DataFrame:
        """Merge the sketches of each ``key``, such as a source, into (``key``, ``hash``) rows.

        Returns rows rather than arrays because group size is unbounded.
        """
        hashes = F.explode(self._below_threshold(sketch))
        return df.select(F.col(key).alias("key"), hashes.alias("hash")).distinct()

    def shingle_count(self, sketch: Column | str) -> Column:
        """Return an unbiased estimate of the number of distinct shingles."""
        return F.size(self._below_threshold(sketch)).cast("long") * self.scale

    def containment(self, query: Column | str, target: Column | str) -> Column:
        """Estimate the fraction of ``query``'s shingles contained in a ``target`` of any size.

        Returns null when ``query`` has no hash below the threshold, as the sample is then empty.
        """
        sampled = self._below_threshold(query)
        return F.try_divide(F.size(F.array_intersect(target, sampled)), F.size(sampled))

    @staticmethod
    def resemblance(left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity. Equal sketches, even empty ones, give 1."""
        n_shared = F.size(F.array_intersect(left, right))
        return F.coalesce(
            F.try_divide(n_shared, F.size(left) + F.size(right) - n_shared), F.lit(1.0)
        )

    @staticmethod
    def to_text(sketch: Column | str) -> Column:
        """Serialize a sketch as a string of 16 hexadecimal digits per hash."""
        return F.lower(
            F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")
        )

    @staticmethod
    def from_text(hex_string: Column | str) -> Column:
        """Parse a sketch serialized by :meth:`to_text`."""
        hex_hashes = F.regexp_extract_all(hex_string, F.lit(".{16}"), 0)
        return F.transform(
            hex_hashes, lambda hex_hash: F.conv(hex_hash, 16, -10).cast("long")
        )

    def _below_threshold(self, hashes: Column | str) -> Column:
        return F.filter(hashes, lambda value: value <= self.threshold)

    def _retain(self, hashes: Column) -> Column:
        def sample_hashes(values: Column) -> Column:
            cutoff = F.greatest(F.array_min(values), F.lit(self.threshold))
            return bind_once(
                cutoff,
                lambda max_hash: F.filter(values, lambda value: value <= max_hash),
            )

        return F.sort_array(F.array_distinct(bind_once(hashes, sample_hashes)))
