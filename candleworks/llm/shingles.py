"""Word shingles as built-in column expressions, which run without Python."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once per row even if a lambda refers to it."""
    return F.transform(F.array(value), body)[0]


def shingle_hashes(text: Column | str, width: int = SHINGLE_WORDS) -> Column:
    """Signed 64-bit hashes of each run of ``width`` lower-cased words, in order, with repeats.

    A text with fewer words is one shingle. A null text, or one without words, has none.
    """
    words = F.array_remove(
        F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), ""
    )

    def of_runs(word_hashes: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(word_hashes) - width + 1, F.lit(1))
        )
        hashes = F.transform(
            starts, lambda start: F.xxhash64(F.slice(word_hashes, start, width))
        )
        return F.when(F.size(word_hashes) > 0, hashes).otherwise(word_hashes)

    return bind_once(F.transform(words, lambda word: F.xxhash64(word)), of_runs)


def shingle_set(text: Column | str, width: int = SHINGLE_WORDS) -> Column:
    """The distinct :func:`shingle_hashes` of a text, ascending."""
    return F.sort_array(F.array_distinct(shingle_hashes(text, width)))
