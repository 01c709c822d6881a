"""Executor-side text utilities: size-bounded Arrow chunks and tokenization into NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes of text that a task processes at once. Its working memory is some tens of times larger.
CHUNK_BYTES = 4 << 20

# An odd 64-bit multiplier: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def estimate_shard_count(docs: DataFrame, shard_bytes: int) -> int:
    """Estimate how many shards of about ``shard_bytes`` are needed for ``docs``; at least one."""
    (total_bytes,) = docs.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)
    ).first()
    return (total_bytes or 0) // shard_bytes + 1


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices such that no chunk exceeds ``chunk_bytes`` by more than its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]
        # Arrow would otherwise retain its peak allocation for the lifetime of the worker.
        pa.default_memory_pool().release_unused()


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, one sanitized, null-free chunk at a time."""

    def apply_to_chunks(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})], chunk_bytes)
        return pa.concat_arrays([func(chunk["text"]) for chunk in chunks])

    return F.arrow_udf(apply_to_chunks, return_type)(sanitize_text(text))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(32))) * _GOLDEN_RATIO_64
    values = (values ^ (values >> np.uint64(29))) * _GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(32))


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, deterministic across machines."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def matches(strings: pa.Array, pattern: str) -> np.ndarray:
    """Return a boolean mask of the strings that contain a match of an RE2 pattern."""
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


class Words:
    """The dictionary-encoded words of a batch of texts, split on ASCII whitespace.

    ``vocabulary`` holds each distinct word once, so that expensive work runs per distinct word.
    ``codes`` holds the vocabulary index of every token (word occurrence) in all texts. Text ``i``
    has ``counts[i]`` tokens, starting at ``offsets[i]``.
    """

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
        self.counts = np.diff(self.offsets)

    def text_index(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def per_text(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Aggregate per-token values into one value per text; 0 for a text without words."""
        result = np.zeros(len(self.counts))
        has_words = self.counts > 0
        result[has_words] = combine.reduceat(
            values, self.offsets[:-1][has_words], dtype=np.float64
        )
        return result

    def rate(self, values: np.ndarray) -> np.ndarray:
        """Return each text's mean of the per-token values; 0 for a text without words."""
        return self.per_text(values) / np.maximum(self.counts, 1)

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag per-token values by one within each text, with ``fill_value`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1][self.counts > 0]] = fill_value
        return shifted
