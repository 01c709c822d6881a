"""Build each distinct text's set of word n-grams, in a global order from rare to common.

Most n-grams occur in only one text and can never contribute to an overlap, so they are counted but
never materialized as rows. Texts are hash-partitioned into blocks. Each block sends its distinct
n-grams, packed with their local counts, to the buckets that own those parts of the hash range. Each
bucket sums the counts and responds with one byte per n-gram. This limits skew: even an n-gram that
occurs in every text reaches its bucket only once per block.

N-grams are identified by hashes of at least 57 bits. For a pair of texts with a thousand n-grams
each, the probability that a collision adds one to their overlap is below one in 10**11.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.llm.text import (
    Words,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    estimate_shard_count,
    string_hashes,
    sanitize_text,
)

BLOCK_BYTES = 6 << 20

# Number of low bits of an n-gram's rank that hold its hash. The high bits hold its frequency band,
# ceil(log2(number of distinct texts containing it)).
RANK_HASH_BITS = 57

_SETS_SCHEMA = "set_id long, digest binary, first_id long, size long, ranks array<long>"


def text_digest() -> Column:
    """Return the SHA-256 digest of ``text``, which identifies exact duplicates."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def build_ranked_sets(
    docs: DataFrame, width: int, threshold_pct: int, block_bytes: int
) -> DataFrame:
    """Return ``set_id``, ``digest``, ``first_id``, ``size`` and ``ranks`` for each distinct text.

    ``first_id`` is the minimum id among its duplicates, and ``size`` its distinct n-gram count.
    ``ranks`` lists the ranks of the n-grams shared with any other text, ascending. It is null when
    they make up less than ``threshold_pct`` percent of the set, since no text can then reach that
    similarity.
    """
    n_blocks = estimate_shard_count(docs, block_bytes)
    texts = docs.select(
        text_digest().alias("digest"),
        F.col("doc_id").cast("long").alias("first_id"),
        sanitize_text().alias("text"),
    )
    blocked_texts = texts.mapInArrow(
        partial(map, _deduplicate_texts), texts.schema
    ).withColumn("block", F.pmod(F.xxhash64("digest"), F.lit(n_blocks)))
    requests = blocked_texts.groupBy("block").applyInArrow(
        lambda block: _build_frequency_requests(block, width, n_blocks),
        "bucket long, asker long, keys binary, counts binary",
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _build_frequency_responses, "bucket long, asker long, bands binary"
    )
    return (
        blocked_texts.groupBy("block")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(
            lambda block, bands: _sets(block, bands, width, threshold_pct), _SETS_SCHEMA
        )
    )


def _deduplicate_texts[Rows: (pa.Table, pa.RecordBatch)](texts: Rows) -> Rows:
    """Keep the lowest-id row per digest, sorted by digest. Runs before and after the shuffle."""
    order = pc.sort_indices(texts, [("digest", "ascending"), ("first_id", "ascending")])
    digests = texts["digest"].take(order).to_numpy(zero_copy_only=False)
    is_first = np.ones(len(digests), bool)
    is_first[1:] = digests[1:] != digests[:-1]
    return texts.take(order.filter(is_first))


def _hash_shingle_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram hashes, concatenated, and the count per text."""
    words = Words(pc.ascii_lower(texts.combine_chunks()))
    # Zero-pad each text so that one with fewer than ``width`` words forms a single n-gram.
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(words.counts))
    padded = np.zeros(len(words.codes) + (width - 1) * len(words.counts), np.uint64)
    padded[concat_ranges(starts, words.counts)] = string_hashes(words.vocabulary)[
        words.codes
    ]
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for position in range(width):
        hashes = mix64(hashes) + padded[position : position + len(hashes)]
    ngram_counts = np.where(
        words.counts > 0, np.maximum(words.counts - width + 1, 1), 0
    )
    sets = [
        _deduplicate_sorted(hashes[start : start + count])
        for start, count in zip(starts, ngram_counts)
    ]
    return np.concatenate(sets), np.array([len(shingles) for shingles in sets])


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _split_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at the given offsets into an Arrow binary array."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _concat_buffers(buffers: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(buffers.to_pylist()), dtype)


def _build_frequency_requests(block: pa.Table, width: int, n_buckets: int) -> pa.Table:
    """Bucket a block's distinct n-grams, in ascending order, by the high 32 bits of their hashes.

    Only the low 32 bits are sent. A collision there can only overestimate a count, and affects all
    texts equally, so the global order stays consistent and no similar pair is missed.
    """
    hashes, _ = _hash_shingle_sets(_deduplicate_texts(block)["text"], width)
    distinct, counts = np.unique(hashes, return_counts=True)
    buckets, sizes = np.unique((distinct >> 32) * n_buckets >> 32, return_counts=True)
    return pa.table(
        {
            "bucket": buckets.astype(np.int64),
            "asker": np.full(len(buckets), block["block"][0].as_py()),
            "keys": _split_to_binary(
                distinct.astype(np.uint32), lengths_to_offsets(sizes)
            ),
            "counts": _split_to_binary(
                counts.astype(np.uint32), lengths_to_offsets(sizes)
            ),
        }
    )


def _build_frequency_responses(questions: pa.Table) -> pa.Table:
    _, key_index = np.unique(
        _concat_buffers(questions["keys"], np.uint32), return_inverse=True
    )
    totals = np.bincount(key_index, _concat_buffers(questions["counts"], np.uint32))
    bands = np.ceil(np.log2(totals)).astype(np.uint8)[key_index]
    offsets = lengths_to_offsets(pc.binary_length(questions["keys"]).to_numpy() // 4)
    return questions.select(["bucket", "asker"]).append_column(
        "bands", _split_to_binary(bands, offsets)
    )


def _sets(
    block: pa.Table, responses: pa.Table, width: int, threshold_pct: int
) -> pa.Table:
    texts = _deduplicate_texts(block)
    hashes, sizes = _hash_shingle_sets(texts["text"], width)
    _, request_index = np.unique(hashes, return_inverse=True)
    bands = _concat_buffers(responses.sort_by("bucket")["bands"], np.uint8)[
        request_index
    ]
    text_index = np.repeat(np.arange(len(sizes)), sizes)
    n_shared = np.bincount(text_index[bands > 0], minlength=len(sizes))
    is_candidate = (sizes > 0) & (100 * n_shared >= threshold_pct * sizes)

    keep_mask = (bands > 0) & is_candidate[text_index]
    hash_bits = (hashes[keep_mask] >> np.uint64(64 - RANK_HASH_BITS)).astype(np.int64)
    ranks = bands[keep_mask].astype(np.int64) << RANK_HASH_BITS | hash_bits
    return pa.table(
        {
            "set_id": (block["block"][0].as_py() << 32) + np.arange(len(sizes)),
            "digest": texts["digest"],
            "first_id": texts["first_id"],
            "size": sizes,
            "ranks": pa.ListArray.from_arrays(
                lengths_to_offsets(n_shared * is_candidate).astype(np.int32),
                ranks[np.lexsort((ranks, text_index[keep_mask]))],
                mask=pa.array(~is_candidate),
            ),
        }
    )
