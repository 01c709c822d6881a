"""Train a context-mixing byte model on a whole corpus, and score texts in bits per byte.

Spark counts every byte n-gram in the corpus, keyed by the word it ends in. The sharded counts
populate the hash tables, then one mixer is trained online per shard and the parameters are averaged
(McDonald et al., 2010). The model and scores are independent of input partitioning and row order.
N-grams are shuffled as packed arrays, one per task and shard, and each shard is written once.
Only n-grams that cross a word boundary are counted from the texts. The rest are derived from the
distinct word counts.

The word context grows with the corpus, so the broadcast tables cover only frequent words. Rare-word
counts stay in the n-gram shards and are joined with the lookup keys of each text shard.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from candleworks.llm.context_mixing import (
    MAX_ORDER,
    ContextLayout,
    Mixer,
    boundary_prefix_hashes,
    count_boundary_windows,
    exact_counts,
    flip_logits_by_bit,
    crosses_word_boundary,
    opinions_of,
    opinions_without_own,
    build_prefix_table,
)
from candleworks.llm.shares import (
    TextShards,
    group_by_partition_id,
    unpack_shard,
    pack,
    build_text_shards,
    unpack,
)
from candleworks.llm.tallies import count_by_key
from candleworks.llm.text import (
    lengths_to_offsets,
    mix64,
    iter_text_chunks,
    sanitize_text,
)
from candleworks.llm.text_coding import TextCoder
from candleworks.llm.unigrams import FIRST_STEP, UnigramModel, word_counts
from candleworks.scratch import materialize_as_parquet

_GRAMS_PER_SHARD = 200_000

# Approximate bytes of vocabulary per distinct n-gram, used to estimate the shard count.
_VOCABULARY_BYTES_PER_GRAM = 3

# Longer words are joined like rare words, which bounds the size of the frequent-word table.
_WORD_BYTES = 64

# Counting sorts one int64 per byte of text, so keep the chunks small.
_COUNTING_BYTES = 2 << 20

# Buffered n-gram counts are merged (and, on the map side, flushed to the shuffle) at this size.
_GRAMS_PER_FLUSH = 600_000

# The count tables are aggregated and collected in pages of this many cells.
_PAGE = 1 << 16

_SCORES = "log10_probability double, bits_per_byte double"


def unpack_shard_ngrams(shards: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Unpack the shards' n-grams into rows of window, key (0 unless rare) and count."""
    parts = (unpack(packed, 3) for packed in shards["grams"].to_pylist())
    return np.concatenate([np.zeros((0, 3), np.int64), *parts])


def _ngram_sort_keys(grams: np.ndarray) -> np.ndarray:
    """Return the sort keys used to range-partition n-grams. N-grams with the same prefix are adjacent."""
    windows, keys, _ = grams.T
    hashes = (mix64(windows.view(np.uint64)) >> np.uint64(1)).view(np.int64)
    return np.where(keys > 0, keys ^ hashes & 0xFFFFFFFF, hashes)


def _split_by_shard(
    sorted_keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, list[slice]]:
    """Range-partition ascending keys, returning the shard IDs and each shard's slice of the keys."""
    shard_ids, sizes = np.unique(
        (sorted_keys >> 32) * n_shards >> 31, return_counts=True
    )
    return shard_ids.astype(np.int32), [
        slice(*bounds) for bounds in pairwise(lengths_to_offsets(sizes))
    ]


def _merge_ngram_counts(parts: list[np.ndarray]) -> np.ndarray:
    """Sum the counts of identical n-grams, drop zero totals, and order the result by sort key."""
    grams = np.concatenate([np.zeros((1, 3), np.int64), *parts])
    grams = grams.take(np.argsort(_ngram_sort_keys(grams)), axis=0)
    is_new_group = (grams[1:, 0] != grams[:-1, 0]) | (grams[1:, 1] != grams[:-1, 1])
    group_starts = np.flatnonzero(np.append(True, is_new_group))
    merged = grams.take(group_starts, axis=0)
    merged[:, 2] = np.add.reduceat(grams[:, 2], group_starts)
    return merged.compress(merged[:, 2] != 0, axis=0)


@dataclass(frozen=True)
class ByteModel:
    """A byte model trained by :func:`fit_byte_model`.

    Tasks receive only ``opinions``, the compact predictions derived from ``counts``.
    ``shards`` holds the packed ``grams`` for each ``shard`` out of ``n_shards``.
    """

    contexts: ContextLayout
    counts: np.ndarray
    opinions: np.ndarray
    mixer: Mixer
    shards: DataFrame
    n_shards: int

    def score(self, docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
        """Return ``passthrough_cols``, ``log10_probability`` and ``bits_per_byte`` for each row.

        The probability covers all words in the text, with A-Z lowercased, plus the end-of-text
        marker. A null text, or one without words, gets the probability of that marker alone. Empty
        input returns no rows. Passthrough columns keep their names; on a name collision, the score
        column is suffixed with underscores.
        """
        return self.score_shares(build_text_shards(docs, *passthrough_cols))

    def score_shares(
        self, text_shards: TextShards, baseline: UnigramModel | None = None
    ) -> DataFrame:
        """Like :meth:`score`, but for texts that are already sharded. The shards are shuffled once.

        If ``baseline`` is given, its first step runs in the same pass and is appended as ``of_words``.
        """
        model_parts = self.contexts, self.opinions, self.mixer
        broadcast_model = text_shards.table.sparkSession.sparkContext.broadcast(
            {"parts": model_parts}
        )
        baseline_steps = [baseline.first_step()] if baseline else []
        score_schema = StructType.fromDDL(
            f"{_SCORES}, of_words {FIRST_STEP}" if baseline else _SCORES
        )
        fields = enumerate([*text_shards.carried, *score_schema])
        positional_schema = StructType(
            [StructField(f"c{i}", field.dataType) for i, field in fields]
        )

        def score_shard(packed: pa.Table, lookup_results: pa.Table) -> pa.Table:
            if "coder" not in broadcast_model.value:
                broadcast_model.value["coder"] = TextCoder(
                    *broadcast_model.value["parts"]
                )
            text_shard, passthrough = unpack_shard(packed)
            buffers = map(
                zstandard.decompress,
                lookup_results.sort_by("shard")["opinions"].to_pylist(),
            )
            rare_predictions = np.frombuffer(b"".join(buffers), np.int16).reshape(-1, 8)
            baseline_cols = [step(text_shard) for step in baseline_steps]
            pa.default_memory_pool().release_unused()
            bits, sizes = broadcast_model.value["coder"].text_bits(
                text_shard, rare_predictions
            )
            scores = -bits * math.log10(2), bits / sizes, *baseline_cols
            return pa.table([*passthrough.columns, *scores], positional_schema.names)

        output_names = text_shards.carried.fieldNames()
        for name in score_schema.names:
            while name in map(str.lower, output_names):
                name += "_"
            output_names.append(name)
        grouped_texts = text_shards.by_share(text_shards.table.drop("times"))
        grouped_lookups = text_shards.by_share(self._rare_opinions(grouped_texts))
        return (
            grouped_texts.cogroup(grouped_lookups)
            .applyInArrow(score_shard, positional_schema)
            .toDF(*output_names)
        )

    def _rare_opinions(self, grouped_texts: GroupedData) -> DataFrame:
        """Look up rare-key predictions, packed in key order per text shard and n-gram shard."""
        contexts, n_shards = self.contexts, self.n_shards

        def build_lookup_requests(rows: pa.Table) -> pa.Table:
            keys = contexts.rare_keys(unpack_shard(rows)[0])
            shard_ids, slices = _split_by_shard(keys, n_shards)
            packed = pa.array(
                [pack(keys[shard_slice, None]) for shard_slice in slices], pa.binary()
            )
            text_shard_ids = pa.repeat(rows["share"][0], len(shard_ids))
            return pa.table(
                {"share": text_shard_ids, "shard": shard_ids, "keys": packed}
            )

        def lookup_predictions(requests: pa.Table, ngram_shard: pa.Table) -> pa.Table:
            key_arrays = [
                unpack(packed, 1).ravel() for packed in requests["keys"].to_pylist()
            ]
            keys, inverse = np.unique(
                np.concatenate([[0], *key_arrays])[1:], return_inverse=True
            )
            _, known_keys, counts = unpack_shard_ngrams(ngram_shard).T
            predictions = opinions_of(
                *exact_counts(known_keys[known_keys > 0], counts[known_keys > 0], keys)
            )
            predictions, bounds = flip_logits_by_bit(predictions, keys), pairwise(
                lengths_to_offsets([*map(len, key_arrays)])
            )
            packed = [
                zstandard.compress(predictions.take(inverse[start:end], axis=0), 1)
                for start, end in bounds
            ]
            return requests.drop("keys").append_column(
                "opinions", pa.array(packed, pa.binary())
            )

        requests_df = grouped_texts.applyInArrow(
            build_lookup_requests, "share bigint, shard int, keys binary"
        )
        return (
            group_by_partition_id(requests_df, "shard", n_shards)
            .cogroup(group_by_partition_id(self.shards, "shard", n_shards))
            .applyInArrow(
                lookup_predictions, "share bigint, shard int, opinions binary"
            )
        )


def fit_byte_model(
    docs: DataFrame,
    vocabulary: DataFrame | None = None,
    orders: tuple[int, ...] = (0, 1, 2, 3, 4),
    max_table_bits: int = 21,
    broadcast_words: int = 100_000,
) -> ByteModel:
    """Train on the full text of ``docs``. With empty input, every byte initially costs eight bits.

    ``orders`` are the lengths of the short contexts in bytes, up to 4. The current word prefix is an
    additional context for every word. Its counts are stored in the broadcast tables for the
    ``broadcast_words`` most frequent words, and are joined in for all others.
    Pass the :func:`word_counts` of exactly these texts as ``vocabulary`` to save a pass.

    The tables grow with the number of distinct n-grams, up to ``2 ** max_table_bits`` slots per
    order and twice that for words. This bounds the broadcast size, at 4 bytes per slot. Beyond the
    limit nothing is dropped, but hash collisions between rare contexts increase.
    """
    if not orders or not 0 <= min(orders) <= max(orders) <= MAX_ORDER:
        raise ValueError(f"Orders must be from 0 to {MAX_ORDER}.")
    if vocabulary is None:
        vocabulary = word_counts(build_text_shards(docs))
    words = vocabulary.filter("n > 0").selectExpr(
        "word", "n", "octet_length(word) AS size"
    )
    short_words = words.filter(F.col("size") <= _WORD_BYTES)
    frequent_words = (
        short_words.orderBy(F.desc("n"), "word")
        .limit(broadcast_words)
        .toArrow()["word"]
    )
    max_layout = ContextLayout(
        tuple(sorted(orders)), max_table_bits, build_prefix_table(frequent_words)
    )
    n_shards = (
        _sum_column(words, "size") // _VOCABULARY_BYTES_PER_GRAM // _GRAMS_PER_SHARD + 1
    )
    shards = materialize_as_parquet(
        _build_ngram_shards(docs, words, max_layout, n_shards)
    )
    table_bits = min(
        max((16 * _sum_column(shards, "n_grams")).bit_length(), 16), max_table_bits
    )
    contexts = replace(max_layout, table_bits=table_bits)
    counts = _aggregate_bit_counts(shards, contexts)

    def map_slots(func: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        pages = [
            func(*counts[start : start + _PAGE].T)
            for start in range(0, len(counts), _PAGE)
        ]
        return np.concatenate(pages)

    leave_one_out_predictions = docs.sparkSession.sparkContext.broadcast(
        map_slots(opinions_without_own)
    )
    mixer = _train_averaged_mixer(shards, contexts, leave_one_out_predictions)
    leave_one_out_predictions.destroy()
    return ByteModel(contexts, counts, map_slots(opinions_of), mixer, shards, n_shards)


def _sum_column(rows: DataFrame, column: str) -> int:
    return rows.agg(F.sum(column)).first()[0] or 0


def _stack_ngrams(
    windows: np.ndarray, rare: np.ndarray, keys: np.ndarray, times: np.ndarray | int
) -> np.ndarray:
    grams = np.zeros((len(windows), 3), np.int64)
    grams[:, 0], grams[rare, 1], grams[:, 2] = windows, keys, times
    return grams


def _count_word_ngrams(
    chunks: Iterable[pa.RecordBatch], contexts: ContextLayout
) -> Iterator[np.ndarray]:
    """Count within-word n-grams, weighted by word frequency ``n`` and assuming a trailing space."""
    for chunk in chunks:
        frequencies, offset = chunk["n"].to_numpy(), 0
        for piece in contexts.pieces(chunk["text"]):
            counts = np.repeat(
                frequencies[offset : (offset := offset + len(piece.sizes))], piece.sizes
            )
            grams = _stack_ngrams(piece.windows, piece.rare, piece.keys, counts)
            yield _merge_ngram_counts(
                [
                    _replace_end_with_space(
                        grams.compress(~crosses_word_boundary(piece.stream), axis=0)
                    )
                ]
            )


def _count_boundary_ngrams(
    chunks: Iterable[pa.RecordBatch], contexts: ContextLayout
) -> Iterator[np.ndarray]:
    """Count n-grams that cross a word boundary, aggregating raw windows because they sort much faster."""

    def to_keyed_ngrams(windows: np.ndarray, times: np.ndarray) -> np.ndarray:
        return _stack_ngrams(
            windows, *contexts.number(windows, boundary_prefix_hashes(windows)), times
        )

    window_counts = empty = np.zeros((2, 0), np.int64)
    for chunk in chunks:
        yield from _last_word_corrections(chunk["text"], contexts)
        windows, counts = map(
            np.append, window_counts, count_boundary_windows(chunk["text"])
        )
        window_counts = count_by_key(windows, weights=counts)
        if len(window_counts[0]) >= _GRAMS_PER_FLUSH:
            yield to_keyed_ngrams(*window_counts)
            window_counts = empty
    if window_counts is not empty:
        yield to_keyed_ngrams(*window_counts)


def _last_word_corrections(
    texts: pa.Array, contexts: ContextLayout
) -> Iterator[np.ndarray]:
    """Yield count deltas that replace the space assumed after each text's last word with end-of-text."""
    raw_texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    last_words = pa.array(
        [b"".join(text.rsplit(None, 1)[-1:]) for text in raw_texts], pa.binary()
    )
    for piece in contexts.pieces(last_words):
        is_within_word_end = (piece.stream == ord("\n")) & ~crosses_word_boundary(
            piece.stream
        )
        yield (
            end_grams := _stack_ngrams(piece.windows, piece.rare, piece.keys, 1)[
                is_within_word_end
            ]
        )
        yield _replace_end_with_space(end_grams) * [1, 1, -1]


def _replace_end_with_space(grams: np.ndarray) -> np.ndarray:
    result = grams.copy()
    for column in result.T[:2]:
        column += (column & 255 == ord("\n")) * (ord(" ") - ord("\n"))
    return result


def _build_ngram_shards(
    docs: DataFrame, words: DataFrame, contexts: ContextLayout, n_shards: int
) -> DataFrame:
    """Count all n-grams and return one row per ``shard``, holding ``n_grams`` packed ``grams``."""

    def pack_by_shard(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if len(grams := _merge_ngram_counts(parts)):
            shard_ids, slices = _split_by_shard(_ngram_sort_keys(grams), n_shards)
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "grams": [pack(grams[shard_slice]) for shard_slice in slices],
                }
            )

    def compute_partial_counts(
        rows: DataFrame, count_ngrams: Callable[..., Iterator[np.ndarray]]
    ) -> DataFrame:
        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            parts, n_buffered = [], 0
            for grams in count_ngrams(
                iter_text_chunks(batches, _COUNTING_BYTES), contexts
            ):
                parts.append(grams)
                if (n_buffered := n_buffered + len(grams)) >= _GRAMS_PER_FLUSH:
                    yield from pack_by_shard(parts)
                    parts, n_buffered = [], 0
            yield from pack_by_shard(parts)

        return rows.mapInArrow(count_partition, "shard int, grams binary")

    def merge_shard_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts, n_buffered = [], 0
        for batch in batches:
            shard = batch["shard"][:1]
            for packed in batch["grams"]:
                parts.append(unpack(packed.as_py(), 3))
                if (n_buffered := n_buffered + len(parts[-1])) >= _GRAMS_PER_FLUSH:
                    parts = [_merge_ngram_counts(parts)]
                    n_buffered = 0
        if n_grams := len(grams := _merge_ngram_counts(parts)):
            yield pa.record_batch(
                {"shard": shard, "n_grams": [n_grams], "grams": [pack(grams)]}
            )

    # Sort the words so that those with a common prefix are pre-aggregated before the shuffle.
    within_word_counts = compute_partial_counts(
        words.selectExpr("word AS text", "n").orderBy("text"), _count_word_ngrams
    )
    partial_counts = compute_partial_counts(
        docs.select(sanitize_text().alias("text")), _count_boundary_ngrams
    ).union(within_word_counts)
    by_shard = group_by_partition_id(partial_counts, "shard", n_shards)
    return by_shard.applyInArrow(
        merge_shard_counts, "shard int, n_grams bigint, grams binary"
    )


def _map_shards(
    shards: DataFrame, func: Callable[..., Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``func`` to each shard's windows, keys and counts, and return the resulting rows."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from func(*unpack_shard_ngrams(batch.slice(row, 1)).T.copy())

    return shards.mapInArrow(map_partition, schema)


def _aggregate_bit_counts(shards: DataFrame, contexts: ContextLayout) -> np.ndarray:
    """Return the counts of 0 and 1 bits in every slot, summed over all shards."""

    def count_bits(
        windows: np.ndarray, _: np.ndarray, times: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for cells, counts in contexts.count(windows, times):
            pages, sizes = np.unique(cells // _PAGE, return_counts=True)
            # Delta-encode the cell indices, since small values compress well.
            tables = np.split(
                np.column_stack([cells % _PAGE, counts]), np.cumsum(sizes)[:-1]
            )
            for table in tables:
                table[1:, 0] = np.diff(table[:, 0])
            yield pa.record_batch({"page": pages, "counts": [*map(pack, tables)]})

    def sum_page_counts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_PAGE)
        for part in parts:
            page = part["page"][:1]
            for packed in part["counts"]:
                deltas, counts = unpack(packed.as_py(), 2).T
                total[np.cumsum(deltas)] += counts
        yield pa.record_batch(
            {"page": page, "counts": [pack(np.float32(total)[:, None])]}
        )

    pages_df = (
        _map_shards(shards, count_bits, "page int, counts binary")
        .groupBy("page")
        .applyInArrow(sum_page_counts, "page int, counts binary")
    )
    table = np.zeros((2 * contexts.n_slots // _PAGE + 1, _PAGE), np.float32)
    for page, counts in pages_df.collect():
        table[page] = unpack(counts, 1, np.float32).ravel()
    return table.reshape(-1, 2)


def _train_averaged_mixer(
    shards: DataFrame, contexts: ContextLayout, leave_one_out_predictions: Broadcast
) -> Mixer:
    """Train a mixer on each shard, and average every parameter over the shards."""
    n_inputs = contexts.n_inputs

    def train_shard(*grams: np.ndarray) -> Iterator[pa.RecordBatch]:
        mixer = Mixer.untrained(n_inputs)
        mixer.learn(contexts, leave_one_out_predictions.value, *grams)
        params = np.concatenate([mixer.weights.ravel(), mixer.corrections])
        yield pa.record_batch({"place": np.arange(len(params)), "value": params})

    mean_params = (
        _map_shards(shards, train_shard, "place long, value float")
        .groupBy("place")
        # Average as decimals: unlike doubles, their sum does not depend on row order.
        .agg(F.expr("float(avg(cast(value AS decimal(18, 9)))) AS value"))
        .toArrow()
    )
    mixer = Mixer.untrained(n_inputs)
    if not len(mean_params):
        return mixer
    params = mean_params.sort_by("place")["value"].to_numpy()
    weights, corrections = np.split(params, [mixer.weights.size])
    return Mixer(weights.reshape(-1, n_inputs), corrections)
