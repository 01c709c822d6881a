"""An exact word-unigram model, used as the baseline for evaluating other language models.

Texts are split on ASCII whitespace with A-Z lower-cased, and each gets one end-of-text token. The
vocabulary stays in a DataFrame. Only its most frequent words, up to a size limit, are broadcast;
the rest are joined, and are by construction too rare to cause skew.
"""

import math
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.llm.shares import (
    END,
    TextShard,
    TextShards,
    group_by_partition_id,
    pack,
    pack_words,
    build_text_shards,
    unpack,
    unpack_words,
)
from candleworks.llm.tallies import sort_rows
from candleworks.llm.text import map_texts, lengths_to_offsets, string_hashes
from candleworks.scratch import materialize_as_parquet

FIRST_STEP = (
    "struct<n_tokens: bigint, n_known: bigint, log_counts: double, rare: array<string>>"
)

# Target bytes of shard vocabulary per aggregation task, and maximum hash buckets per vocabulary.
_TASK_BYTES, _MAX_PARTS = 16 << 20, 64


class UnigramModel:
    """A unigram model over a ``vocabulary`` from :func:`word_counts`, scoring texts in two steps.

    Other transformations can run between the steps without having to keep the text column.
    """

    def __init__(
        self,
        vocabulary: DataFrame,
        smoothing: float = 0.1,
        broadcast_bytes: int = 16 << 20,
    ):
        bands = (
            vocabulary.groupBy("band")
            .agg(
                F.expr("sum(octet_length(word) + 12)"),
                F.sum("n"),
                F.count_if(F.col("n") > 0),
            )
            .collect()
        )
        bands.sort(reverse=True)
        self._smoothing = smoothing
        self._n_tokens = sum(band[2] for band in bands)
        self._log_total = math.log10(
            self._n_tokens + smoothing * (sum(b[3] for b in bands) + 1)
        )
        cumulative_bytes = accumulate(band[1] for band in bands)
        is_frequent = F.col("band").isin(
            [
                band[0]
                for band, size in zip(bands, cumulative_bytes)
                if size <= broadcast_bytes
            ]
        ) | (F.col("word") == END)
        frequent_words = vocabulary.filter(is_frequent).select("word", "n").toArrow()
        self._frequent = vocabulary.sparkSession.sparkContext.broadcast(frequent_words)
        self._rare = vocabulary.filter(~is_frequent & (F.col("n") > 0))

    def first_step(self) -> Callable[[TextShard], pa.Array]:
        """Return an executor-side function that scores frequent words and lists the rare ones."""
        frequent_words = self._frequent
        smoothing = self._smoothing
        return lambda share: _score_frequent_words(
            share, frequent_words.value, smoothing
        )

    def scores(
        self, docs: DataFrame, first_step: Column, *keep_cols: Column | str
    ) -> DataFrame:
        """Return ``keep_cols`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

        ``base_score`` is the sum of log10((c + s) / (N + s * (V + 1))) over a text's tokens, where
        c is the token's count, s the smoothing, N the number of training tokens and V the number
        of distinct ones. A null text consists of only the end-of-text token.
        """
        partial_scores = materialize_as_parquet(
            docs.select(
                F.struct(*keep_cols).alias("carried"),
                first_step.alias("parts"),
                F.monotonically_increasing_id().alias("row"),
            )
        )
        # Round to multiples of 2**-32 so sums are order-independent. Decimals are much slower.
        gain = F.rint(F.log10(1 + F.col("n") / self._smoothing) * 2**32) / 2**32
        rare_scores = (
            partial_scores.selectExpr("row", "explode(parts.rare) AS word")
            .join(self._rare.hint("merge"), "word")
            .groupBy("row")
            .agg(F.count("*").alias("n_rare"), F.sum(gain).alias("gain"))
        )
        return partial_scores.join(rare_scores, "row", "left").selectExpr(
            "carried.*",
            "parts.n_tokens",
            "parts.n_known + coalesce(n_rare, 0) AS n_known",
            f"{self._n_tokens}L AS train_tokens",
            f"parts.log_counts + coalesce(gain, 0) - parts.n_tokens * {self._log_total!r}D"
            " AS base_score",
        )


def unigram_scores(
    docs: DataFrame, is_training: Column, *keep_cols: Column | str, **options: float
) -> DataFrame:
    """Fit a :class:`UnigramModel` to the rows where ``is_training`` is true, and score all rows."""
    model = UnigramModel(
        word_counts(build_text_shards(docs, is_training=is_training)), **options
    )
    score_shard = model.first_step()
    return model.scores(
        docs,
        map_texts(lambda texts: score_shard(TextShard.of(texts)), FIRST_STEP),
        *keep_cols,
    )


def word_counts(shards: TextShards) -> DataFrame:
    """Return each ``word`` with its training count ``n`` and the log2 ``band`` of its total count.

    Shard vocabularies are hash-partitioned into packed buckets, and each task aggregates one
    bucket for a group of a few hundred shards. Only these partial sums are expanded into rows, so
    frequent words do not cause skew.
    """
    n_tasks = shards.vocabulary_bytes // _TASK_BYTES + 1
    n_buckets = min(n_tasks, _MAX_PARTS)
    n_groups = math.ceil(n_tasks / n_buckets)

    def split_into_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group_id, vocabulary, packed_counts in zip(*batch.columns):
                words, counts = unpack_words(vocabulary.as_py()), unpack(
                    packed_counts.as_py(), 2, np.int32
                )
                bucket_ids = (string_hashes(words) % n_buckets).view(np.int64)
                bucket_ids, order = sort_rows(bucket_ids, np.arange(len(bucket_ids)))
                starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
                bucket_indices = np.split(order, starts[1:])
                yield pa.record_batch(
                    {
                        "task": np.int32(
                            group_id.as_py() * n_buckets + bucket_ids[starts]
                        ),
                        "words": [
                            pack_words(words.take(indices))
                            for indices in bucket_indices
                        ],
                        "times": [
                            pack(counts.take(indices, axis=0))
                            for indices in bucket_indices
                        ],
                    }
                )

    shard_groups = shards.table.select(
        F.pmod(F.xxhash64("share"), n_groups), "vocabulary", "times"
    )
    buckets = shard_groups.mapInArrow(
        split_into_buckets, "task int, words binary, times binary"
    )
    by_task = group_by_partition_id(buckets, "task", n_groups * n_buckets)
    sums = by_task.applyInArrow(_merge_word_counts, "word string, n long, n_all long")
    if n_groups > 1:
        sums = sums.groupBy("word").agg(
            F.sum("n").alias("n"), F.sum("n_all").alias("n_all")
        )
    return materialize_as_parquet(
        sums.select("word", "n", F.floor(F.log2("n_all")).alias("band"))
    )


def _merge_word_counts(parts: pa.Table) -> pa.Table:
    words = pa.concat_arrays(
        [*map(unpack_words, parts["words"].to_pylist())]
    ).dictionary_encode()
    counts = np.concatenate(
        [unpack(packed, 2, np.int32) for packed in parts["times"].to_pylist()]
    )
    n, n_all = (
        np.bincount(words.indices, column).astype(np.int64) for column in counts.T
    )
    return pa.table({"word": words.dictionary, "n": n, "n_all": n_all})


def _score_frequent_words(
    share: TextShard, frequent_words: pa.Table, smoothing: float
) -> pa.Array:
    """Score texts as if only the frequent words were known, and list each text's rare words."""
    vocabulary, token_ids, n_tokens = share
    frequent_ids = (
        pc.index_in(frequent_words["word"], vocabulary).fill_null(-1).to_numpy()
    )
    counts = np.full(len(vocabulary), -1)
    counts[frequent_ids[frequent_ids >= 0]] = frequent_words["n"].to_numpy()[
        frequent_ids >= 0
    ]
    offsets = lengths_to_offsets(n_tokens)
    rare_positions = np.flatnonzero((counts < 0)[token_ids])
    rare_offsets = rare_positions.searchsorted(offsets).astype(np.int32)
    return pa.StructArray.from_arrays(
        [
            n_tokens,
            np.add.reduceat((counts > 0)[token_ids], offsets[:-1], dtype=np.int64),
            np.add.reduceat(
                np.log10(counts.clip(0) + smoothing)[token_ids], offsets[:-1]
            ),
            pa.ListArray.from_arrays(
                rare_offsets, vocabulary.take(token_ids[rare_positions])
            ),
        ],
        ["n_tokens", "n_known", "log_counts", "rare"],
    )
