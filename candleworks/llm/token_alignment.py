"""Align the tokens of two tokenizers, A and B, by the bytes they cover.

Each token is a byte interval. Merging the overlapping intervals of both tokenizers gives *groups*:
the minimal spans that start and end on a token boundary in both. Every A token in a group is
*linked* to every B token in it. Groups can transfer per-token labels or losses between models, and
corpus-wide link counts map one vocabulary onto the other.

Texts are tokenized once, in the scan stage, and are never shuffled.
"""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candleworks.llm.byte_tokens import (
    SegmentEncoder,
    load_vocabulary,
    concat_by_offsets,
)
from candleworks.llm.tallies import count_by_key
from candleworks.llm.text import (
    lengths_to_offsets,
    concat_ranges,
    iter_text_chunks,
    sanitize_text,
)
from candleworks.scratch import materialize_with_metrics, materialize_as_parquet

DEFAULT_VOCABULARIES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

# Maximum number of id pair counts to broadcast, at about 60 bytes each.
MAX_BROADCAST_PAIRS = 500_000

# Processing a chunk takes about 100 times its text size in memory.
_CHUNK_BYTES = 1 << 20

_LINKS_SCHEMA = (
    "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
    "links array<struct<a: int, b: int, times: bigint>>"
)
_GROUPS_SCHEMA = "place bigint, start bigint, end bigint, a array<int>, b array<int>"


def coalesce_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping intervals and return each interval's group id, numbered left to right.

    With intervals sorted by start, a new group begins when a start is at or past the running
    maximum end.
    """
    order = np.lexsort([starts])
    max_ends = np.maximum.accumulate(ends[order])
    group_ids = np.zeros(len(order), np.int64)
    group_ids[order[1:]] = np.cumsum(starts[order[1:]] >= max_ends[:-1])
    return group_ids


def _to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class _TokenizedChunk:
    """One tokenizer's token ``ids`` for a chunk, with per-text and per-group offsets into them."""

    def __init__(self, tokens: pa.LargeListArray, group_ids: np.ndarray):
        self.ids = tokens.values.to_numpy()
        self.group = group_ids
        self.by_text = tokens.offsets.to_numpy()
        self.by_group = lengths_to_offsets(np.bincount(group_ids))


class _Alignment:
    """The alignment groups of a chunk.

    Both tokenizations cover the same concatenated bytes, so a single sweep aligns all texts.
    """

    def __init__(self, texts: pa.Array, encoder: SegmentEncoder):
        a, b = encoder.encode(texts)
        offsets_a, offsets_b = (
            lengths_to_offsets(vocabulary.sizes[tokens.values.to_numpy()])
            for vocabulary, tokens in zip(encoder.vocabularies, (a, b))
        )
        group_ids = coalesce_intervals(
            np.append(offsets_a[:-1], offsets_b[:-1]),
            np.append(offsets_a[1:], offsets_b[1:]),
        )
        self.a, self.b = map(
            _TokenizedChunk, (a, b), np.split(group_ids, [len(a.values)])
        )
        self.borders = offsets_a[self.a.by_group]
        self.by_text = self.a.by_group.searchsorted(self.a.by_text)

    def group_rows(self, doc_ids: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Return the output columns with one row per group."""
        text_idx = np.repeat(np.arange(len(doc_ids)), np.diff(self.by_text))
        first_group = self.by_text[text_idx]
        # Offsets are relative to the text's first byte, which follows the prefix space.
        text_start = self.borders[first_group] + 1
        return {
            "doc_id": doc_ids.take(text_idx),
            "place": np.arange(len(text_idx)) - first_group,
            "start": (self.borders[:-1] - text_start).clip(0),
            "end": self.borders[1:] - text_start,
            "a": _to_list_array(self.a.by_group, self.a.ids),
            "b": _to_list_array(self.b.by_group, self.b.ids),
        }

    def link_rows(self, doc_ids: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Return the output columns with one row per text."""
        text_idx, a, b, counts = self._links()
        text_offsets = text_idx.searchsorted(np.arange(len(doc_ids) + 1))
        links = pa.StructArray.from_arrays(
            [a.astype(np.int32), b.astype(np.int32), counts], ["a", "b", "times"]
        )
        return {
            "doc_id": doc_ids,
            "n_a": np.diff(self.a.by_text),
            "n_b": np.diff(self.b.by_text),
            "n_groups": np.diff(self.by_text),
            "n_links": np.diff(lengths_to_offsets(counts)[text_offsets]),
            "groups": self._notation(),
            "links": _to_list_array(text_offsets, links),
        }

    def _links(self) -> list[np.ndarray]:
        """Count the links of each distinct id pair in each text.

        Ids are deduplicated within a group before taking the cross product. A run like "ababab"
        may have no shared boundary, but the resulting large group has few distinct ids.
        """
        group_a, a, counts_a = count_by_key(self.a.group, self.a.ids)
        group_b, b, counts_b = count_by_key(self.b.group, self.b.ids)
        sizes = np.bincount(group_b)
        idx_a = np.repeat(np.arange(len(a)), sizes[group_a])
        idx_b = concat_ranges(lengths_to_offsets(sizes)[group_a], sizes[group_a])
        text_idx = np.repeat(np.arange(len(self.by_text) - 1), np.diff(self.by_text))[
            group_a
        ]
        return count_by_key(
            text_idx[idx_a],
            a[idx_a],
            b[idx_b],
            weights=counts_a[idx_a] * counts_b[idx_b],
        )

    def _notation(self) -> pa.Array:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        a, b = self.a, self.b
        ids = np.empty(len(a.ids) + len(b.ids), np.int32)
        ids[np.arange(len(a.ids)) + b.by_group[a.group]] = a.ids
        ids[np.arange(len(b.ids)) + a.by_group[b.group + 1]] = b.ids
        text_offsets = a.by_text + b.by_text
        separators = pa.array([",", "|", ";", ""], pa.large_string())
        prefix_codes = np.zeros(len(ids) + 1, np.int32)
        prefix_codes[a.by_group[1:] + b.by_group[:-1]] = 1
        prefix_codes[a.by_group + b.by_group] = 2
        prefix_codes[text_offsets] = 3
        # Dictionary-encode so that each distinct (id, separator) pair is formatted only once.
        pairs = pa.array(ids * len(separators) + prefix_codes[:-1]).dictionary_encode()
        token_ids, sep_idx = np.divmod(pairs.dictionary.to_numpy(), len(separators))
        id_strings = pa.array(token_ids).cast(separators.type)
        formatted = pc.binary_join_element_wise(
            separators.take(sep_idx), id_strings, separators[-1]
        )
        return concat_by_offsets(formatted.take(pairs.indices), text_offsets).cast(
            pa.string()
        )


def _get_worker_encoder(broadcast: Broadcast) -> SegmentEncoder:
    """Return this Python worker's encoder, cached on the broadcast value across tasks."""
    if "encoder" not in broadcast.value:
        vocabularies = [
            load_vocabulary(content) for content in broadcast.value["definitions"]
        ]
        broadcast.value["encoder"] = SegmentEncoder(vocabularies)
    return broadcast.value["encoder"]


class TokenAligner:
    """Aligns the tokens of two vocabulary files, by default those in ``$TOKENIZER_DIR``.

    Each file is a byte-level ``tokenizers`` file or a SentencePiece model. The full text is encoded
    with a prefix space, and special token strings are treated as plain text. A text has no tokens
    if it is null or empty, or if either tokenization does not round-trip, e.g. when it contains
    SentencePiece's whitespace marker. Every row is a document, even with a null or duplicate
    ``doc_id``. Other columns are ignored, and empty input produces no rows.
    """

    def __init__(
        self, spark: SparkSession, file_a: str | None = None, file_b: str | None = None
    ):
        files = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default)
            for path, default in zip((file_a, file_b), DEFAULT_VOCABULARIES)
        )
        definitions = [file.read_bytes() for file in files]
        self._shared = spark.sparkContext.broadcast({"definitions": definitions})

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return one row per alignment group.

        The columns are ``doc_id``, the zero-based position ``place``, the byte offsets ``start``
        and ``end`` (exclusive), and the token ids ``a`` and ``b``. A group that covers only the
        prefix space has an empty byte range.
        """
        return self._map(docs, _Alignment.group_rows, _GROUPS_SCHEMA)

    def links(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with token counts ``n_a`` and ``n_b``, ``n_groups`` and ``n_links``.

        ``groups`` serializes the token ids as ``a1,a2|b1;a3|b2,b3``, and ``links`` lists each
        linked id pair (``a``, ``b``) with its count, ``times``. Both are empty for a document
        without tokens.
        """
        return self._map(docs, _Alignment.link_rows, _LINKS_SCHEMA)

    def _map(
        self,
        docs: DataFrame,
        build_columns: Callable[[_Alignment, pa.Array], dict],
        schema: str,
    ) -> DataFrame:
        broadcast = self._shared

        def align_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
                alignment = _Alignment(chunk["text"], _get_worker_encoder(broadcast))
                yield pa.record_batch(build_columns(alignment, chunk["doc_id"]))

        texts_df = docs.select("doc_id", sanitize_text().alias("text"))
        return texts_df.mapInArrow(
            align_batches, f"doc_id {texts_df.dtypes[0][1]}, {schema}"
        )


def link_counts(aligned_df: DataFrame) -> DataFrame:
    """Return the document frequency ``n_docs`` of each id pair (``a``, ``b``) in ``links``.

    ``is_best`` flags the most frequent pair for each ``a``, including ties. No key is skewed:
    counts are pre-aggregated map-side, and an id's pairs are bounded by the other vocabulary's size.
    """
    counts_df = (
        aligned_df.selectExpr("inline(links)")
        .groupBy("a", "b")
        .agg(F.count("*").alias("n_docs"))
    )
    max_count = F.max("n_docs").over(Window.partitionBy("a"))
    return counts_df.withColumn("is_best", F.col("n_docs") == max_count)


def with_link_statistics(aligned_df: DataFrame) -> DataFrame:
    """Replace ``links`` with corpus-level frequency statistics based on :func:`link_counts`.

    ``n_best`` counts a document's links whose pair is flagged ``is_best``, and ``count_sum`` sums
    the document frequencies of all its links. With up to ``MAX_BROADCAST_PAIRS`` pairs, all counts
    are broadcast. Otherwise only counts above ``total / MAX_BROADCAST_PAIRS`` are, and the rest,
    which are too rare to cause skew, use a sort-merge join.
    """
    passthrough_cols = (
        F.col(f"`{name}`") for name in aligned_df.columns if name != "links"
    )
    indexed_df = materialize_as_parquet(
        aligned_df.select(
            F.monotonically_increasing_id().alias("row"),
            F.struct(*passthrough_cols).alias("own"),
            "links",
        )
    )
    pair_key = "shiftleft(bigint(a), 32) + b AS pair"
    counts_df, metrics = materialize_with_metrics(
        link_counts(indexed_df).selectExpr(pair_key, "n_docs", "is_best"),
        n_pairs=F.count("*"),
        total=F.sum("n_docs"),
    )
    threshold = (
        metrics["total"] // MAX_BROADCAST_PAIRS
        if metrics["n_pairs"] > MAX_BROADCAST_PAIRS
        else 0
    )
    frequent_df = F.broadcast(counts_df.filter(F.col("n_docs") > threshold))
    links_df = indexed_df.selectExpr("row", "inline(links)").selectExpr(
        "row", "times", pair_key
    )
    joined_df = links_df.join(frequent_df, "pair")
    if threshold:
        rare_df = counts_df.filter(F.col("n_docs") <= threshold).hint("merge")
        joined_df = joined_df.union(
            links_df.join(frequent_df, "pair", "left_anti").join(rare_df, "pair")
        )
    totals_df = joined_df.groupBy("row").agg(
        F.expr("sum(if(is_best, times, 0)) AS n_best"),
        F.expr("sum(times * n_docs) AS count_sum"),
    )
    return indexed_df.join(totals_df.hint("merge"), "row", "left").selectExpr(
        "own.*", "coalesce(n_best, 0) AS n_best", "coalesce(count_sum, 0) AS count_sum"
    )
