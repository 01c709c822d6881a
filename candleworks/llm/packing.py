"""Pack tokenized documents into fixed-length training sequences using best-fit bin packing.

This is bounded-space best fit (Csirik and Johnson, 2001): pieces are processed one at a time, only a
fixed number of sequences stay open, and the fullest is closed when another is needed. Spark
hash-partitions the pieces into similarly sized shards that are packed independently, so all but the
last few sequences of each shard are nearly full.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.llm.text import (
    lengths_to_offsets,
    concat_ranges,
    estimate_shard_count,
    iter_text_chunks,
    sanitize_text,
)
from candleworks.llm.tokens import broadcast_tokenizer, get_worker_encoder

_TOKEN_ID_DTYPE = np.dtype("<u4")


class OpenBins:
    """Tracks up to ``limit`` open bins. Bit ``f`` of the bitset is set if a bin has ``f`` free slots."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._bitset = 0
        self._by_free: dict[int, list[int]] = defaultdict(list)
        self.n_open = self.n_used = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin it fits in, and return the bin ID and the item's offset."""
        if candidate_mask := self._bitset >> length:
            free_space = length + _lowest_set_bit(candidate_mask)
            bin_id = self._take(free_space)
        else:
            if self.n_open == self._limit and length < self._capacity:
                self._take(_lowest_set_bit(self._bitset))
            free_space, bin_id = self._capacity, self.n_used
            self.n_used += 1
        if remaining := free_space - length:
            self._by_free[remaining].append(bin_id)
            self._bitset |= 1 << remaining
            self.n_open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_free[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self.n_open -= 1
        return bins.pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents, each followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    A shard holds about ``shard_bytes`` of text. Its pieces are processed in ``waves`` rounds, each
    sorted longest first, so short pieces can fill the bins opened by long ones before they close.
    The result is independent of input row order and partitioning.
    """

    capacity: int = 2048
    end_id: int = 0
    tokenizer_path: str | None = None
    open_bins: int = 2048
    shard_bytes: int = 32 << 20
    waves: int = 2

    def __post_init__(self) -> None:
        if min(self.capacity, self.open_bins, self.shard_bytes, self.waves) < 1:
            raise ValueError(
                "Capacity, open bins, shard size and waves must be at least 1."
            )

    def pack(self, docs: DataFrame) -> DataFrame:
        """Assign documents to sequences, returning one row per piece.

        Only documents longer than ``capacity`` are split, into full-length pieces and any remainder.
        The columns are ``doc_id``, ``piece`` (zero-based), ``start`` within the document, ``length``,
        ``ids`` (little-endian uint32), ``sequence_id`` and ``offset`` within that sequence.
        A null or empty text yields one piece containing only ``end_id``. Duplicate rows and rows
        with a null ID are all packed, other columns are ignored, and empty input returns no rows.
        """
        n_shards = estimate_shard_count(docs, self.shard_bytes)
        piece_hash = F.xxhash64("doc_id", "piece", "ids")
        sorted_pieces = (
            self._pieces(docs)
            .withColumn("ticket", piece_hash)
            .withColumn("shard", F.pmod("ticket", F.lit(n_shards)).cast("int"))
            .repartitionById(n_shards, "shard")
            .sortWithinPartitions(
                "shard",
                F.pmod(F.hash("ticket"), F.lit(self.waves)),
                F.desc("length"),
                "ticket",
            )
        )
        schema = f"{sorted_pieces.schema.toDDL()}, sequence_id long, offset long"
        return sorted_pieces.mapInArrow(self._place, schema).drop("ticket", "shard")

    def _pieces(self, docs: DataFrame) -> DataFrame:
        tokenizer_broadcast = broadcast_tokenizer(
            docs.sparkSession, self.tokenizer_path
        )

        def tokenize_and_split(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = get_worker_encoder(tokenizer_broadcast)
            for chunk in iter_text_chunks(batches):
                ids, offsets = encoder.encode(chunk["text"])
                ids = np.insert(ids, offsets[1:], self.end_id).astype(
                    _TOKEN_ID_DTYPE, copy=False
                )
                doc_lengths = np.diff(offsets) + 1
                n_pieces = -(-doc_lengths // self.capacity)
                doc_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
                piece_idx = concat_ranges(np.zeros_like(doc_lengths), n_pieces)
                start = piece_idx * self.capacity
                length = np.minimum(doc_lengths[doc_idx] - start, self.capacity)
                byte_offsets = lengths_to_offsets(
                    length * _TOKEN_ID_DTYPE.itemsize
                ).astype(np.int32)
                buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"].take(doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": start,
                        "length": length,
                        "ids": pa.Array.from_buffers(
                            pa.binary(), len(doc_idx), buffers
                        ),
                    }
                )

        texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        return texts.mapInArrow(
            tokenize_and_split,
            "doc_id long, piece int, start long, length long, ids binary",
        )

    def _place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, bins = None, None
        for batch in batches:
            assignments = np.empty((2, len(batch)), np.int64)
            pieces = zip(batch["shard"].to_pylist(), batch["length"].to_pylist())
            for row, (shard, length) in enumerate(pieces):
                if shard != current_shard:
                    current_shard = shard
                    bins = OpenBins(self.capacity, self.open_bins)
                bin_id, offset = bins.place(length)
                assignments[:, row] = shard << 32 | bin_id, offset
            yield batch.append_column(
                "sequence_id", pa.array(assignments[0])
            ).append_column("offset", pa.array(assignments[1]))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``.

    The offsets mark document boundaries that attention must not cross. Each aggregation group is
    bounded by the size of one sequence.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
