"""Tokenize texts once and store them as compressed shards of a few megabytes.

Shards are dictionary-encoded: each stores its distinct words once, and its texts as indices into
that vocabulary. This takes about half the space of the compressed texts, and lets later passes do
expensive work once per distinct word. Words are split on ASCII whitespace, with A-Z lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candleworks.llm.text import Words, iter_text_chunks, sanitize_text
from candleworks.scratch import materialize_as_parquet

# End-of-text sentinel, which is safe because no word is empty.
END = ""

_SHARE_BYTES = 8 << 20

_PACKED = "vocabulary binary, times binary, codes binary, rows binary, vocabulary_bytes bigint"


def pack(rows: np.ndarray) -> bytes:
    """Compress a 2-D numeric array, grouping bytes of equal significance (byte shuffle)."""
    byte_planes = np.ascontiguousarray(rows).view(np.uint8).T
    return zstandard.compress(np.ascontiguousarray(byte_planes), 1)


def unpack(packed: bytes, n_columns: int, dtype: type = np.int64) -> np.ndarray:
    """Decompress an array serialized by :func:`pack`."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return (
        byte_planes.reshape(n_columns * np.dtype(dtype).itemsize, -1)
        .T.copy()
        .view(dtype)
    )


def join_words(words: pa.Array, after: str) -> bytes:
    """Concatenate the words, appending ``after`` to each."""
    parts = pa.concat_arrays([words, pa.array([""])])
    (text,) = pc.binary_join(pa.ListArray.from_arrays([0, len(parts)], parts), after)
    return text.as_buffer().to_pybytes()


def pack_words(words: pa.Array) -> bytes:
    """Compress a list of words."""
    return zstandard.compress(join_words(words, " "), 1)


def unpack_words(packed: bytes) -> pa.Array:
    """Decompress a list of words serialized by :func:`pack_words`."""
    joined = pa.array([zstandard.decompress(packed)]).view(pa.string())
    return pc.split_pattern(joined, " ").flatten()[:-1]


def group_by_partition_id(rows: DataFrame, number: str, n_groups: int) -> GroupedData:
    """Group by a zero-based partition id column, with one task per group."""
    return rows.repartitionById(n_groups, number).groupBy(number)


class TextShard(NamedTuple):
    """A batch of texts, dictionary-encoded as ``codes`` into a ``vocabulary``.

    Text ``i`` has ``counts[i]`` codes: one per word, followed by the code for :data:`END`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize and encode texts, which must not be null."""
        words = Words(pc.ascii_lower(texts))
        vocabulary = pa.concat_arrays(
            [pa.array([END]), words.vocabulary.cast(pa.string())]
        )
        return cls(
            vocabulary,
            np.insert(words.codes + 1, words.offsets[1:], 0),
            words.counts + 1,
        )


@dataclass(frozen=True)
class TextShards:
    """A materialized ``table`` with one row per shard, which :func:`unpack_shard` decodes.

    The ``share`` column is the shard id. The packed ``vocabulary`` and ``times`` columns can be
    read on their own, and give each word's count in the training texts and in all texts.
    ``carried`` is the schema of the passthrough columns.
    """

    table: DataFrame
    carried: StructType
    n_shares: int
    vocabulary_bytes: int

    def by_share(self, rows: DataFrame) -> GroupedData:
        """Group any DataFrame with a ``share`` column by shard, with about one shard per task."""
        return rows.repartition(max(self.n_shares, 1), "share").groupBy("share")


def build_text_shards(
    docs: DataFrame, *passthrough_cols: Column | str, is_training: Column | None = None
) -> TextShards:
    """Tokenize each row's full ``text`` into shards, in one scan without a shuffle.

    The training texts are those where ``is_training`` is true, or all texts by default. A null text
    has no words, duplicate rows are preserved, and an empty table produces no shards.
    """
    shard_bytes = _SHARE_BYTES

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_pack_shard, iter_text_chunks(batches, shard_bytes))

    training_flag = F.lit(True) if is_training is None else is_training.eqNullSafe(True)
    rows = docs.select(sanitize_text(), training_flag, *passthrough_cols)
    passthrough_schema = rows.schema[2:]
    rows = rows.toDF(
        "text", "trains", *(f"carried{i}" for i in range(len(passthrough_schema)))
    )
    # Materialize so that recomputation can't change which texts a shard id refers to.
    shards = rows.mapInArrow(pack_batches, _PACKED).withColumn(
        "share", F.monotonically_increasing_id()
    )
    table = materialize_as_parquet(shards)
    n_shards, vocabulary_bytes = table.agg(
        F.count("*"), F.sum("vocabulary_bytes")
    ).first()
    return TextShards(table, passthrough_schema, n_shards, vocabulary_bytes or 0)


def _pack_shard(chunk: pa.RecordBatch) -> pa.RecordBatch:
    vocabulary, codes, counts = TextShard.of(chunk["text"])
    training_mask = np.repeat(chunk["trains"].to_numpy(zero_copy_only=False), counts)
    word_counts = [
        np.bincount(subset, minlength=len(vocabulary))
        for subset in (codes[training_mask], codes)
    ]
    rows = chunk.append_column("counts", pa.array(counts)).drop_columns(
        ["text", "trains"]
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write(rows)
    packed = {
        "vocabulary": pack_words(vocabulary),
        "times": pack(np.column_stack(word_counts).astype(np.int32)),
        "codes": pack(codes[:, None]),
        "rows": sink.getvalue().to_pybytes(),
        "vocabulary_bytes": vocabulary.nbytes,
    }
    return pa.RecordBatch.from_pylist([packed])


def unpack_shard(packed: pa.Table) -> tuple[TextShard, pa.Table]:
    """Decode one row of :attr:`TextShards.table` into a shard and its passthrough columns."""
    (record,) = packed.to_pylist()
    rows = pa.ipc.open_stream(record["rows"]).read_all()
    codes = unpack(record["codes"], 1, np.int32).ravel()
    shard = TextShard(
        unpack_words(record["vocabulary"]), codes, rows["counts"].to_numpy()
    )
    return shard, rows.drop_columns("counts")
