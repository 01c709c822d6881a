"""Digests computed from formatted chat windows, to verify that no turn was lost or altered."""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from candleworks.llm.chat import extract_loss_targets, parse_turns

_DIGEST_TYPE = pa.struct(
    {
        "n_turns": pa.int64(),
        "turns_sha256": pa.binary(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.binary(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)
_PARSED_WINDOW_TYPE = pa.struct(
    {
        "section": pa.int64(),
        "window": pa.int64(),
        "n_turns": pa.int64(),
        "said": pa.string(),
        "loss": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Each row holds either a conversation's digest or one parsed window that is still to be hashed.
_PROGRESS_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "digest": _DIGEST_TYPE, "read_back": _PARSED_WINDOW_TYPE}
)


def conversation_digests(windows_df: DataFrame) -> DataFrame:
    """Compute digests of each conversation's turns and loss text from its windows.

    ``windows_df`` must come directly from :meth:`ChatFormatter.windows`. ``turns_sha256`` covers
    each turn once, as its role and its text, each followed by a newline. ``loss_sha256`` and
    ``loss_chars`` cover the concatenated texts under the loss mask.

    A single-section conversation is hashed in the task that formats it. Only the windows of longer
    ones are shuffled again: SHA-256 needs its input in order, so each streams through one task.
    """

    def compute_digest(conv_id: int | None, rows: Iterable[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = n_windows = 0
        for window in map(itemgetter("read_back"), rows):
            turns_hash.update(window["said"].encode())
            loss_hash.update(window["loss"].encode())
            n_turns += window["n_turns"]
            loss_chars += len(window["loss"])
            formatted_chars += window["n_chars"]
            n_windows += 1
        values = (
            n_turns,
            turns_hash.digest(),
            loss_chars,
            loss_hash.digest(),
            formatted_chars,
            n_windows,
        )
        return {"conv_id": conv_id, "digest": dict(zip(_DIGEST_TYPE.names, values))}

    def digest_where(is_ready: Callable[[dict], bool], df: DataFrame) -> DataFrame:
        def digest_ready_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for (conv_id, ready), group in groupby(
                rows, lambda row: (row["conv_id"], is_ready(row))
            ):
                yield from [compute_digest(conv_id, group)] if ready else group

        def digest_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in batched(digest_ready_groups(batches), 1024):
                yield pa.RecordBatch.from_pylist(list(chunk), _PROGRESS_SCHEMA)

        return df.mapInArrow(digest_partition, from_arrow_schema(_PROGRESS_SCHEMA))

    new_turns = F.filter(
        parse_turns(), lambda _, position: position >= F.col("n_repeated")
    )
    parsed_df = windows_df.withColumns(
        {"turns": new_turns, "targets": extract_loss_targets()}
    ).selectExpr(
        "conv_id",
        "is_whole",
        r"""struct(section, window, size(turns) AS n_turns,
            array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), '') AS said,
            array_join(targets, '') AS loss, length(text) AS n_chars) AS read_back""",
    )
    shuffled_df = (
        digest_where(itemgetter("is_whole"), parsed_df)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "read_back.section", "read_back.window")
    )
    return (
        digest_where(lambda row: row["digest"] is None, shuffled_df)
        .select("conv_id", "digest.*")
        .withColumns(
            {name: F.lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
        )
    )
