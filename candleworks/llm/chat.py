"""Format conversations as training windows that fit a token budget.

A window is a sequence of whole turns. It starts with the conversation's leading system turn, if
there is one, and repeats a few preceding turns as context. The loss mask covers assistant texts
except for the repeated ones, so each is a training target exactly once.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from candleworks.llm.text import iter_text_chunks, sanitize_text
from candleworks.llm.tokens import Encoder, broadcast_tokenizer, get_worker_encoder
from candleworks.operators.joins import LookupTable
from candleworks.scratch import materialize_as_parquet

# A turn is rendered as TURN, role, TEXT, text, END. Each marker counts as one token.
TURN = "<|turn|>"
TEXT = "<|text|>"
END = "<|end|>"
_MARKER_TOKENS = 3

# Escaping inserts a backslash after the first character of each of these: a backslash, any marker
# in this template's style, and the control strings of other common chat templates.
_ESCAPE_PATTERN = r"(\\|<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\]))"

_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "is_whole": pa.bool_(),
        "window": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "n_repeated": pa.int64(),
        "n_tokens": pa.int64(),
    }
)

# A route sends the turns at positions ``first`` through ``last`` of a section to section ``to``.
_ROUTE_SCHEMA = pa.schema(
    dict.fromkeys(("conv_id", "section", "first", "last", "to"), pa.int64())
    | dict.fromkeys(("is_whole", "is_context", "may_be_system"), pa.bool_())
)


def escape(text: Column) -> Column:
    """Reversibly escape every control string in ``text``."""
    return F.regexp_replace(text, _ESCAPE_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def parse_turns(text: Column | str = "text") -> Column:
    """Parse a window into an array of unescaped (``role``, ``text``), including repeated turns."""
    pattern = F.lit(f"(?s){re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}")
    return F.zip_with(
        F.regexp_extract_all(text, pattern, 1),
        F.regexp_extract_all(text, pattern, 2),
        lambda role, body: F.struct(
            unescape(role).alias("role"), unescape(body).alias("text")
        ),
    )


def extract_loss_targets(
    text: Column | str = "text", loss_spans: Column | str = "loss_spans"
) -> Column:
    """Return the unescaped texts covered by a window's loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substr(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )


class _Turn(NamedTuple):
    key: tuple[int | None, int, bool]
    is_context: bool
    role: str
    text: str
    n_tokens: int
    is_system: bool


class _TurnMetadata(NamedTuple):
    """The metadata needed to plan windows, for the turn at position ``place`` of a ``section``."""

    section: int
    place: int
    n_tokens: int
    is_system: bool
    is_context: bool = False


@dataclass(frozen=True)
class ChatFormatter:
    """Splits conversations into windows of at most ``budget`` tokens.

    Up to ``history_turns`` earlier turns, totaling at most ``history_tokens``, are repeated as long
    as they leave room for a new turn. Turns are never truncated or dropped: one that doesn't fit
    alongside the system turn gets its own window, whose ``n_tokens`` exceeds the budget.

    Very long conversations are tokenized and formatted across multiple tasks, in sections of about
    ``section_turns`` turns. Between those two stages, a single pass over the turns' token counts
    picks the window boundaries, so the windows don't depend on the section size.
    """

    budget: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    tokenizer_path: str | None = None
    section_turns: int = 256

    def windows(self, turns_df: DataFrame) -> DataFrame:
        """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training windows.

        The result has ``conv_id``; ``section`` and ``window``, which order a conversation's
        windows; ``text``; ``loss_spans`` in code points, end exclusive; ``n_repeated``, the number
        of leading turns repeated from an earlier window; and ``n_tokens``. One task emits all of a
        section's windows, contiguously and in order. ``is_whole`` marks single-section
        conversations.

        Rows are ordered by ``turn`` with nulls last, then by role and text, and are not
        deduplicated. A null role or text is treated as empty. Rows with a null ``conv_id`` form one
        conversation. Other columns are ignored, and empty input produces no windows.
        """
        tokenizer = broadcast_tokenizer(turns_df.sparkSession, self.tokenizer_path)
        clean_df = turns_df.select(
            F.col("conv_id").cast("long"),
            F.col("turn").cast("long"),
            sanitize_text("role").alias("role"),
            sanitize_text("text").alias("text"),
        )
        section_lookup = self._sections(clean_df)
        joined_df = section_lookup.attach_to(
            clean_df.withColumn("block", self._block()), "text", "left"
        )
        short_df = _sort_and_escape_turns(
            joined_df.where("section IS NULL").fillna(0, "section")
        ).selectExpr(
            "*", "true AS is_whole", "false AS is_context", "true AS may_be_system"
        )
        if not section_lookup.figures["n_rows"]:
            return self._formatted(short_df, tokenizer)
        long_df = self._dealt_by_window(
            _sort_and_escape_turns(joined_df.where("section IS NOT NULL")), tokenizer
        )
        return self._formatted(short_df, tokenizer).union(
            self._formatted(long_df, tokenizer)
        )

    def _formatted(self, sections_df: DataFrame, tokenizer: Broadcast) -> DataFrame:
        def format_sections(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            turns = _iter_turns_with_counts(batches, get_worker_encoder(tokenizer))
            windows = (
                _render_window(key, window_index, *window)
                for key, section in groupby(turns, attrgetter("key"))
                for window_index, window in enumerate(self._spans(section))
            )
            for chunk in batched(windows, 256):
                yield pa.RecordBatch.from_pylist(list(chunk), _WINDOW_SCHEMA)

        return sections_df.mapInArrow(
            format_sections, from_arrow_schema(_WINDOW_SCHEMA)
        )

    def _block(self) -> Column:
        return F.struct("conv_id", F.expr(f"turn div {self.section_turns} AS number"))

    def _sections(self, turns_df: DataFrame) -> LookupTable:
        """Map each ``block`` of turn numbers to its ``section``, in multi-section conversations."""
        by_conversation = Window.partitionBy("block.conv_id")
        running_count = F.sum("n").over(
            by_conversation.orderBy(F.asc_nulls_last("block.number"))
        )
        blocks_df = (
            turns_df.groupBy(self._block().alias("block"))
            .agg(F.expr("count(*) AS n"))
            .withColumn(
                "section", F.floor((running_count - F.col("n")) / self.section_turns)
            )
            .withColumn("last_section", F.max("section").over(by_conversation))
        )
        return LookupTable(
            blocks_df.where("last_section > 0").select("block", "section"), ["block"]
        )

    def _dealt_by_window(self, turns_df: DataFrame, tokenizer: Broadcast) -> DataFrame:
        """Shuffle each turn to the section where its window starts, and copy it where repeated."""

        def add_positions_and_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            offset = 0
            for chunk in iter_text_chunks(batches):
                positions = pa.array(np.arange(offset, offset := offset + len(chunk)))
                counts = pa.array(_count_tokens(chunk, get_worker_encoder(tokenizer)))
                yield chunk.append_column("place", positions).append_column(
                    "n_tokens", counts
                )

        schema = f"{turns_df.schema.toDDL()}, place bigint, n_tokens bigint"
        indexed_df = materialize_as_parquet(
            turns_df.mapInArrow(add_positions_and_counts, schema)
        )
        turn_metadata = F.expr("struct(place, n_tokens, role = 'system' AS system)")
        routes_df = (
            indexed_df.groupBy("conv_id", "section")
            .agg(F.sort_array(F.collect_list(turn_metadata)).alias("turns"))
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", "section")
            .mapInArrow(self._routes, from_arrow_schema(_ROUTE_SCHEMA))
        )
        join_key = F.struct("conv_id", "section").alias("source")
        return (
            indexed_df.select("*", join_key)
            .join(
                routes_df.select(join_key, *_ROUTE_SCHEMA.names[2:]).hint("merge"),
                "source",
            )
            .where("place BETWEEN first AND last")
            .repartition("conv_id", "to")
            .sortWithinPartitions("conv_id", "to", "section", "place")
            .selectExpr(
                "conv_id",
                "to AS section",
                "role",
                "text",
                "n_tokens",
                *_ROUTE_SCHEMA.names[-3:],
            )
        )

    def _routes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Plan the windows of long conversations and yield a route for each run of turns."""

        def iter_metadata(sections: Iterator[dict]) -> Iterator[_TurnMetadata]:
            for row in sections:
                for turn in row["turns"]:
                    yield _TurnMetadata(
                        row["section"], turn["place"], turn["n_tokens"], turn["system"]
                    )

        def plan_routes(
            conv_id: int | None, turns: Iterator[_TurnMetadata]
        ) -> Iterator[tuple]:
            first_turn = next(turns)
            by_section = groupby(
                self._spans(chain([first_turn], turns)), lambda w: w[1][0].section
            )
            groups = ((target, list(windows)) for target, windows in by_section)
            for (target, windows), next_group in pairwise(chain(groups, [None])):
                context = ((turn, True) for turn in windows[0][0])
                new = ((turn, False) for _, new_turns in windows for turn in new_turns)
                runs = groupby(
                    chain(context, new),
                    lambda t: (t[0].section, t[1], t[0] is first_turn),
                )
                for (section, *flags), run in runs:
                    positions = [turn.place for turn, _ in run]
                    is_whole = target == 0 and next_group is None
                    yield conv_id, section, positions[0], positions[
                        -1
                    ], target, is_whole, *flags

        sections = (row for batch in batches for row in batch.to_struct_array())
        conversations = groupby(
            (row.as_py() for row in sections), itemgetter("conv_id")
        )
        routes = (
            row
            for key, group in conversations
            for row in plan_routes(key, iter_metadata(group))
        )
        for chunk in batched(routes, 4096):
            yield pa.record_batch(list(zip(*chunk)), schema=_ROUTE_SCHEMA)

    def _spans[T: (_Turn, _TurnMetadata)](
        self, section: Iterator[T]
    ) -> Iterator[tuple[list[T], list[T]]]:
        """Yield each window's repeated and new turns, buffering about one window at a time."""
        first = next(section)
        system = [first] if first.is_system else []
        system_is_new = bool(system) and not first.is_context
        capacity = self.budget - sum(turn.n_tokens for turn in system)
        turns, prefix_sums, first_new = [], [0], 0
        for turn in chain([] if system else [first], section, [None]):
            if turn:
                turns.append(turn)
                prefix_sums.append(prefix_sums[-1] + turn.n_tokens)
                first_new += turn.is_context
            while first_new < len(turns) or system_is_new:
                if turn and prefix_sums[-1] - prefix_sums[first_new] <= capacity:
                    break
                start, stop = self._span(prefix_sums, first_new, capacity)
                if system_is_new:
                    yield [], system + turns[:stop]
                else:
                    yield system + turns[start:first_new], turns[first_new:stop]
                n_evicted = max(stop - self.history_turns, 0)
                del turns[:n_evicted], prefix_sums[:n_evicted]
                first_new, system_is_new = stop - n_evicted, False

    def _span(
        self, prefix_sums: list[int], first_new: int, capacity: int
    ) -> tuple[int, int]:
        """Return a window's start and stop indices, given the prefix sums of turn token counts."""
        min_stop = min(first_new + 1, len(prefix_sums) - 1)
        min_offset = max(
            prefix_sums[first_new] - self.history_tokens,
            prefix_sums[min_stop] - capacity,
        )
        start = max(
            bisect_left(prefix_sums, min_offset), first_new - self.history_turns
        )
        start = min(start, first_new)
        return start, max(
            bisect_right(prefix_sums, prefix_sums[start] + capacity) - 1, min_stop
        )


def _sort_and_escape_turns(turns_df: DataFrame) -> DataFrame:
    """Partition turns by conversation and section, sort them, and escape their control strings."""
    return (
        turns_df.repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", F.asc_nulls_last("turn"), "role", "text"
        )
        .select(
            "conv_id", "section", *(escape(F.col(c)).alias(c) for c in ("role", "text"))
        )
    )


def _count_tokens(turns: pa.RecordBatch, encoder: Encoder) -> np.ndarray:
    if "n_tokens" in turns.schema.names:
        return turns["n_tokens"].to_numpy()
    counts = (np.diff(encoder.encode(turns[name])[1]) for name in ("role", "text"))
    return sum(counts) + _MARKER_TOKENS


def _iter_turns_with_counts(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[_Turn]:
    """Yield turns with their token counts.

    A section's first turn is the system turn if it has that role and ``may_be_system`` is set.
    """
    for chunk in iter_text_chunks(batches):
        keys = zip(
            *(chunk[name].to_pylist() for name in ("conv_id", "section", "is_whole"))
        )
        fields = (chunk[name].to_pylist() for name in ("is_context", "role", "text"))
        is_system = pc.and_(
            chunk["may_be_system"], pc.equal(chunk["role"], "system")
        ).to_pylist()
        yield from map(
            _Turn, keys, *fields, _count_tokens(chunk, encoder).tolist(), is_system
        )


def _render_window(
    key: tuple, window_index: int, repeated: list[_Turn], new: list[_Turn]
) -> dict:
    parts, spans, length = [], [], 0
    for position, turn in enumerate(repeated + new):
        header = f"{TURN}{turn.role}{TEXT}"
        start = length + len(header)
        if turn.role == "assistant" and position >= len(repeated):
            spans.append({"start": start, "end": start + len(turn.text)})
        parts += [header, turn.text, END]
        length = start + len(turn.text) + len(END)
    n_tokens = sum(turn.n_tokens for turn in repeated + new)
    return dict(
        zip(
            _WINDOW_SCHEMA.names,
            (*key, window_index, "".join(parts), spans, len(repeated), n_tokens),
        )
    )
