"""Compute text code lengths under a context-mixing model that adapts online within each text.

Up to the adaptive map, a prediction depends only on its window, so it is computed once and cached.
A final mixer then learns online how to weight four inputs: that prediction; the two lowest-order
contexts, which are the most robust on out-of-distribution text; and a *match model*, which predicts
the word that followed the previous occurrence of the same word n-gram in the text.

All four are stored as *support*: the logit of the true bit, quantized to int8 and packed eight to
an int64.
"""

from collections.abc import Callable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from candleworks.llm.context_mixing import (
    LOOKUP_WINDOWS,
    ContextLayout,
    Mixer,
    build_mixer_inputs,
    flip_logits_by_bit,
    is_rare,
    windows_from_bytes,
    strip_word_ids,
)
from candleworks.llm.shares import TextShard
from candleworks.llm.tallies import sort_rows
from candleworks.llm.text import lengths_to_offsets, concat_ranges, mix64

_SUPPORT_UNIT = 1 / 8
_FIRST_WEIGHTS = 1, 0, 0, 0.5

# The final mixer's update interval in bytes, learning rate and maximum step size.
_BLOCK_BYTES = 128
_TEXT_RATE = 5e-4
_TEXT_STEP = 0.05

# Number of texts coded in lockstep, and the byte budget above which fewer are used.
_LANES, _LANE_BYTES = 24, 1 << 19

# Short texts are batched for lookup until the batch reaches roughly this many bytes.
_GROUP_BYTES = 1 << 16

# The match model's context length in words, and its logit for each bit until the first mismatch.
_MATCH_WORDS, _MATCH_ODDS = 3, 4

# Cache capacities for predictions (32 bytes each) and for the logits of windows without word ids
# (88 bytes each).
_REMEMBERED, _REMEMBERED_BARE = 1 << 20, 1 << 17

# One context's logits for the eight bits of a byte, viewed as a single array element.
_EIGHT_OPINIONS = np.dtype("V16")

# An odd 64-bit multiplier: 2**64 divided by the golden ratio.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _quantize_log_odds(log_odds: np.ndarray) -> np.ndarray:
    return (
        np.rint(log_odds / _SUPPORT_UNIT)
        .clip(-127, 127)
        .astype(np.int8)
        .ravel()
        .view(np.int64)
    )


# The match model's support, indexed by the number of leading bits it predicts correctly in a byte.
_MATCH_SUPPORT = _quantize_log_odds(
    _MATCH_ODDS * np.array([([1] * n + [-1] + [0] * 8)[:8] for n in range(9)])
)
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)], np.int8)


def _matched_bits(
    stream: np.ndarray, tokens: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte positions where a match is still active, and the correct leading bit counts."""
    starts = lengths_to_offsets(lengths)
    text_idx = lengths_to_offsets(stream.take(starts[1:] - 1) == ord("\n"))
    word_idx = (
        np.flatnonzero(text_idx[_MATCH_WORDS:-1] == text_idx[: -_MATCH_WORDS - 1])
        + _MATCH_WORDS
    )
    hashes = np.zeros(len(word_idx), np.uint64)
    for lag in range(1, _MATCH_WORDS + 1):
        hashes = hashes * _GOLDEN + tokens.take(word_idx - lag).astype(np.uint64)
    hashes = (mix64(hashes) >> np.uint64(32)).view(np.int64)
    text_idx, hashes, word_idx = sort_rows(text_idx.take(word_idx), hashes, word_idx)
    repeats = np.flatnonzero(
        (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    )
    prev_idx = word_idx[repeats]
    curr_idx = word_idx[repeats + 1]

    lengths = lengths[curr_idx]
    positions = concat_ranges(starts[curr_idx], lengths)
    diff_bits = stream[positions] ^ stream[concat_ranges(starts[prev_idx], lengths)]
    n_mismatches = lengths_to_offsets(diff_bits > 0)
    is_active = n_mismatches[:-1] == np.repeat(
        n_mismatches[lengths_to_offsets(lengths)[:-1]], lengths
    )
    return positions[is_active], _LEADING_ZEROS[diff_bits[is_active]]


class _WindowCache:
    """Direct-mapped cache of int64 rows, keyed by window. Each row's last column holds its key."""

    def __init__(self, n_rows: int, width: int):
        self._rows = np.full((n_rows, width + 1), -1)
        self._unused_bits = np.uint64(65 - n_rows.bit_length())

    def recall(self, windows: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
        """Return the row in each window's slot. On a miss, it may belong to another window."""
        return self._rows.take(self._places(windows), axis=0, out=rows, mode="wrap")

    def learn(
        self, windows: np.ndarray, compute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Compute and cache one row per distinct window, and return the row for every window."""
        unique_windows, inverse = np.unique(windows, return_inverse=True)
        rows = np.column_stack([compute(unique_windows), unique_windows])
        _put_rows(self._rows, self._places(unique_windows), rows)
        return rows.take(inverse, axis=0)

    def _places(self, windows: np.ndarray) -> np.ndarray:
        return (windows.view(np.uint64) * _GOLDEN >> self._unused_bits).view(np.int64)


def _put_rows(table: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Set ``table[indices] = rows``, viewing each row as one element for a severalfold speedup."""
    row_dtype = f"V{table.strides[0]}"
    table.view(row_dtype).put(indices, rows.view(row_dtype))


class TextCoder:
    """Computes code lengths from a model's ``contexts``, per-slot ``logits`` and ``mixer``."""

    def __init__(self, contexts: ContextLayout, logits: np.ndarray, mixer: Mixer):
        self._contexts = contexts
        self._opinions = logits
        self._mixer = mixer
        self._supports = _WindowCache(_REMEMBERED, 3)
        self._of_orders = _WindowCache(_REMEMBERED_BARE, 2 * len(contexts.orders))

    def text_bits(
        self, share: TextShard, key_logits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits and its size in bytes.

        ``key_logits`` holds the logits for the shard's :meth:`ContextLayout.rare_keys`, oriented
        as by :func:`flip_logits_by_bit`.
        """
        tokens, counts, offsets, symbols, rare, keys = self._contexts.spell(share)
        # Store each rare symbol's key rank in the bits that will later hold its preceding bytes.
        symbols[rare] |= np.unique(keys, return_inverse=True)[1] << 8
        lengths = np.diff(offsets).astype(np.int32)[tokens]
        starts = lengths_to_offsets(counts)[:-1]
        sizes = np.add.reduceat(lengths, starts, dtype=np.int32).astype(np.int64)

        def compute_batch_bits(text_idx: np.ndarray) -> np.ndarray:
            token_idx = concat_ranges(starts[text_idx], counts[text_idx])
            batch_tokens = tokens.take(token_idx)
            batch_lengths = lengths.take(token_idx)
            stream = symbols.take(
                concat_ranges(offsets.take(batch_tokens), batch_lengths)
            )
            positions, n_matched = _matched_bits(
                stream.astype(np.uint8), batch_tokens, batch_lengths
            )
            support = self._support(stream, sizes[text_idx], key_logits)
            support[positions, -1] = _MATCH_SUPPORT.take(n_matched)
            return _code_online(support, sizes[text_idx])

        bits = np.empty(len(counts))
        for text_idx in _batch_by_length(sizes):
            bits[text_idx] = compute_batch_bits(text_idx)
        return bits, sizes

    def _support(
        self, stream: np.ndarray, sizes: np.ndarray, key_logits: np.ndarray
    ) -> np.ndarray:
        """Return one support row per byte, with the match column zeroed, plus a block of padding.

        Newly computed rows are cached, except those of rare windows.
        """
        windows = windows_from_bytes(stream, sizes)
        support = np.empty((len(windows) + _BLOCK_BYTES, 4), np.int64)
        rows = self._supports.recall(windows, support[: len(windows)])
        misses = np.flatnonzero(rows[:, -1] != windows)
        has_rare_key = is_rare(windows[misses])
        rare_idx = misses[has_rare_key]
        frequent_idx = misses[~has_rare_key]
        word_logits = flip_logits_by_bit(
            key_logits.take(stream[rare_idx] >> 8, axis=0), windows[rare_idx]
        )
        rare_support = self._predict(windows[rare_idx], word_logits)
        _put_rows(rows, rare_idx, np.column_stack([rare_support, windows[rare_idx]]))
        if len(frequent_idx):
            _put_rows(
                rows,
                frequent_idx,
                self._supports.learn(windows[frequent_idx], self._predict_frequent),
            )
        rows[:, -1] = 0
        return support

    def _predict_frequent(self, windows: np.ndarray) -> np.ndarray:
        word_logits = self._opinions.take(
            self._contexts.slots(windows, slice(-1, None))
        )
        return self._predict(windows, word_logits.reshape(-1, 8))

    def _predict(self, windows: np.ndarray, word_logits: np.ndarray) -> np.ndarray:
        """Return three packed support values per window, given its eight ``word_logits``."""
        order_logits = self._of_orders.recall(byte_windows := strip_word_ids(windows))
        if len(misses := np.flatnonzero(order_logits[:, -1] != byte_windows)):
            _put_rows(
                order_logits,
                misses,
                self._of_orders.learn(byte_windows[misses], self._look_up_orders),
            )
        rows = np.empty((len(windows), 3), np.int64)
        for start in range(0, len(windows), LOOKUP_WINDOWS):
            batch = slice(start, start + LOOKUP_WINDOWS)
            by_order = (
                order_logits[batch, :-1].view(_EIGHT_OPINIONS).T.copy().view(np.int16)
            )
            features = build_mixer_inputs(
                np.vstack([by_order, word_logits[batch].ravel()]), windows[batch]
            )
            signs = 2 * features.bits.astype(np.float32) - 1
            for column, logits in enumerate(
                [self._mixer.predict(features), *features.inputs[:2]]
            ):
                rows[batch, column] = _quantize_log_odds(logits * signs)
        return rows

    def _look_up_orders(self, byte_windows: np.ndarray) -> np.ndarray:
        by_order = [
            self._opinions.take(
                self._contexts.slots(byte_windows[i : i + LOOKUP_WINDOWS], slice(-1))
            )
            for i in range(0, len(byte_windows), LOOKUP_WINDOWS)
        ]
        return np.hstack(by_order).view(_EIGHT_OPINIONS).T.copy().view(np.int64)


def _batch_by_length(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of indices of similarly sized texts, each sorted longest first."""
    text_idx = np.argsort(-sizes)
    while len(text_idx):
        max_size = sizes[text_idx[0]]
        n_texts = max(
            min(_LANES, _LANE_BYTES // max_size + 1), _GROUP_BYTES // max_size
        )
        yield text_idx[:n_texts]
        text_idx = text_idx[n_texts:]


def _code_online(support: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return each text's code length, coding each block with weights learned from earlier blocks.

    Texts must be sorted longest first.
    """
    # Subtract the padding up front: each padded byte costs exactly eight bits and has no gradient.
    bits = -8.0 * (-sizes % _BLOCK_BYTES)
    starts = lengths_to_offsets(sizes)[:-1]
    blocks = sliding_window_view(support, _BLOCK_BYTES, axis=0)
    positions = np.arange(_BLOCK_BYTES)
    for i in range(0, len(sizes), _LANES):
        lengths, lane_starts, lane_bits = (
            arr[i : i + _LANES] for arr in (sizes, starts, bits)
        )
        weights = np.tile(np.float32(_FIRST_WEIGHTS), (len(lengths), 1, 1))
        n_active = len(lengths)
        for offset in range(0, lengths[0], _BLOCK_BYTES):
            rows = blocks[lane_starts[:n_active] + offset].copy()
            if has_final_block := lengths[n_active - 1] <= offset + _BLOCK_BYTES:
                rows *= positions < lengths[:n_active, None, None] - offset
            inputs = rows.view(np.int8).astype(np.float32)
            errors = (weights * -_SUPPORT_UNIT) @ inputs
            np.exp(np.minimum(errors, 80, out=errors), out=errors)
            inv_probs = 1 + errors
            errors /= inv_probs
            # A product of eight of these always fits in a float64, which saves seven logarithms.
            lane_bits[:n_active] += np.log2(
                inv_probs.reshape(n_active, 8, -1).prod(axis=1, dtype=float)
            ).sum(axis=1)
            step = _TEXT_RATE * _SUPPORT_UNIT * (errors @ inputs.transpose(0, 2, 1))
            weights += np.minimum(np.maximum(step, -_TEXT_STEP), _TEXT_STEP)
            if has_final_block:
                n_active = np.count_nonzero(lengths > offset + _BLOCK_BYTES)
                weights = weights[:n_active]
    return bits
