"""Logistic context mixing (Mahoney, 2005), vectorized over arrays of byte windows.

A window is an int64 that packs, from low to high, the target byte, the preceding bytes, and the id
of the current word prefix. Each bit of the target byte is predicted from counts under several
hashed contexts. Mixers, whose weight sets are selected by gates, combine those predictions as
logits, and an adaptive probability map (APM) refines the result.

Only frequent word prefixes have an id. Any other window is *rare* and has a key instead: the hash
of its word prefix followed by its target byte. Its word context is counted exactly, by that key.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa

from candleworks.llm.shares import TextShard, join_words
from candleworks.llm.tallies import count_by_key
from candleworks.llm.text import chunk_slices, lengths_to_offsets, concat_ranges, mix64

# Row b holds the bits of byte b, most significant first, and each bit's binary tree node: a
# leading 1 followed by the preceding bits.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
_BYTE_NODES = np.arange(256, 512)[:, None] >> np.arange(8, 0, -1)

# The tree nodes within each nibble.
_NIBBLE_NODES = np.hstack(
    [_BYTE_NODES[:, :4], _BYTE_NODES[np.arange(256) << 4 & 255, :4]]
)

# Indexed by the high nibble, and added to a context's hash to locate the low nibble's slots.
_NIBBLE_HASHES = mix64(np.arange(1, 17, dtype=np.uint64) << np.uint64(48))

# Bit layout: a window fits MAX_ORDER context bytes below the word id, and a key fits a 55-bit hash.
MAX_ORDER = 4
_WORD_SHIFT = 8 * MAX_ORDER + 8
_WORD_HASH_RANGE = 1 << 55

# A word's hash is the sum of these values, indexed by position in the word (modulo 256) and byte.
_CHAR_HASHES = mix64(np.arange(1, 256 * 256 + 1, dtype=np.uint64)).view(np.int64)

# Additive smoothing for both counts of a context, so that an unseen context has a logit of zero.
_PSEUDO_COUNT = np.float32(0.1)

# Number of confidence levels the second gate distinguishes, for the highest order and for the word.
_LEVEL_BITS = 3
_NUM_LEVELS = 1 << _LEVEL_BITS

_LOG_ODDS_SCALE = np.float32(1 / 128)

# The APM has a knot at every integer logit from -_NUM_KNOTS / 2 to _NUM_KNOTS / 2.
_NUM_KNOTS = 24

_STEP_WINDOWS, _STEP_RATE = 512, 0.04

# Chunk sizes chosen so that a chunk's windows, or its mixer inputs, fit in the CPU cache.
_PIECE_BYTES = 1 << 16
_PIECE_WORDS = 4096
LOOKUP_WINDOWS = 2048

# This byte never occurs in UTF-8, so it can mark the end of a text while newlines become spaces.
_END_OF_TEXT = b"\xff"
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.whitespace).encode() + _END_OF_TEXT,
    (string.ascii_lowercase + " " * len(string.whitespace) + "\n").encode(),
)


def byte_windows(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each byte with its ``order`` preceding bytes, and the bytes per text.

    Texts are normalized first: A-Z is lowercased, words are separated by single spaces, and a
    newline marks the end. The context before the start of a text is padded with newlines.
    """
    trimmed = map(
        bytes.strip, texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    stream = np.frombuffer(
        _END_OF_TEXT.join([_END_OF_TEXT * 7, *trimmed, b""]).translate(
            _NORMALIZATION_TABLE
        ),
        np.uint8,
    )
    is_space = stream == ord(" ")
    stream = stream[1:][~(is_space[1:] & is_space[:-1])]
    lengths = np.diff(np.flatnonzero(stream[6:] == ord("\n")))
    return _build_raw_windows(stream[7:], lengths, order), lengths


def _build_raw_windows(
    stream: np.ndarray, lengths: np.ndarray, order: int
) -> np.ndarray:
    padded = np.append(np.zeros(7, np.uint8), stream)
    windows = np.ndarray(len(stream), ">i8", padded, strides=1).astype(np.int64)
    n_leading = lengths.clip(max=order)
    leading = concat_ranges(lengths_to_offsets(lengths)[:-1], n_leading)
    mask = (256 << 8 * concat_ranges(0, n_leading)) - 1
    windows[leading] = windows[leading] & mask | int.from_bytes(b"\n" * 8) & ~mask
    windows &= (1 << 8 * order + 8) - 1
    return windows


def windows_from_bytes(tagged_bytes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build windows from bytes tagged with word ids, for texts of the given ``lengths``."""
    return tagged_bytes & -1 << _WORD_SHIFT | _build_raw_windows(
        tagged_bytes.astype(np.uint8), lengths, MAX_ORDER
    )


def word_prefix_hashes(stream: np.ndarray) -> np.ndarray:
    """Hash each byte's word prefix: the bytes between the previous space or newline and it."""
    ends = np.flatnonzero((stream == ord(" ")) | (stream == ord("\n")))
    starts = np.append(0, ends + 1)
    lengths = np.diff(starts, append=len(stream))
    positions = np.resize(np.arange(256, dtype=np.uint8), len(stream))
    positions -= np.repeat(starts.astype(np.uint8), lengths)
    sums = np.zeros(len(stream) + 1, np.int64)
    np.cumsum(
        _CHAR_HASHES.take(positions.astype(np.uint16) << 8 | stream), out=sums[1:]
    )
    # The empty prefix hashes to 1, which reserves 0 for empty hash table buckets.
    return (sums[:-1] - np.repeat(sums[starts] - 1, lengths)) & (_WORD_HASH_RANGE - 1)


def crosses_word_boundary(stream: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes whose window extends back past the start of their word."""
    is_boundary = np.append(
        [True] * MAX_ORDER, (stream == ord(" ")) | (stream == ord("\n"))
    )
    return np.any(
        [is_boundary[shift : shift + len(stream)] for shift in range(MAX_ORDER)], axis=0
    )


def count_boundary_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct raw windows matching :func:`crosses_word_boundary`, and their counts."""
    chunks = (
        byte_windows(texts[rows], MAX_ORDER)[0]
        for rows in chunk_slices(texts, _PIECE_BYTES)
    )
    boundary_windows = [
        chunk.take(np.flatnonzero(crosses_word_boundary(chunk.astype(np.uint8))))
        for chunk in chunks
    ]
    return np.unique(np.concatenate(boundary_windows), return_counts=True)


def boundary_prefix_hashes(windows: np.ndarray) -> np.ndarray:
    """Return the :func:`word_prefix_hashes` of boundary windows, which hold their whole prefix."""
    window_bytes = (
        windows.astype(">i8").view(np.uint8).reshape(-1, 8)[:, -MAX_ORDER - 1 :]
    )
    chunks = np.array_split(window_bytes, len(windows) // _PIECE_WORDS + 1)
    hashes = (
        word_prefix_hashes(chunk.ravel())[MAX_ORDER :: MAX_ORDER + 1].copy()
        for chunk in chunks
    )
    return np.concatenate([*hashes])


def build_prefix_table(words: pa.Array) -> np.ndarray:
    """Build a table of the words' prefix hashes, indexed by the low bits of each hash.

    On a collision, the earlier word's prefix gets the bucket and the other is treated as rare.
    """
    stream = "".join(f"{word} " for word in ["", *words.to_pylist()]).encode()
    hashes = pd.unique(word_prefix_hashes(np.frombuffer(stream, np.uint8)))
    table = np.zeros(
        1 << min((2 * len(hashes)).bit_length(), 62 - _WORD_SHIFT), np.int64
    )
    buckets, first_indices = np.unique(hashes & len(table) - 1, return_index=True)
    table[buckets] = hashes[first_indices]
    return table


def strip_word_ids(windows: np.ndarray) -> np.ndarray:
    """Return the raw windows without word ids, which is all that the order-n contexts use."""
    return windows & (1 << _WORD_SHIFT) - 1


def is_rare(windows: np.ndarray) -> np.ndarray:
    """Return a mask of the windows that have a key instead of a word id."""
    return windows < 1 << _WORD_SHIFT


def exact_counts(
    observed_keys: np.ndarray, frequencies: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return the counts of 0 and 1 by key and bit, given the frequencies of ``observed_keys``."""
    order = np.argsort(observed_keys)
    observed_keys = observed_keys[order]
    prefix_sums = lengths_to_offsets(frequencies[order])
    low = prefix_sums[observed_keys.searchsorted(keys & ~255)]
    high = prefix_sums[observed_keys.searchsorted(keys | 255, "right")]
    counts = np.empty((2, len(keys), 8), np.float32)
    for bit in range(8):
        mask = 128 >> bit
        middle = prefix_sums[observed_keys.searchsorted(keys & -mask | mask)]
        counts[:, :, bit] = middle - low, high - middle
        low = np.where(keys & mask, middle, low)
        high = np.where(keys & mask, high, middle)
    return counts


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + np.tanh(log_odds / 2) / 2


def opinions_of(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Convert counts to 16-bit predictions: a quantized logit for a 1 above a confidence level."""
    log_odds = np.log((ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT)).clip(-31, 31)
    levels = np.ceil(np.log(1 + zeros + ones)).clip(max=_NUM_LEVELS - 1)
    return (np.rint(log_odds / _LOG_ODDS_SCALE) * _NUM_LEVELS + levels).astype(np.int16)


def flip_logits_by_bit(predictions: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Convert logits for a 1 to logits for each key's actual bits (which compress well) or back."""
    signs = 2 * _BYTE_BITS.astype(np.int16) - 1
    return (predictions & -_NUM_LEVELS) * signs.take(
        keys & 255, axis=0
    ) | predictions & _NUM_LEVELS - 1


def opinions_without_own(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return each slot's leave-one-out predictions for training: without a 0, and without a 1."""
    without_zero = opinions_of((zeros - 1).clip(0), ones)
    return np.column_stack([without_zero, opinions_of(zeros, (ones - 1).clip(0))])


class WindowBatch(NamedTuple):
    """The ``windows`` of a batch of texts, with word ids, and the number of windows per text.

    ``keys`` belong to the windows at the indices ``rare``. ``stream`` holds the target bytes.
    """

    windows: np.ndarray
    sizes: np.ndarray
    rare: np.ndarray
    keys: np.ndarray
    stream: np.ndarray


class TokenizedTexts(NamedTuple):
    """Texts as ``tokens`` (words with their trailing space or newline), with ``counts`` per text.

    The bytes of token ``t`` start at ``offsets[t]`` in ``letters``, whose entries are windows
    without their context bytes. ``keys`` belong to the entries at the indices ``rare``.
    """

    tokens: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray
    letters: np.ndarray
    rare: np.ndarray
    keys: np.ndarray


class MixerInputs(NamedTuple):
    """One column per bit: each context's logit for a 1, the weight set indices and the true bit."""

    inputs: np.ndarray
    gates: np.ndarray
    bits: np.ndarray


@dataclass(frozen=True, eq=False)
class ContextLayout:
    """The count table layout for the order-n contexts (ascending ``orders``) and the word context.

    Each context has up to ``2 ** table_bits`` slots, or twice that for the word context, and a slot
    holds the counts of 0 and 1. The word slots cover the frequent prefixes in ``beginnings``. For
    rare windows, the caller supplies the word predictions, computed from :func:`exact_counts`.
    """

    orders: tuple[int, ...]
    table_bits: int
    beginnings: np.ndarray

    @property
    def n_inputs(self) -> int:
        """The number of predictions to mix."""
        return len(self.orders) + 1

    @property
    def n_slots(self) -> int:
        """The total number of slots across all contexts."""
        return sum(2**bits + 16 for bits in self._bits())

    def _bits(self) -> list[int]:
        by_order = (min(self.table_bits, 16 + 2 * order) for order in self.orders)
        return [*by_order, self.table_bits + 1]

    def pieces(self, texts: pa.Array) -> Iterator[WindowBatch]:
        """Yield the windows of ``texts`` in small batches."""
        for rows in chunk_slices(texts, _PIECE_BYTES):
            windows, lengths = byte_windows(texts[rows], MAX_ORDER)
            stream = windows.astype(np.uint8)
            yield WindowBatch(
                windows,
                lengths,
                *self.number(windows, word_prefix_hashes(stream)),
                stream,
            )

    def spell(self, shard: TextShard) -> TokenizedTexts:
        """Tokenize a shard, with a token per distinct word plus one for each text's last word."""
        vocabulary, codes, counts = shard
        ends = np.cumsum(counts) - 1
        has_words = counts > 1
        last_words = vocabulary.take(codes[ends - has_words])
        tokens = codes.copy()
        tokens[ends - has_words] = len(vocabulary) + np.arange(len(counts))
        tokens = np.delete(tokens, ends[has_words])
        stream = np.frombuffer(
            join_words(vocabulary, " ") + join_words(last_words, "\n"), np.uint8
        )
        offsets = np.append(
            0, np.flatnonzero((stream == ord(" ")) | (stream == ord("\n"))) + 1
        )
        tagged_bytes = stream.astype(np.int64)
        rare_chunks = []
        for start, stop in pairwise([*offsets[:-1:_PIECE_WORDS], len(stream)]):
            indices, keys = self.number(
                tagged_bytes[start:stop], word_prefix_hashes(stream[start:stop])
            )
            rare_chunks.append((start + indices, keys))
        rare, keys = map(np.concatenate, zip(*rare_chunks))
        return TokenizedTexts(
            tokens, counts - has_words, offsets, tagged_bytes, rare, keys
        )

    def number(
        self, windows: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add word ids to raw windows in place, and return the rare windows' indices and keys."""
        word_ids = hashes & len(self.beginnings) - 1
        rare = np.flatnonzero(self.beginnings.take(word_ids) != hashes)
        word_ids += 1
        word_ids[rare] = 0
        word_ids <<= _WORD_SHIFT
        windows |= word_ids
        return rare, hashes[rare] << 8 | windows[rare] & 255

    def rare_keys(self, shard: TextShard) -> np.ndarray:
        """Return the distinct keys of a shard's rare windows, in ascending order."""
        keys = np.sort(self.spell(shard).keys)
        return keys[np.diff(keys, prepend=-1) != 0]

    def slots(self, windows: np.ndarray, selected: slice = slice(None)) -> np.ndarray:
        """Return the slot index for each ``selected`` context and bit.

        The four slots of a nibble are close together, for cache locality.
        """
        byte = windows & 255
        bits = np.array(self._bits())[:, None]
        histories = [windows >> 8 & (1 << 8 * order) - 1 for order in self.orders]
        hashes = mix64(
            np.stack([*histories, windows >> _WORD_SHIFT][selected]).view(np.uint64)
        )
        nibble_hashes = np.stack(
            [hashes, hashes + _NIBBLE_HASHES.take(byte >> 4)], axis=2
        )
        starts = nibble_hashes.reshape(len(hashes), -1) >> (64 - bits[selected]).astype(
            np.uint64
        )
        starts = (
            starts.view(np.int64)
            + lengths_to_offsets(2**bits + 16)[:-1][selected, None]
        )
        slots = np.repeat(starts, 4, axis=1)
        slots += _NIBBLE_NODES.take(byte, axis=0).ravel()
        return slots

    def count(
        self, windows: np.ndarray, frequencies: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per context, the cells (``2 * slot + bit``) that windows hit and their counts."""
        masks = [
            *((256 << 8 * order) - 1 for order in self.orders),
            -1 << _WORD_SHIFT | 255,
        ]
        for index, mask in enumerate(masks):
            distinct, weights = count_by_key(windows & mask, weights=frequencies)
            (slots,) = self.slots(distinct, slice(index, index + 1))
            cells = 2 * slots + _BYTE_BITS[distinct & 255].ravel()
            cells, counts = count_by_key(cells, weights=np.repeat(weights, 8))
            yield cells.astype(np.int32), counts

    def opinions_of_others(
        self, leave_one_out: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        """Look up :func:`opinions_without_own` for counted windows, by context, window and bit."""
        predictions = np.empty((self.n_inputs, len(windows), 8), np.int16)
        for start in range(0, len(windows), LOOKUP_WINDOWS):
            chunk = slice(start, start + LOOKUP_WINDOWS)
            cells = self.slots(windows[chunk])
            cells += cells
            cells += (
                _BYTE_BITS.take(windows[chunk] & 255, axis=0).astype(np.int64).ravel()
            )
            predictions[:, chunk] = leave_one_out.take(cells).reshape(
                self.n_inputs, -1, 8
            )
        return predictions


def build_mixer_inputs(predictions: np.ndarray, windows: np.ndarray) -> MixerInputs:
    """Build the mixer inputs for windows, given their ``predictions`` by context and bit."""
    bits, nodes = (
        table.take(windows & 255, axis=0).ravel() for table in (_BYTE_BITS, _BYTE_NODES)
    )
    order_level, word_level = predictions[-2:] & (_NUM_LEVELS - 1)
    gates = np.stack([nodes, 256 + order_level * _NUM_LEVELS + word_level])
    return MixerInputs((predictions >> _LEVEL_BITS) * _LOG_ODDS_SCALE, gates, bits)


class Mixer(NamedTuple):
    """The weight sets of both gates, and the APM's corrections per node and knot."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls, n_inputs: int) -> Self:
        """Create a mixer that averages its inputs."""
        weights = np.full((256 + _NUM_LEVELS**2, n_inputs), 1 / n_inputs, np.float32)
        return cls(weights, np.zeros(256 * (_NUM_KNOTS + 1), np.float32))

    def predict(self, batch: MixerInputs) -> np.ndarray:
        """Return the refined logit that each bit is 1."""
        by_node, by_level = (self.weights / 2).take(batch.gates, axis=0)
        return self._refine(
            np.einsum("bi,ib->b", by_node + by_level, batch.inputs), batch
        )[0]

    def learn(
        self,
        layout: ContextLayout,
        leave_one_out: np.ndarray,
        windows: np.ndarray,
        keys: np.ndarray,
        frequencies: np.ndarray,
    ) -> None:
        """Train in place for one epoch of mini-batch AdaGrad.

        A frequent window is repeated with its weight split across the copies, to mimic real text.
        ``windows`` must include all windows of each rare prefix, since those are counted here.
        """
        rare = is_rare(windows)
        predictions = layout.opinions_of_others(leave_one_out, windows)
        zeros, ones = exact_counts(keys[rare], frequencies[rare], keys[rare])
        target_bits = _BYTE_BITS[keys[rare] & 255]
        predictions[-1, rare] = opinions_of(
            zeros - (1 - target_bits), ones - target_bits
        )
        n_repeats = np.ceil(frequencies / frequencies.mean()).astype(np.int64)
        samples = np.repeat(np.arange(len(frequencies)), n_repeats)
        np.random.default_rng(0).shuffle(samples)
        sample_weights = (frequencies / n_repeats / frequencies.mean()).astype(
            np.float32
        )
        accumulators = Mixer(np.ones_like(self.weights), np.ones_like(self.corrections))
        for start in range(0, len(samples), _STEP_WINDOWS):
            indices = samples[start : start + _STEP_WINDOWS]
            batch_predictions = predictions.take(indices, axis=1).reshape(
                layout.n_inputs, -1
            )
            grads = self._slopes(
                build_mixer_inputs(batch_predictions, windows[indices]),
                np.repeat(sample_weights[indices], 8),
            )
            for params, accumulator, grad in zip(
                self, accumulators, map(np.float32, grads)
            ):
                accumulator += grad**2
                params += _STEP_RATE * grad / np.sqrt(accumulator)

    def _mix(self, batch: MixerInputs) -> np.ndarray:
        return np.einsum(
            "gbi,ib->gb", self.weights.take(batch.gates, axis=0), batch.inputs
        )

    def _refine(
        self, logits: np.ndarray, batch: MixerInputs
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply the APM, returning corrected logits, lower knots and interpolation fractions."""
        position = (logits + _NUM_KNOTS / 2).clip(0, _NUM_KNOTS - 0.001)
        lower = np.floor(position)
        knot = batch.gates[0] * (_NUM_KNOTS + 1) + lower.astype(np.int32)
        fraction = position - lower
        low = self.corrections.take(knot)
        high = self.corrections.take(knot + 1)
        return logits + low + fraction * (high - low), knot, fraction

    def _slopes(
        self, batch: MixerInputs, sample_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients. Each gate's mixer trains on its own prediction."""
        gate_logits = self._mix(batch)
        refined, knot, fraction = self._refine(gate_logits.mean(axis=0), batch)
        errors = (batch.bits - _sigmoid(gate_logits)) * sample_weights
        gates = batch.gates.ravel()
        weight_grads = [
            np.bincount(gates, (errors * row).ravel(), len(self.weights))
            for row in batch.inputs
        ]
        error = (batch.bits - _sigmoid(refined)) * sample_weights
        size = len(self.corrections)
        lower_grad = error * (1 - fraction)
        upper_grad = error * fraction
        apm_grads = np.bincount(knot, lower_grad, size) + np.bincount(
            knot + 1, upper_grad, size
        )
        return np.column_stack(weight_grads), apm_grads
