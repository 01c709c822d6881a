"""Lossless byte-level tokenizers, and a cached encoder for running several of them efficiently.

Each text is prefixed with a space before encoding. Most tokenizers never merge a space into the
preceding word, so a text can be split before spaces into *segments*, and each distinct segment
only needs to be encoded once.
"""

import json
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from candleworks.llm.text import lengths_to_offsets

# Size limit of a worker's segment cache. Once it is exceeded, the newer half is evicted.
_MAX_CACHE_BYTES = 64 << 20

# Uncached segments are batched into lines of this many to amortize the tokenizer's call overhead.
_SEGMENTS_PER_LINE = 128

# Bytes that a byte-level vocabulary maps to themselves. The rest map to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# SentencePiece's placeholder for a space.
_SPACE_MARKER = "▁"

_TOKEN_IDS_TYPE = pa.large_list(pa.int32())


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of whether UTF-8 text may end in whitespace, by its last two bytes."""
    table = np.zeros((256, 256), bool)
    for character in filter(str.isspace, map(chr, range(0x3001))):
        *leading, last = character.encode()
        table[leading[-1] if leading else slice(None), last] = True
    return table


_WHITESPACE_SUFFIX_TABLE = _build_whitespace_suffix_table()


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The bytes of each token id, and a function that encodes space-prefixed lines to token ids."""

    spellings: pa.LargeBinaryArray
    encode: Callable[[list[str]], list[list[int]]]
    cuts_before_spaces: bool

    @cached_property
    def sizes(self) -> np.ndarray:
        """The byte length of each token, indexed by id."""
        return pc.binary_length(self.spellings).to_numpy()

    def faithful_ids(self, lines: pa.LargeStringArray) -> pa.LargeListArray:
        """Return each line's token ids, or null if they don't decode back to the same bytes."""
        ids = pa.array(self.encode(lines.to_pylist()), _TOKEN_IDS_TYPE)
        decoded = concat_by_offsets(
            self.spellings.take(ids.values), ids.offsets.to_numpy()
        )
        return pc.if_else(pc.equal(decoded, lines.cast(decoded.type)), ids, None)


def _load_byte_level(definition: bytes) -> Vocabulary:
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if "ByteLevel" not in json.dumps(pre_tokenizer) or config["model"].get(
        "end_of_word_suffix"
    ):
        raise ValueError("The tokens of this vocabulary don't spell out bytes.")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    byte_decoder = dict(
        enumerate(sorted({*range(256)} - {*_VISIBLE_BYTES}), start=0x100)
    )
    vocab = tokenizer.get_vocab(with_added_tokens=False).items()
    token_bytes = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in vocab
    }
    token_bytes |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }

    def encode(lines: list[str]) -> list[list[int]]:
        return [
            line.ids
            for line in tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ]

    return Vocabulary(
        pa.array(
            [token_bytes.get(i, b"") for i in range(max(token_bytes) + 1)],
            pa.large_binary(),
        ),
        encode,
        cuts_before_spaces=pre_tokenizer["type"] == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"]),
    )


def _load_sentencepiece(definition: bytes) -> Vocabulary:
    model = SentencePieceProcessor(model_proto=definition)

    def decode_token(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace(_SPACE_MARKER, " ").encode()

    token_bytes = [decode_token(token_id) for token_id in range(len(model))]
    adds_prefix_space = token_bytes[model.encode("a")[0]].startswith(b" ")
    return Vocabulary(
        pa.array(token_bytes, pa.large_binary()),
        lambda lines: model.encode(
            [line[adds_prefix_space:] for line in lines], num_threads=1
        ),
        cuts_before_spaces=not any(b" " in piece.lstrip(b" ") for piece in token_bytes),
    )


def load_vocabulary(definition: bytes) -> Vocabulary:
    """Load the contents of a byte-level ``tokenizers`` JSON file or of a SentencePiece model."""
    return (_load_byte_level if definition.startswith(b"{") else _load_sentencepiece)(
        definition
    )


def _get_data_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and byte offsets of a large string array, including the end offset."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def _split_at_offsets(strings: pa.Array, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), strings.buffers()[2]]
    return pa.Array.from_buffers(strings.type, len(offsets) - 1, buffers)


def concat_by_offsets(strings: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the large strings between consecutive ``offsets``, without copying the data."""
    return _split_at_offsets(strings, _get_data_and_offsets(strings)[1][offsets])


def _follows_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return _WHITESPACE_SUFFIX_TABLE[data[positions - 2], data[positions - 1]]


class SegmentEncoder:
    """Encodes texts by segment with each of ``vocabularies``. Ids match whole-text encoding."""

    def __init__(self, vocabularies: Sequence[Vocabulary]):
        self.vocabularies = vocabularies
        self._may_cut = all(
            vocabulary.cuts_before_spaces for vocabulary in vocabularies
        )
        self._segments = pa.array([], pa.large_string())
        self._ids = [pa.array([], _TOKEN_IDS_TYPE) for _ in vocabularies]

    def encode(self, texts: pa.Array) -> list[pa.LargeListArray]:
        """Return each text's token ids, per vocabulary.

        A text gets no ids if it is empty or fails to round-trip in any of the vocabularies.
        """
        segments, offsets = self._segments_of(texts)
        distinct = segments.dictionary_encode()
        cache_indices, codes = (
            self._entries(distinct.dictionary),
            distinct.indices.to_numpy(),
        )
        distinct_ids = [ids.take(cache_indices) for ids in self._ids]
        if any(ids.null_count for ids in distinct_ids):
            is_lossy = np.any([ids.is_null() for ids in distinct_ids], axis=0)
            is_valid_text = np.diff(lengths_to_offsets(is_lossy[codes])[offsets]) == 0
            codes = codes[np.repeat(is_valid_text, np.diff(offsets))]
            offsets = lengths_to_offsets(np.diff(offsets) * is_valid_text)
        segment_ids = (ids.take(codes) for ids in distinct_ids)
        return [
            pa.LargeListArray.from_arrays(s.offsets.take(offsets), s.values)
            for s in segment_ids
        ]

    def _segments_of(self, texts: pa.Array) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Split texts into a flat array of segments, and return it with the per-text offsets."""
        texts = texts.cast(pa.large_string())
        empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
        prefixes = pc.if_else(pc.equal(texts, empty), empty, space)
        prefixed = pc.binary_join_element_wise(prefixes, texts, empty)
        data, text_offsets = _get_data_and_offsets(prefixed)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[text_offsets] = True
        if self._may_cut:
            spaces = np.flatnonzero(data == ord(" "))
            # Keep a trailing space with its word: alone, it would look like a prefixed empty text.
            is_split[
                spaces[~_follows_whitespace(data, spaces) & ~is_split[spaces + 1]]
            ] = True
        split_offsets = np.flatnonzero(is_split)
        return _split_at_offsets(prefixed, split_offsets), split_offsets.searchsorted(
            text_offsets
        )

    def _entries(self, distinct: pa.LargeStringArray) -> np.ndarray:
        """Return the cache index of each distinct segment, encoding and caching any misses."""
        if (
            self._segments.nbytes + sum(ids.nbytes for ids in self._ids)
            > _MAX_CACHE_BYTES
        ):
            # Keep the older half, since frequent segments tend to be cached first.
            n_kept = len(self._segments) // 2
            self._segments, self._ids = self._segments[:n_kept], [
                ids[:n_kept] for ids in self._ids
            ]
        matches = pc.index_in(self._segments, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = distinct.filter(cache_indices < 0)
        if len(misses):
            cache_indices[cache_indices < 0] = len(self._segments) + np.arange(
                len(misses)
            )
            self._ids = [
                pa.concat_arrays([ids, self._encode_new(vocabulary, misses)])
                for vocabulary, ids in zip(self.vocabularies, self._ids)
            ]
            self._segments = pa.concat_arrays([self._segments, misses])
        return cache_indices

    def _encode_new(
        self, vocabulary: Vocabulary, segments: pa.Array
    ) -> pa.LargeListArray:
        """Encode segments, batching them into lines where the ids can be split back per segment."""
        if self._may_cut:
            data, offsets = _get_data_and_offsets(segments)
            is_line_break = _follows_whitespace(data, offsets)
            is_line_break[::_SEGMENTS_PER_LINE] = is_line_break[-1] = True
            line_ids = vocabulary.faithful_ids(
                _split_at_offsets(segments, offsets[is_line_break])
            )
            if not line_ids.null_count:
                ids = line_ids.flatten()
                token_offsets = lengths_to_offsets(vocabulary.sizes[ids.to_numpy()])
                return pa.LargeListArray.from_arrays(
                    token_offsets.searchsorted(offsets), ids
                )
        return vocabulary.faithful_ids(segments)
