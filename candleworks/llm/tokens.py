"""Encode texts as token ids using a pretrained ``tokenizers`` vocabulary file."""

import os
import string
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from candleworks.llm.text import Words, lengths_to_offsets, concat_ranges

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# A worker clears its cache of encoded words once it exceeds this many entries (about 40 MB).
_REMEMBERED_WORDS = 1_000_000

# Distinct words are encoded in batches of this size to amortize the tokenizer's per-call overhead.
_WORDS_PER_LINE = 256

_PUNCTUATION = '.,:;!?)"#$%&*'

# Letters that stay letters when normalized. Some others, like İ, end in a combining mark.
_PLAIN_LETTERS = "^[A-Za-zÀ-ÖØ-öø-įı-ſΑ-ΡΣ-Ωα-ωА-я]+$"


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a vocabulary file to the executors, by default the one in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    definition = file.read_text(encoding="utf-8")
    return spark.sparkContext.broadcast({"definition": definition})


def get_worker_encoder(broadcast: Broadcast) -> "Encoder":
    """Return this Python worker's encoder, cached on the broadcast value across tasks."""
    if "encoder" not in broadcast.value:
        broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
    return broadcast.value["encoder"]


def _is_word_separable(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer marks word ends, lowercases, and splits off punctuation."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return bool(
        getattr(tokenizer.model, "end_of_word_suffix", None)
        and normalizer is not None
        and pre_tokenizer is not None
        and normalizer.normalize_str(string.ascii_uppercase) == string.ascii_lowercase
        and all(
            len(pre_tokenizer.pre_tokenize_str(f"a{mark}")) == 2
            for mark in _PUNCTUATION
        )
        and all(token.startswith(("<", "[")) for token in added_tokens)
    )


def _split_trailing_punctuation(words: pa.LargeStringArray) -> pa.Array:
    """Split each word into two parts, e.g. "Word?!" into "word" and "?!".

    A word whose stem does not match ``_PLAIN_LETTERS`` is left unchanged, with an empty second part.
    """
    stems = pc.ascii_rtrim(words, _PUNCTUATION)
    is_plain = pc.match_substring_regex(stems, _PLAIN_LETTERS)
    sizes = pc.binary_length(words).to_numpy()
    stem_sizes = np.where(is_plain, pc.binary_length(stems), sizes)
    offsets = lengths_to_offsets(
        np.column_stack([stem_sizes, sizes - stem_sizes]).ravel()
    )
    data = pc.if_else(is_plain, pc.ascii_lower(words), words).buffers()[2]
    return pa.Array.from_buffers(
        words.type, 2 * len(words), [None, pa.py_buffer(offsets), data]
    )


def _gather_runs(
    ids: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs of ``ids`` at ``indices`` and return them with their new offsets."""
    starts = offsets[indices]
    lengths = offsets[indices + 1] - starts
    return ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)


class Encoder:
    """Encodes texts without adding special tokens.

    If the tokenizer encodes words independently, a text's ids are the concatenation of its words'
    ids. Each distinct word is then encoded once and cached, which is several times faster and
    produces identical ids.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ends_word = None
        if _is_word_separable(self._tokenizer):
            suffix = self._tokenizer.model.end_of_word_suffix
            vocab = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
            self._ends_word[
                [vocab[token] for token in vocab if token.endswith(suffix)]
            ] = True
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._ends_word is None:
            encodings = self._tokenizer.encode_batch(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(enc.ids for enc in encodings), np.uint32
            )
            return ids, lengths_to_offsets(np.fromiter(map(len, encodings), np.int64))
        words = Words(texts)
        parts = _split_trailing_punctuation(
            words.vocabulary.cast(pa.large_string())
        ).dictionary_encode()
        cache_idx = self._entries(parts.dictionary)[parts.indices.to_numpy()]
        ids, offsets = _gather_runs(self._ids, self._offsets, cache_idx)
        ids, offsets = _gather_runs(ids, offsets[::2], words.codes)
        return ids, offsets[words.offsets]

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _entries(self, unique_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses."""
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget()
        # It is cheaper to hash the chunk's few words and probe with the much larger cache.
        chunk_idx = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(unique_words), -1)
        cache_idx[chunk_idx[chunk_idx >= 0]] = np.flatnonzero(chunk_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        misses = misses[pc.sort_indices(pc.utf8_is_alpha(unique_words.take(misses)))]
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        self._remember(unique_words.take(misses))
        return cache_idx

    def _remember(self, new_words: pa.Array) -> None:
        ids, offsets = [self._ids], [self._offsets]
        for batch in batched(new_words.to_numpy(zero_copy_only=False), _WORDS_PER_LINE):
            batch_ids, ends = self._encode_line(batch)
            ids.append(batch_ids)
            offsets.append(offsets[-1][-1] + ends)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids, self._offsets = np.concatenate(ids), np.concatenate(offsets)

    def _encode_line(self, words: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' token ids and each word's end offset.

        If all words are alphabetic, a fast path infers the offsets from the end-of-word tokens.
        """
        if all(map(str.isalpha, words)):
            (fast_encoding,) = self._tokenizer.encode_batch_fast(
                [" ".join(words)], add_special_tokens=False
            )
            ids = np.array(fast_encoding.ids, np.uint32)
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(ends) == len(words):
                return ids, ends
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return np.array(encoding.ids, np.uint32), np.cumsum(lengths)
