"""Check token IDs against the reference tokenizer and best-fit packing against a linear search."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candleworks.llm import tokens
from candleworks.llm.packing import OpenBins, SequencePacker, assemble_sequences
from candleworks.llm.queries import with_checksums
from candleworks.llm.tokens import (
    DEFAULT_VOCABULARY,
    broadcast_tokenizer,
    get_worker_encoder,
)
from tests.comparison import collect_sorted_rows
from tests.llm.made_up_corpus import (
    COLLIDING_COLUMN_NAMES,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
)

EDGE_CASE_STRATEGY = st.sampled_from(
    [*" \n\x0b\x1c\x85 ́Σİ1", "'s", "<|endoftext|>", "it", "It", ".", "?!"]
)
TEXTS_STRATEGY = st.lists(
    st.lists(EDGE_CASE_STRATEGY | st.text(max_size=3)).map("".join),
    min_size=1,
    max_size=5,
)


def vocabulary(name=DEFAULT_VOCABULARY):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def test_token_ids_match_full_text_tokenization(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    encoder = get_worker_encoder(broadcast_tokenizer(spark, vocabulary(name)))
    tokenizer = Tokenizer.from_file(vocabulary(name))

    @given(TEXTS_STRATEGY)
    @example(["Kİ?! \u0958. Word, word"])
    @settings(deadline=None, max_examples=300)
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_ids_match()


@given(st.lists(st.integers(1, 20)), st.integers(1, 4))
def test_bitset_best_fit_matches_linear_search(lengths, max_open_bins):
    bins = OpenBins(20, max_open_bins)
    fill_levels = []
    for length in lengths:
        candidates = [fill for fill in fill_levels if fill + length <= 20]
        offset = max(candidates, default=0)
        if candidates:
            fill_levels.remove(offset)
        elif len(fill_levels) == max_open_bins and length < 20:
            fill_levels.remove(max(fill_levels))
        if offset + length < 20:
            fill_levels.append(offset + length)
        assert bins.place(length)[1] == offset
        assert bins.n_open == len(fill_levels) <= max_open_bins


def test_packing_is_lossless_dense_and_independent_of_partitioning(frame):
    tokenizer = Tokenizer.from_file(vocabulary())
    packer = SequencePacker(64, shard_bytes=100_000)
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_text(0, 20_000)]
    rows = [
        *enumerate(texts + [generate_text(n, n % 37 + 1) for n in range(900)]),
        (3, "one"),
        (None, "x"),
    ]
    docs = frame(DOCS_SCHEMA, rows).withColumns(
        {name: F.lit(0) for name in COLLIDING_COLUMN_NAMES}
    )
    chunks_df = packer.pack(docs)
    chunks = chunks_df.collect()

    expected = Counter(
        (
            doc_id,
            chunk_index,
            64 * chunk_index,
            len(ids),
            np.array(ids, "<u4").tobytes(),
        )
        for doc_id, text in rows
        for chunk_index, ids in enumerate(
            batched([*tokenizer.encode(text or "").ids, 0], 64)
        )
    )
    assert Counter(chunk[:5] for chunk in chunks) == expected
    checksums = (chunk[:5] for chunk in with_checksums(chunks_df).collect())
    assert Counter(checksums) == Counter(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected.elements()
    )
    chunks_by_sequence = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        chunks_by_sequence[chunk["sequence_id"]].append(chunk)
    for sequence_id, ids, _, offsets in assemble_sequences(chunks_df).collect():
        lengths = [chunk["length"] for chunk in chunks_by_sequence[sequence_id]]
        *starts, total = accumulate(lengths, initial=0)
        assert offsets == starts and total <= 64
        assert ids == b"".join(
            chunk["ids"] for chunk in chunks_by_sequence[sequence_id]
        )
    assert (
        len(chunks_by_sequence) < 1.02 * sum(chunk["length"] for chunk in chunks) / 64
    )
    assert collect_sorted_rows(packer.pack(docs.repartition(5))) == collect_sorted_rows(
        chunks_df
    )


def test_pack_returns_no_rows_for_empty_input(frame):
    assert SequencePacker().pack(frame(DOCS_SCHEMA, [])).collect() == []
