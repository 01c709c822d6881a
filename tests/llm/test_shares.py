"""Tests that text shards round-trip each text's words and passthrough columns."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candleworks.llm import shares
from candleworks.llm.shares import (
    END,
    TextShard,
    unpack_shard,
    pack_words,
    build_text_shards,
    unpack_words,
)
from tests.llm.made_up_corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    split_words,
)


def split_share_tokens(shard):
    tokens = iter(shard.vocabulary.take(shard.codes).to_pylist())
    return [[next(tokens) for _ in range(count)] for count in shard.counts]


@given(st.lists(st.text("aAbÉ𝄞\x00\x85 \t\n\x0b"), min_size=1))
def test_shard_stores_words_followed_by_end_token(texts):
    shard = TextShard.of(pa.array(texts))
    assert split_share_tokens(shard) == [[*split_words(text), END] for text in texts]
    for words in (shard.vocabulary, shard.vocabulary[1:], shard.vocabulary[::-1]):
        assert unpack_words(pack_words(words)).to_pylist() == words.to_pylist()


def test_each_row_is_in_exactly_one_shard_with_its_passthrough_columns(
    frame, monkeypatch
):
    monkeypatch.setattr(shares, "_SHARE_BYTES", 5000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 50_000)]),
        *[(None, generate_text(1, 300))] * 9,
    ]
    colliding_columns = F.array("doc_id").alias("counts"), F.col("text").alias("trains")
    shards = build_text_shards(
        frame(DOCS_SCHEMA, rows).repartition(3), *colliding_columns
    )
    table, actual = shards.table.toArrow(), []
    for row_index in range(len(table)):
        shard, passthrough = unpack_shard(table.slice(row_index, 1))
        actual += zip(*passthrough.to_pydict().values(), split_share_tokens(shard))
    expected = [([doc_id], text, [*split_words(text), END]) for doc_id, text in rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert shards.carried.names == ["counts", "trains"]
    assert shards.n_shares == len(set(table["share"].to_pylist())) > 3
