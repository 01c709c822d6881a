"""Tests for byte-level language model training and scoring, and for the unigram baseline."""

import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candleworks.llm import language_model, shares, text_coding, unigrams
from candleworks.llm.context_mixing import (
    Mixer,
    byte_windows,
    build_mixer_inputs,
    exact_counts,
    flip_logits_by_bit,
    opinions_of,
    windows_from_bytes,
    word_prefix_hashes,
)
from candleworks.llm.language_model import fit_byte_model, unpack_shard_ngrams
from candleworks.llm.shares import TextShard, build_text_shards
from candleworks.llm.text_coding import TextCoder
from candleworks.llm.unigrams import UnigramModel, unigram_scores, word_counts
from tests.comparison import collect_sorted_rows
from tests.llm.made_up_corpus import (
    COLLIDING_COLUMN_NAMES,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    split_words,
)

TRAINING_ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, *(generate_text(n, 300) for n in range(200))]),
    (None, "one"),
]


@pytest.fixture(scope="module")
def model(frame):
    return fit_byte_model(frame(DOCS_SCHEMA, TRAINING_ROWS))


def rare_context_predictions(model, keys):
    _, train_keys, counts = unpack_shard_ngrams(model.shards.toArrow()).T
    return opinions_of(
        *exact_counts(train_keys[train_keys > 0], counts[train_keys > 0], keys)
    )


def bits_per_byte(model, *texts, mixer=None):
    coder = TextCoder(model.contexts, model.opinions, mixer or model.mixer)
    keys = model.contexts.rare_keys(shard := TextShard.of(pa.array(texts)))
    bits, sizes = coder.text_bits(
        shard, flip_logits_by_bit(rare_context_predictions(model, keys), keys)
    )
    return (bits / sizes).tolist()


def predict_match_bytes(words):
    """Yield the match model's prediction for each byte, or None if there is no match.

    The prediction comes from the word that last followed the same three words, as long as its
    prefix matches the current word.
    """
    next_word_by_context = {}
    for word_index, word in enumerate(words):
        context = (
            tuple(words[word_index - 3 : word_index]) if word_index >= 3 else word_index
        )
        candidate, next_word_by_context[context] = (
            next_word_by_context.get(context),
            word,
        )
        for pos in range(len(word)):
            yield (
                candidate[pos] if candidate and candidate[:pos] == word[:pos] else None
            )


def reference_code_length(model, text):
    """Compute a text's code length bit by bit without caching, adapting only the final mixer's weights."""
    stream = " ".join(split_words(text)).encode() + b"\n"
    (chunk,) = model.contexts.pieces(pa.array([text or ""]))
    rare_predictions = dict(
        zip(chunk.rare, rare_context_predictions(model, chunk.keys))
    )
    weights = np.array([1, 0, 0, 0.5])
    gradient = np.zeros(4)
    total_bits = 0
    for pos, match_byte in enumerate(
        predict_match_bytes(re.findall(rb"[^ \n]*[ \n]", stream))
    ):
        predictions = model.opinions[model.contexts.slots(chunk.windows[pos : pos + 1])]
        predictions[-1] = rare_predictions.get(pos, predictions[-1])
        for bit_index, bit_predictions in enumerate(predictions.T):
            node = (256 + stream[pos]) >> 8 - bit_index
            sign = 2 * (stream[pos] >> 7 - bit_index & 1) - 1
            inputs = (bit_predictions >> 3) / 128
            levels = bit_predictions & 7
            gated_weights = model.mixer.weights[
                [node, 256 + 8 * levels[-2] + levels[-1]]
            ]
            mixed_logit = (gated_weights @ inputs).mean()
            correction_curve = model.mixer.corrections.reshape(256, -1)[node]
            refined_logit = mixed_logit + np.interp(
                mixed_logit, range(-12, 13), correction_curve
            )
            is_matching = (
                match_byte is not None and (256 + match_byte) >> 8 - bit_index == node
            )
            match_logit = (
                8 * (match_byte >> 7 - bit_index & 1) - 4 if is_matching else 0
            )
            quantized_logits = np.rint(
                8 * np.array([refined_logit, *inputs[:2], match_logit])
            )
            signed_logits = sign * quantized_logits.clip(-127, 127) / 8
            probability = 1 / (1 + math.exp(-weights @ signed_logits))
            total_bits = total_bits - math.log2(probability)
            gradient = gradient + (1 - probability) * signed_logits
        if pos % 128 == 127:
            weights = weights + (5e-4 * gradient).clip(-0.05, 0.05)
            gradient = np.zeros(4)
    return total_bits


def test_scores_match_bitwise_reference(model, frame):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 300),
        generate_text(999, 60) * 3,
        generate_text(998, 99)[::-1],
        "a b c a b c d",
    ]
    actual = collect_sorted_rows(
        model.score(frame(DOCS_SCHEMA, list(enumerate(texts))), "doc_id")
    )
    expected = [-math.log10(2) * reference_code_length(model, text) for text in texts]
    assert [score for _, score, _ in actual] == pytest.approx(expected, rel=1e-4)


def test_score_preserves_passthrough_columns_and_handles_any_text_length(model, frame):
    names = [
        *COLLIDING_COLUMN_NAMES,
        "share",
        "carried0",
        "bits_per_byte",
        "bits_per_byte_",
    ]
    docs = frame(DOCS_SCHEMA, [(1, generate_text(999, 400_000)), (2, None)])
    scored_df = model.score(
        docs.withColumns({name: F.lit(name) for name in names}), "*"
    )
    assert scored_df.columns == [
        *docs.columns,
        *names,
        "log10_probability",
        "bits_per_byte__",
    ]
    long_row, null_row = collect_sorted_rows(scored_df)
    assert [*long_row[2:-2]] == names and 2 < long_row[-1] < 2.3 and null_row[1] is None
    assert model.score(frame(DOCS_SCHEMA, [])).collect() == []


def test_repeated_passage_has_lower_bits_per_byte(model):
    passage = f"{generate_text(999, 100)} "
    single_bpb, repeated_bpb = bits_per_byte(model, passage, passage * 50)
    assert repeated_bpb < single_bpb / 10


def test_prediction_cache_eviction_does_not_change_scores(model, monkeypatch):
    texts = [generate_text(n, 3000) for n in range(990, 999)]
    expected = bits_per_byte(model, *texts)
    monkeypatch.setattr(text_coding, "_REMEMBERED", 7)
    assert bits_per_byte(model, *texts) == expected


def test_byte_windows_pack_each_byte_with_its_preceding_context():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    streams = [b"\n\n" + " ".join(split_words(text)).encode() + b"\n" for text in texts]
    windows, sizes = byte_windows(pa.array(texts), order=2)
    expected = [
        int.from_bytes(s[pos : pos + 3]) for s in streams for pos in range(len(s) - 2)
    ]
    assert windows.tolist() == expected and sizes.tolist() == [
        len(s) - 2 for s in streams
    ]


def test_windows_from_distinct_words_match_full_text_windows(model):
    texts = pa.array(
        [
            *(text or "" for text in EDGE_CASE_TEXTS),
            generate_text(998, 99)[::-1],
            "",
            "last",
        ]
    )
    tokens, counts, offsets, word_bytes, rare_positions, keys = model.contexts.spell(
        TextShard.of(texts)
    )
    positions = [
        pos for token in tokens for pos in range(offsets[token], offsets[token + 1])
    ]
    windows, sizes, _, expected_keys, _ = map(
        np.concatenate, zip(*model.contexts.pieces(texts))
    )
    assert windows_from_bytes(word_bytes[positions], sizes).tolist() == windows.tolist()
    key_by_position = dict(zip(rare_positions, keys))
    assert [
        key_by_position[pos] for pos in positions if pos in key_by_position
    ] == expected_keys.tolist()
    assert counts.tolist() == [
        len(split_words(text)) or 1 for text in texts.to_pylist()
    ]


@pytest.mark.parametrize("orders", [(0,), (0, 1), (1, 3), (2, 4)])
def test_scores_match_bitwise_reference_across_orders_and_block_boundaries(
    model, orders
):
    contexts = replace(model.contexts, orders=orders)
    mixer = model.mixer._replace(weights=model.mixer.weights[:, -contexts.n_inputs :])
    variant_model = replace(model, contexts=contexts, mixer=mixer)
    normalized_text = " ".join(split_words(generate_text(997, 99)))
    texts = [f"{normalized_text[: size - 2]}x" for size in (2, 127, 128, 129, 256, 257)]
    expected = [
        reference_code_length(variant_model, text) / (len(text) + 1) for text in texts
    ]
    assert bits_per_byte(variant_model, *texts * 9) == pytest.approx(
        expected * 9, rel=1e-4
    )


def test_word_prefix_hashes_are_equal_only_for_equal_prefixes():
    stream = b"ab abc ba\nabd " + b"x" * 600 + b" abc\n\nb"
    prefixes = [
        stream[:pos].replace(b"\n", b" ").rpartition(b" ")[2]
        for pos in range(len(stream))
    ]
    hashes = word_prefix_hashes(np.frombuffer(stream, np.uint8)).tolist()
    assert len({*zip(prefixes, hashes)}) == len({*prefixes}) == len({*hashes})


def test_frequent_word_prefix_predicts_distant_suffix(frame):
    words = [f"{letter}ommunicat{letter}" for letter in "bdfghjklpqrsvwxz"]
    *train_texts, held_out_text = (
        " ".join(random.Random(n).choices(words, k=200)) for n in range(31)
    )
    docs = frame(DOCS_SCHEMA, list(enumerate(train_texts)))
    broadcast_model, joined_model = (
        fit_byte_model(docs, broadcast_words=n) for n in (100, 0)
    )
    (broadcast_bpb,), (joined_bpb,), (no_word_context_bpb,) = (
        bits_per_byte(model, held_out_text)
        for model in (
            broadcast_model,
            joined_model,
            replace(joined_model, shards=joined_model.shards.limit(0)),
        )
    )
    # Each 12-byte word has 4 bits of entropy; short contexts have to encode its varying letter twice.
    assert 12 * broadcast_bpb < 5 and 12 * no_word_context_bpb > 8
    assert 12 * joined_bpb < 5


def test_distinguishes_words_too_long_to_broadcast(frame):
    words = [f"{'z' * 70}{letter}ommunicat{letter}" for letter in "bdfghjkl"]
    model = fit_byte_model(frame(DOCS_SCHEMA, list(enumerate(words * 50))))
    for word in words:
        candidates = [word[:-1] + other[-1] for other in words]
        assert candidates[np.argmin(bits_per_byte(model, *candidates))] == word


def test_exact_counts_match_brute_force():
    rng = np.random.default_rng(0)
    train_keys = rng.integers(256, 999, 300)
    counts = rng.integers(1, 9, 300)
    keys = np.arange(0, 1300, 7)
    expected = [
        [
            [
                counts[train_keys >> n == (key >> n & ~1 | bit)].sum()
                for n in range(8)[::-1]
            ]
            for key in keys
        ]
        for bit in (0, 1)
    ]
    assert exact_counts(train_keys, counts, keys).tolist() == expected


def test_sharded_join_matches_single_table_lookup(frame, monkeypatch):
    monkeypatch.setattr(language_model, "_GRAMS_PER_SHARD", 20_000)
    monkeypatch.setattr(shares, "_SHARE_BYTES", 100_000)
    model = fit_byte_model(frame(DOCS_SCHEMA, TRAINING_ROWS), broadcast_words=20)
    rows = [*TRAINING_ROWS, TRAINING_ROWS[20], (900, generate_text(999, 300)[::-1])]
    actual = (
        model.score(frame(DOCS_SCHEMA, rows), "doc_id", "text").toArrow().to_pydict()
    )
    assert Counter(actual["doc_id"]) == Counter(doc_id for doc_id, _ in rows)
    assert actual["bits_per_byte"] == bits_per_byte(
        model, *(text or "" for text in actual["text"])
    )


def test_ngram_counts_aggregated_by_word_match_per_window_counts(model):
    expected = Counter()
    for chunk in model.contexts.pieces(
        pa.array([text or "" for _, text in TRAINING_ROWS])
    ):
        key_by_position = dict(zip(chunk.rare.tolist(), chunk.keys.tolist()))
        expected.update(
            (window, key_by_position.get(pos, 0))
            for pos, window in enumerate(chunk.windows.tolist())
        )
    ngrams = unpack_shard_ngrams(model.shards.toArrow()).tolist()
    assert sorted(ngrams) == sorted(
        [*ngram, count] for ngram, count in expected.items()
    )


def test_every_training_bit_is_counted_under_every_context(model):
    n_bytes = sum(
        len(" ".join(split_words(text)).encode()) + 1 for _, text in TRAINING_ROWS
    )
    assert model.counts.sum(dtype=float) == 8 * n_bytes * model.contexts.n_inputs


@pytest.mark.parametrize("context", [b"\n\n\n\n", b"bake", b"\xff?#@"])
def test_next_byte_probabilities_sum_to_one(model, context):
    windows = (int.from_bytes(context) << 8) + np.arange(256)
    mixer_inputs = build_mixer_inputs(
        model.opinions.take(model.contexts.slots(windows)), windows
    )
    true_bit_logits = model.mixer.predict(mixer_inputs) * (2.0 * mixer_inputs.bits - 1)
    probabilities = (1 / (1 + np.exp(-true_bit_logits))).reshape(256, 8).prod(axis=1)
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)


def test_held_out_text_compresses_better_than_shuffled_text(model):
    text = generate_text(999, 2000)
    original_bpb, shuffled_bpb = bits_per_byte(
        model, text, "".join(random.Random(0).sample(text, len(text)))
    )
    char_frequencies = np.array(list(Counter(text.lower()).values())) / len(text)
    assert (
        original_bpb < 2.3
        and shuffled_bpb > -char_frequencies @ np.log2(char_frequencies) > 3.8
    )


def test_trained_mixer_outperforms_context_averaging(model, monkeypatch):
    monkeypatch.setattr(text_coding, "_TEXT_RATE", 0)
    (averaged_bpb,) = bits_per_byte(
        model, generate_text(999, 2000), mixer=Mixer.untrained(6)
    )
    (trained_bpb,) = bits_per_byte(model, generate_text(999, 2000))
    # The generated text has an entropy of 2 bits per byte, which is a lower bound for any model.
    assert 0 < trained_bpb - 2 < 2 / 3 * (averaged_bpb - 2)


def test_model_adapts_within_a_text_but_not_across_texts(model, monkeypatch):
    reversed_text = generate_text(999, 2000)[::-1]
    (standalone_bpb,) = bits_per_byte(model, reversed_text)
    assert bits_per_byte(
        model, generate_text(1, 9000), "", reversed_text, reversed_text
    )[2:] == [standalone_bpb, standalone_bpb]
    monkeypatch.setattr(text_coding, "_TEXT_RATE", 0)
    assert standalone_bpb < 0.8 * bits_per_byte(model, reversed_text)[0]


def test_scores_do_not_depend_on_partitioning(frame, monkeypatch):
    monkeypatch.setattr(language_model, "_GRAMS_PER_SHARD", 5000)
    docs = frame(DOCS_SCHEMA, TRAINING_ROWS)
    coalesced_scores, repartitioned_scores = (
        collect_sorted_rows(
            fit_byte_model(df).score(df, "doc_id").select("doc_id", "log10_probability")
        )
        for df in (docs.coalesce(1), docs.repartition(5))
    )
    assert coalesced_scores == repartitioned_scores and all(
        -math.inf < score < 0 for _, score in coalesced_scores
    )


def test_untrained_model_scores_eight_bits_per_byte(frame):
    scores = fit_byte_model(frame(DOCS_SCHEMA, [])).score(
        frame(DOCS_SCHEMA, [(1, None), (2, generate_text(1, 99))])
    )
    assert collect_sorted_rows(scores.select("bits_per_byte")) == [(8,), (8,)]


@pytest.mark.parametrize("broadcast_bytes", [0, 3000, 10**8])
def test_unigram_scores_match_brute_force(frame, broadcast_bytes):
    rows = [
        *TRAINING_ROWS,
        TRAINING_ROWS[20],
        TRAINING_ROWS[21],
        (400, generate_text(0, 100_000)),
    ]
    counts = Counter(
        token
        for doc_id, text in rows
        if doc_id and doc_id % 2
        for token in [*split_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    docs = (
        frame(DOCS_SCHEMA, rows)
        .withColumns({name: F.lit(0) for name in COLLIDING_COLUMN_NAMES})
        .repartition(3)
    )
    is_training = F.expr("doc_id % 2 = 1")
    actual = unigram_scores(
        docs, is_training, "text", broadcast_bytes=broadcast_bytes
    ).collect()
    assert len(actual) == len(rows)
    for text, *metrics in actual:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        expected = [
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
            score,
        ]
        assert metrics == pytest.approx(expected, rel=1e-10)


@pytest.mark.parametrize("max_parts", [1, 3, 64])
def test_word_counts_match_brute_force_for_any_partition_limit(
    frame, monkeypatch, max_parts
):
    monkeypatch.setattr(shares, "_SHARE_BYTES", 20_000)
    monkeypatch.setattr(unigrams, "_TASK_BYTES", 80_000)
    monkeypatch.setattr(unigrams, "_MAX_PARTS", max_parts)
    corpus_counts = Counter(
        word for _, text in TRAINING_ROWS for word in [*split_words(text), ""]
    )
    train_counts = Counter(
        word
        for doc_id, text in TRAINING_ROWS
        if doc_id and doc_id % 2
        for word in [*split_words(text), ""]
    )
    counts_df = word_counts(
        build_text_shards(
            frame(DOCS_SCHEMA, TRAINING_ROWS), is_training=F.expr("doc_id % 2 = 1")
        )
    )
    expected = [
        (word, train_counts[word], count.bit_length() - 1)
        for word, count in corpus_counts.items()
    ]
    assert sorted(map(tuple, counts_df.collect())) == sorted(expected)


def test_unigram_scores_computed_with_byte_model_match_standalone_scores(model, frame):
    shards = build_text_shards(docs := frame(DOCS_SCHEMA, TRAINING_ROWS[:20]), "doc_id")
    baseline = UnigramModel(word_counts(shards), broadcast_bytes=3000)
    combined_df = baseline.scores(
        model.score_shares(shards, baseline), F.col("of_words"), "doc_id"
    )
    standalone_df = unigram_scores(docs, F.lit(True), "doc_id", broadcast_bytes=3000)
    assert collect_sorted_rows(combined_df) == collect_sorted_rows(standalone_df)


def test_unigram_scores_are_empty_for_empty_input(frame):
    assert unigram_scores(frame(DOCS_SCHEMA, []), F.lit(True), "doc_id").collect() == []
