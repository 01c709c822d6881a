"""Tests for the toxicity and quality classifiers on unseen texts.

The toxic and low-quality texts are synthetic.
"""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candleworks.llm.quality import ABSTAIN, BAD, GOOD, fit_label_model, fit_quality
from candleworks.llm.toxicity import fit_toxicity
from candleworks.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    dense_features,
    normalize_words,
)
from tests.comparison import collect_sorted_rows
from tests.llm.made_up_corpus import (
    COLLIDING_COLUMN_NAMES,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed):
    """Generate text containing invented toxic words that are not in any seed list."""
    rng = random.Random(seed)
    words = generate_text(seed, 120).split()
    for i in rng.sample(range(len(words)), 4):
        words[i] = rng.choice(["grobnik", "Grobniks!", "flarp", "fl4rp", "zwonk"])
    return " ".join(words)


def junk(seed):
    words = generate_text(seed, 150).split()
    return [
        " ".join(f"{word}#$%" for word in words),
        " ".join(f"{word.upper()}!!!" for word in words),
        " | ".join(words),
        " ".join(word for word in words[:15] for _ in range(10)),
    ][seed % 4]


def test_normalize_words_removes_obfuscation():
    obfuscated = pa.array(["1d10t", "I.D.I.O.T!", '"id!ot",', "Idiot", "é$", "..."])
    assert normalize_words(obfuscated).to_pylist() == [*["idiot"] * 4, "é", ""]


def test_features_are_per_word_rates_and_respect_document_boundaries():
    texts = pa.array(["YOU 1diot! a b c d e moron", "you", ""])
    empty_lexicon = Lexicon(np.zeros(0), pa.array([], pa.string()), np.zeros((1, 0)))
    first, second, third = (
        dict(zip(FEATURES, row)) for row in dense_features(texts, empty_lexicon)
    )
    assert first["seed_rate"] == 2 / 8 and first["addressed_rate"] == 1 / 8
    assert (
        first["capitals_rate"]
        == first["punctuation_rate"]
        == first["disguised_rate"]
        == 1 / 8
    )
    assert second["second_person_rate"] == 1 and not any(third.values())


def test_learns_toxic_words_and_scores_edge_case_rows(frame):
    texts = [
        generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 120)
        for n in range(600)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(1, 100_000)]),
        (None, texts[500]),
        (1, texts[1]),
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(400)),
        (1, 0),
        (401, None),
        (None, 1),
        (-9, 1),
    ]
    docs_df = frame(DOCS_SCHEMA, rows).withColumns(
        {name: F.lit(0) for name in (*COLLIDING_COLUMN_NAMES, "label", "toxic")}
    )
    scores = (
        fit_toxicity(docs_df, frame(LABELS_SCHEMA, labels), max_examples=350)
        .score(docs_df)
        .collect()
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert {doc_id for doc_id, score in scores if score >= 0.7} == {
        *range(0, 600, 5),
        None,
    }


def test_scores_are_unchanged_when_lexicon_is_too_large_to_broadcast(
    frame, monkeypatch
):
    texts = [
        generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 120)
        for n in range(200)
    ]
    docs_df = frame(
        DOCS_SCHEMA,
        [*enumerate([*texts, *EDGE_CASE_TEXTS]), (None, texts[5]), (5, texts[5])],
    )
    model = fit_toxicity(
        docs_df,
        frame(LABELS_SCHEMA, [(n, int(n % 5 == 0)) for n in range(150)]),
        n_trees=3,
    )
    scores = collect_sorted_rows(model.score(docs_df))
    assert {("grobnik",), ("flarp",), ("zwonk",)} < {
        *collect_sorted_rows(model.lexicon.table, "term")
    }
    monkeypatch.setattr(model.lexicon, "is_small", False)
    assert collect_sorted_rows(model.score(docs_df)) == scores and scores[0][1] > 0.7


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(0, 0)], 0), ([(0, 1), (1, 1)], 1)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(frame, labels, score):
    docs_df = frame(DOCS_SCHEMA, list(enumerate(EDGE_CASE_TEXTS)))
    model = fit_toxicity(docs_df, frame(LABELS_SCHEMA, labels))
    assert collect_sorted_rows(model.score(docs_df), "score") == [(score,)] * len(
        EDGE_CASE_TEXTS
    )
    assert model.score(frame(DOCS_SCHEMA, [])).collect() == []


def test_fits_with_one_example_per_class(frame):
    docs_df = frame(DOCS_SCHEMA, [(1, "you idiot"), (2, None)])
    model = fit_toxicity(docs_df, frame(LABELS_SCHEMA, [(1, 1), (2, 0)]), n_trees=2)
    assert collect_sorted_rows(model.score(docs_df)) == [(1, 1), (2, 0)]


def test_em_recovers_accuracies_of_simulated_labelling_functions():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    is_good = rng.random((50_000, 1)) < 0.7
    votes = np.where(is_good == (rng.random((50_000, 5)) < accuracies), GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.right_on_bad == pytest.approx(accuracies, abs=0.03)


def test_quality_filter_generalises_beyond_training_sample(frame):
    good_texts = [generate_text(n, 3 + n % 200) for n in range(700)] + [
        generate_text(1, 100_000)
    ]
    bad_texts = [*map(junk, range(120)), None, "", " \n"]
    rows = [
        *enumerate(good_texts + bad_texts),
        (None, good_texts[9]),
        (9, good_texts[9]),
    ]
    docs_df = frame(DOCS_SCHEMA, rows).withColumns(
        {name: F.lit(name) for name in COLLIDING_COLUMN_NAMES}
    )
    filtered_df = fit_quality(docs_df, max_examples=300).keep(docs_df)
    assert collect_sorted_rows(filtered_df) == [
        row for row in collect_sorted_rows(docs_df) if row[1] in good_texts
    ]


@pytest.mark.parametrize("n_rows", [0, 1, 300])
def test_quality_filter_keeps_all_rows_of_clean_corpus(frame, n_rows):
    docs_df = frame(DOCS_SCHEMA, [(n, generate_text(n, 1 + n)) for n in range(n_rows)])
    assert fit_quality(docs_df).keep(docs_df).count() == n_rows
