"""A weakly supervised quality filter that needs no labelled data.

Overlapping labelling functions vote on each document or abstain. Expectation-maximisation estimates
their accuracies from their agreement (Dawid and Skene, 1979), which turns votes into probabilities.
These soft labels train a logistic regression on hashed word features (Ratner et al., 2016), which
also scores the texts on which the labelling functions abstain or disagree.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.llm.text import (
    Words,
    map_texts,
    matches,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    string_hashes,
    iter_text_chunks,
    sanitize_text,
)
from candleworks.scratch import materialize_as_parquet

ABSTAIN, GOOD, BAD = 0, 1, 2

MIN_QUALITY = 0.5


class LabellingFunction(NamedTuple):
    """Votes good if the fraction of flagged words is at most ``good``, and bad if at least ``bad``."""

    name: str
    good: float
    bad: float
    min_words: int = 1


LABELLING_FUNCTIONS = (
    LabellingFunction("not_plain_words", 0.15, 0.4),
    LabellingFunction("with_symbols", 0.05, 0.25),
    LabellingFunction("without_letters", 0.1, 0.35, min_words=8),
    LabellingFunction("in_capitals", 0.1, 0.5, min_words=3),
    LabellingFunction("with_punctuation_runs", 0.05, 0.3),
    LabellingFunction("not_lower_case_words", 0.5, 0.75, min_words=20),
    LabellingFunction("overlong", 0.02, 0.3, min_words=8),
    LabellingFunction("same_as_last", 0.1, 0.3, min_words=6),
    LabellingFunction("same_as_one_of_last_two", 0.15, 0.35, min_words=6),
    LabellingFunction("in_repeated_triples", 0.2, 0.5, min_words=12),
)

# Prior accuracy of each labelling function, and the prior's weight in pseudo-votes per class.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 5.0

_FEATURE_BITS = 16

# Target shard size. One scorer is trained per shard, and their weights are averaged.
_EXAMPLES_PER_SHARD = 2500
_STEPS, _STEP_EXAMPLES, _STEP_RATE = 3000, 32, 3.0


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + np.tanh(log_odds / 2) / 2


def _lag_word_codes(words: Words, lag: int) -> np.ndarray:
    codes = words.codes
    for _ in range(lag):
        codes = words.previous(codes, -1)
    return codes


def _is_repeated_trigram(words: Words) -> np.ndarray:
    """Return a mask of the words that end a trigram seen earlier in the same text."""
    key = words.text_index().astype(np.uint64)
    for lag in range(3):
        key = mix64(key) + _lag_word_codes(words, lag).astype(np.uint64)
    codes = pa.array(key).dictionary_encode().indices.to_numpy()
    return codes <= np.maximum.accumulate(np.concatenate([[-1], codes]))[:-1]


def _compute_word_flags(words: Words) -> dict[str, np.ndarray]:
    """Return a mask of flagged word occurrences for each labelling function, keyed by name."""

    def match_words(pattern: str) -> np.ndarray:
        return matches(words.vocabulary, pattern)[words.codes]

    repeats_previous = words.codes == _lag_word_codes(words, 1)
    return {
        "not_plain_words": ~match_words(r"^\pP?[\pL\pM]+(\pP[\pL\pM]+)*\pP?$"),
        "with_symbols": match_words(r"[\pS#%&*\\_]"),
        "without_letters": ~match_words(r"\pL"),
        "in_capitals": match_words(r"^\PL*\p{Lu}{2}\P{Ll}*$"),
        "with_punctuation_runs": match_words(r"[\pP\pS]{3}|[!?]{2}"),
        "not_lower_case_words": ~match_words(r"^[\p{Ll}\p{Lo}\pM]+\pP?$"),
        "overlong": match_words(r"[!-~]{30}"),
        "same_as_last": repeats_previous,
        "same_as_one_of_last_two": repeats_previous
        | (words.codes == _lag_word_codes(words, 2)),
        "in_repeated_triples": _is_repeated_trigram(words),
    }


def _compute_votes(words: Words, word_flags: dict[str, np.ndarray]) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labelling function."""
    votes = np.full((len(words.counts), len(LABELLING_FUNCTIONS)), ABSTAIN)
    for column, labelling_fn in zip(votes.T, LABELLING_FUNCTIONS):
        flag_rate = words.rate(word_flags[labelling_fn.name])
        has_min_words = words.counts >= labelling_fn.min_words
        column[has_min_words & (flag_rate <= labelling_fn.good)] = GOOD
        column[has_min_words & (flag_rate >= labelling_fn.bad)] = BAD
    return votes


class LabelModel(NamedTuple):
    """The class prior for good texts, and each labelling function's accuracy on good and bad texts."""

    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each text is good, given its votes. Abstentions are ignored."""
        log_odds = (
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD) @ np.log(self.right_on_good / (1 - self.right_on_bad))
            + (votes == BAD) @ np.log((1 - self.right_on_good) / self.right_on_bad)
        )
        return _sigmoid(log_odds)


def fit_label_model(votes: np.ndarray, n_texts: np.ndarray) -> LabelModel:
    """Run EM over distinct vote patterns and their counts until the posteriors converge.

    Any text with a bad vote is initialised as bad, which also prevents label switching.
    """

    def estimate_accuracy(weight: np.ndarray, correct_vote: int) -> np.ndarray:
        n_correct = weight @ (votes == correct_vote) + _PRIOR_ACCURACY * _PRIOR_VOTES
        return n_correct / (weight @ (votes != ABSTAIN) + _PRIOR_VOTES)

    p_good = 1.0 - (votes == BAD).any(axis=1)
    while True:
        model = LabelModel(
            (n_texts @ p_good + 1) / (n_texts.sum() + 2),
            estimate_accuracy(n_texts * p_good, GOOD),
            estimate_accuracy(n_texts * (1 - p_good), BAD),
        )
        prev_p_good = p_good
        p_good = model.posterior(votes)
        if np.abs(p_good - prev_p_good).max(initial=0) < 1e-7:
            return model


def _hashed_features(
    words: Words, word_flags: dict[str, np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse feature matrix as sorted (text index, feature index, value) arrays.

    The features are each lowercased word, its shape (a bitmask of its flags), and the bigram of the
    previous and current shapes. Values are counts normalised by the text's word count.
    """
    shape = sum(
        flag.astype(np.int64) << bit for bit, flag in enumerate(word_flags.values())
    )
    shape_bigram = (words.previous(shape, 0) + 1) << len(word_flags) | shape
    feature_hashes = [
        string_hashes(pc.utf8_lower(words.vocabulary))[words.codes],
        mix64(shape.astype(np.uint64)),
        mix64(shape_bigram.astype(np.uint64)),
    ]
    row_offsets = words.text_index() << _FEATURE_BITS
    flat_indices, counts = np.unique(
        [
            row_offsets | (hashes >> np.uint64(64 - _FEATURE_BITS)).astype(np.int64)
            for hashes in feature_hashes
        ],
        return_counts=True,
    )
    row, feature = np.divmod(flat_indices, 1 << _FEATURE_BITS)
    return row, feature, counts / words.counts[row]


@dataclass(frozen=True)
class QualityModel:
    """The label model and the linear scorer trained on its soft labels."""

    labels: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is good. A null text, or one without words, scores 0."""

        def score_batch(texts: pa.Array) -> pa.Array:
            words = Words(texts)
            row, feature, value = _hashed_features(words, _compute_word_flags(words))
            margin = (
                np.bincount(row, self.weights[feature] * value, len(texts))
                + self.intercept
            )
            return pa.array(np.where(words.counts > 0, _sigmoid(margin), 0))

        return map_texts(score_batch, "double", text)

    def keep(self, docs: DataFrame, min_score: float = MIN_QUALITY) -> DataFrame:
        """Filter ``docs`` to rows that score at least ``min_score``, preserving all columns.

        The score depends only on a row's full text, so duplicates are all kept or all dropped.
        """
        return docs.filter(self.score() >= min_score)


def fit_quality(docs: DataFrame, max_examples: int = 20_000) -> QualityModel:
    """Fit the label model on the votes of all ``docs``, and the scorer on ``max_examples`` of them.

    Training examples are sampled by text hash and deduplicated. If there are none, the scorer
    accepts every text that has words.
    """
    place_values = 3 ** np.arange(len(LABELLING_FUNCTIONS))

    def encode_votes(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        return pa.array(
            _compute_votes(words, _compute_word_flags(words)) @ place_values
        )

    text_hash = F.xxhash64(sanitize_text()).alias("ticket")
    votes_df = materialize_as_parquet(
        docs.select(text_hash, map_texts(encode_votes, "long").alias("pattern"))
    )
    # Safe to collect: there are at most 3 ** len(LABELLING_FUNCTIONS) patterns for any corpus size.
    pattern_counts = votes_df.groupBy("pattern").count().toArrow().sort_by("pattern")
    label_model = fit_label_model(
        pattern_counts["pattern"].to_numpy()[:, None] // place_values % 3,
        pattern_counts["count"].to_numpy(),
    )

    candidate_hashes = (
        votes_df.filter("pattern > 0").select("ticket").distinct().orderBy("ticket")
    )
    n_shards = (
        min(sum(pattern_counts["count"].to_pylist()), max_examples)
        // _EXAMPLES_PER_SHARD
        + 1
    )
    weights_df = (
        docs.select(text_hash, sanitize_text().alias("text"))
        .join(F.broadcast(candidate_hashes.limit(max_examples)), "ticket", "left_semi")
        .distinct()
        .withColumn("shard", F.pmod("ticket", F.lit(n_shards)).cast("int"))
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _train_scorer(shard, label_model), "shard int, weights binary"
        )
    )
    shard_weights = [
        np.frombuffer(weights) for _, weights in sorted(weights_df.collect())
    ]
    if not shard_weights:
        return QualityModel(label_model, np.zeros(1 << _FEATURE_BITS), np.inf)
    mean_weights = np.mean(shard_weights, axis=0)
    return QualityModel(label_model, mean_weights[:-1], mean_weights[-1])


def _train_scorer(examples: pa.Table, label_model: LabelModel) -> pa.Table:
    """Fit a logistic regression to one shard's soft labels with SGD. The last weight is the intercept."""
    parts = []
    for chunk in iter_text_chunks(examples.sort_by("ticket").to_batches()):
        words = Words(chunk["text"])
        word_flags = _compute_word_flags(words)
        row, feature, value = _hashed_features(words, word_flags)
        soft_labels = label_model.posterior(_compute_votes(words, word_flags))
        parts.append(
            (np.bincount(row, minlength=len(chunk)), feature, value, soft_labels)
        )
    sizes, features, values, soft_labels = map(np.concatenate, zip(*parts))

    starts = lengths_to_offsets(sizes)
    weights = np.zeros((1 << _FEATURE_BITS) + 1)
    for batch in np.random.default_rng(0).integers(
        len(soft_labels), size=(_STEPS, _STEP_EXAMPLES)
    ):
        indices = concat_ranges(starts[batch], sizes[batch])
        row = np.repeat(range(len(batch)), sizes[batch])
        feature = features[indices]
        value = values[indices]
        margin = np.bincount(row, weights[feature] * value, len(batch)) + weights[-1]
        step = (soft_labels[batch] - _sigmoid(margin)) * _STEP_RATE / len(batch)
        np.add.at(weights, feature, step[row] * value)
        weights[-1] += step.sum()
    return pa.table({"shard": examples["shard"][:1], "weights": [weights.tobytes()]})
