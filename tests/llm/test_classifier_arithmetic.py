"""Compare classifier features, votes and scores with loop-based reference implementations.

The toxic and low-quality texts are synthetic.
"""

import math
import random
import re
from unicodedata import category

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from candleworks.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    LABELLING_FUNCTIONS,
    QualityModel,
    fit_quality,
)
from candleworks.llm.text import mix64
from candleworks.llm.toxicity_features import (
    FEATURES,
    SECOND_PERSON_WORDS,
    SEED_WORDS,
    Lexicon,
    dense_features,
)
from tests.comparison import collect_sorted_rows
from tests.llm.made_up_corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text

EDGE_CASE_WORDS = f"""YOU you're Tú 1d10t I.D.I.O.T! "moron," $cum grobnik Grobniks! fl4rp flarping
    404 ... ?! a#b c++ under_score well-known (AB) Ab ÉÉ é 日本語 @ {"x" * 30}""".split()

# Weights keyed by (kind, term), where kind selects the whole word or its 4-, 5- or 7-letter prefix.
TERM_WEIGHTS = {
    (0, "grobnik"): 0.9,
    (0, "idiot"): 0.5,
    (1, "grob"): 0.3,
    (2, "flarp"): 0.6,
    (3, "é"): 0.2,
}


def mixed_text(seed):
    rng = random.Random(seed)
    vocabulary = [
        *rng.sample(EDGE_CASE_WORDS, seed % 9),
        *generate_text(seed, rng.choice([1, 3, 80])).split(),
    ]
    return " ".join(rng.choices(vocabulary, k=seed % 47))


TEXTS = [
    *EDGE_CASE_TEXTS,
    *map(mixed_text, range(300)),
    mixed_text(40),
    " ".join(EDGE_CASE_WORDS),
]


def split_cased_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_word(word):
    return "".join(char.lower()[0] for char in word)


def is_all_caps(word):
    from_first_letter = next(
        (word[i:] for i, char in enumerate(word) if char.isalpha()), ""
    )
    categories = [*map(category, from_first_letter)]
    return categories[:2] == ["Lu", "Lu"] and "Ll" not in categories


def undisguised(word):
    word = lowercase_word(word)
    while word and not (word[0].isalnum() or word[0] in "@$"):
        word = word[1:]
    while word and not word[-1].isalnum():
        word = word[:-1]
    return word.translate(str.maketrans("013457@$!", "oieastasi", "-._*"))


def reference_features(text):
    words = split_cased_words(text)
    features = dict.fromkeys(FEATURES, 0)
    terms = [*map(undisguised, words)]
    for i, (word, term) in enumerate(zip(words, terms)):
        word_weight, *stem_weights = (
            TERM_WEIGHTS.get((kind, term[:n]), 0)
            for kind, n in enumerate([None, 4, 5, 7])
        )
        offence = max(term in SEED_WORDS, word_weight, *stem_weights)
        shape = "".join("a" if char.isalpha() else char for char in word)
        is_obfuscated = bool(re.search(r"a[0-9@$*!]+a|^[0-9@$]aaa|(a[-._*]){3}", shape))
        near_second_person = any(
            neighbour in SECOND_PERSON_WORDS
            for neighbour in terms[max(i - 4, 0) : i + 5]
        )
        word_features = {
            "offence": offence,
            "seed": term in SEED_WORDS,
            "word": word_weight,
            "stem": max(stem_weights),
            "second_person": term in SECOND_PERSON_WORDS,
            "addressed": offence * near_second_person,
            "capitals": is_all_caps(word),
            "punctuation": "!" in word or "?" in word,
            "disguised": is_obfuscated,
            "disguised_offence": offence * is_obfuscated,
        }
        for name, value in word_features.items():
            features[f"{name}_rate"] += value / len(words)
        features["offence_total"] += offence
        features["word_max"] = max(features["word_max"], word_weight)
    return features | {"log_words": math.log1p(len(words))}


def test_toxicity_features_match_reference():
    kinds, terms = zip(*TERM_WEIGHTS)
    lexicon = Lexicon(
        np.array(kinds), pa.array(terms), np.array([[*TERM_WEIGHTS.values()]])
    )
    actual = dense_features(pa.array([text or "" for text in TEXTS]), lexicon)
    assert actual.any(axis=0).all()
    for text, row in zip(TEXTS, actual, strict=True):
        assert dict(zip(FEATURES, row)) == pytest.approx(reference_features(text)), text


def reference_word_flags(words):
    """Yield a list of flags for each word, with one flag per labelling function."""
    trigrams = [*zip([None, None, *words], [None, *words], words)]
    for i, word in enumerate(words):
        categories = "".join(category(char)[0] for char in word)
        stripped = word[: len(categories.removesuffix("P"))]
        flags = (
            not re.fullmatch("P?[LM]+(P[LM]+)*P?", categories),
            "S" in categories or {*word} & {*"#%&*\\_"},
            "L" not in categories,
            is_all_caps(word),
            re.search("[PS]{3}", categories) or re.search("[!?]{2}", word),
            not stripped
            or any(
                not category(char).startswith(("Ll", "Lo", "M")) for char in stripped
            ),
            re.search("[!-~]{30}", word),
            word == trigrams[i][1],
            word in trigrams[i][:2],
            trigrams[i] in trigrams[:i],
        )
        yield [*map(bool, flags)]


def reference_votes(text):
    words = split_cased_words(text)
    for labelling_fn, flags in zip(
        LABELLING_FUNCTIONS, zip(*reference_word_flags(words))
    ):
        fraction = sum(flags) / len(words)
        vote = (
            GOOD
            if fraction <= labelling_fn.good
            else BAD if fraction >= labelling_fn.bad else ABSTAIN
        )
        yield vote if len(words) >= labelling_fn.min_words else ABSTAIN


def reference_label_model(vote_matrix):
    """Fit the label model by expectation-maximisation, looping over each document and vote."""
    posteriors = [float(BAD not in votes) for votes in vote_matrix]
    for _ in range(300):
        good_prior = (sum(posteriors) + 1) / (len(vote_matrix) + 2)
        correct_votes = {
            label: [4.0] * len(LABELLING_FUNCTIONS) for label in (GOOD, BAD)
        }
        total_votes = {label: [5.0] * len(LABELLING_FUNCTIONS) for label in (GOOD, BAD)}
        for posterior, votes in zip(posteriors, vote_matrix):
            for label, weight in ((GOOD, posterior), (BAD, 1 - posterior)):
                for fn_index, vote in enumerate(votes):
                    correct_votes[label][fn_index] += weight * (vote == label)
                    total_votes[label][fn_index] += weight * (vote != ABSTAIN)
        accuracy = {
            label: np.divide(correct_votes[label], total_votes[label]).tolist()
            for label in (GOOD, BAD)
        }
        for doc_index, votes in enumerate(vote_matrix):
            joint = {GOOD: good_prior, BAD: 1 - good_prior}
            for label in joint:
                for vote, rate in zip(votes, accuracy[label]):
                    joint[label] *= (
                        1 if vote == ABSTAIN else rate if vote == label else 1 - rate
                    )
            posteriors[doc_index] = joint[GOOD] / (joint[GOOD] + joint[BAD])
    return [good_prior, *accuracy[GOOD], *accuracy[BAD]]


def test_label_model_matches_reference_votes_and_em(frame):
    actual = fit_quality(
        frame(DOCS_SCHEMA, [*enumerate(TEXTS)]).repartition(3), max_examples=20
    ).labels
    expected = reference_label_model([[*reference_votes(text)] for text in TEXTS])
    assert np.hstack(actual).tolist() == pytest.approx(expected, abs=1e-5)


def reference_quality_score(model, text):
    words = split_cased_words(text)
    margin = model.intercept
    prev_shape = 0
    for word, flags in zip(words, reference_word_flags(words)):
        shape = sum(flag << bit for bit, flag in enumerate(flags))
        shape_hashes = mix64(
            np.uint64([shape, (prev_shape + 1) << len(flags) | shape])
        ).tolist()
        for feature_hash in (
            xxhash.xxh3_64_intdigest(lowercase_word(word).encode()),
            *shape_hashes,
        ):
            margin += model.weights[feature_hash >> 48] / len(words)
        prev_shape = shape
    return 1 / (1 + math.exp(-margin)) if words else 0


def test_quality_scores_match_reference(frame):
    model = QualityModel(None, np.random.default_rng(0).normal(size=1 << 16), 0.3)
    actual = collect_sorted_rows(
        frame(DOCS_SCHEMA, [*enumerate(TEXTS)]).select(
            "doc_id", model.score().alias("score")
        )
    )
    expected = [reference_quality_score(model, text) for text in TEXTS]
    assert [score for _, score in actual] == pytest.approx(expected)
