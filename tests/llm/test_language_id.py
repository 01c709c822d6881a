"""Compare rank-order language identification with a pure-Python reference implementation."""

import random
from collections import Counter

import numpy as np
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candleworks.llm import language_id, queries
from candleworks.llm.language_id import RankProfiles
from candleworks.llm.tallies import count_by_key
from tests.comparison import collect_sorted_rows
from tests.llm.made_up_corpus import COLLIDING_COLUMN_NAMES, EDGE_CASE_TEXTS
from tests.made_up_market import write_table

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"

# Synthetic languages; the first two share most of their syllables.
SYLLABLES = {
    "north": "ba ke li mo nu ra sch tz".split(),
    "south": "ba ke li mo nu ra ción ñe".split(),
    "east": "да не ли мо ну ра".split(),
    "west": "कि मा नु रे ता".split(),
}

SMALL_RANK_PROFILES = RankProfiles(longest=5, document_size=20, language_size=60)


def generate_language_text(lang, seed, n_words):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        rng.choice([word, word.title()]) + rng.choice("  ,'\n7") for word in words
    )


TRAINING_ROWS = [
    *(
        (n, generate_language_text(lang, n, 60), lang)
        for n, lang in enumerate([*SYLLABLES] * 8)
    ),
    *((None, text, "north") for text in EDGE_CASE_TEXTS * 2),
    (90, "qqq xxx " * 500, None),
    (91, "12 34", "digits"),
]


def count_ngrams(texts, max_n):
    counts = Counter()
    for text in texts:
        lowered = "".join(char.lower()[0] for char in text or "")
        for word in regex.findall(r"[\p{L}\p{M}]+", lowered):
            for n in range(1, max_n + 1):
                counts.update(f" {word} "[i : i + n] for i in range(len(word) + 3 - n))
    del counts[" "]
    return sorted(counts.items(), key=lambda pair: (-pair[1], pair[0]))


def reference_profiles(method):
    texts_by_lang = {
        lang: [row[1] for row in TRAINING_ROWS if row[2] == lang] for lang in SYLLABLES
    }
    profile_size = method.language_size
    return {
        lang: count_ngrams(texts_by_lang[lang], method.longest)[:profile_size]
        for lang in texts_by_lang
    }


def reference_prediction(text, profiles, method):
    if not regex.search(r"\p{L}", text or ""):
        return "und", 0, 1
    doc_profile = count_ngrams([text], method.longest)[: method.document_size]
    max_penalty = method.language_size
    distances = {}
    for lang, profile in sorted(profiles.items()):
        ranks = {gram: rank for rank, (gram, _) in enumerate(profile)}
        rank_diffs = (
            abs(ranks.get(gram, i + max_penalty) - i)
            for i, (gram, _) in enumerate(doc_profile)
        )
        distances[lang] = sum(rank_diffs)
    best_lang = min(distances, key=distances.get)
    weights = (
        2 ** ((distances[best_lang] - distance) / max_penalty)
        for distance in distances.values()
    )
    return (
        best_lang,
        pytest.approx(1 / sum(weights)),
        pytest.approx(distances[best_lang] / len(doc_profile) / max_penalty),
    )


@pytest.mark.parametrize(
    "method", [SMALL_RANK_PROFILES, RankProfiles(), RankProfiles(1, 3, 3)]
)
def test_profiles_and_predictions_match_reference(frame, method):
    colliding_columns = {
        name: F.lit(0) for name in (*COLLIDING_COLUMN_NAMES, "gram", "n", "rank")
    }
    profiles_df = method.learn(
        frame(LABELLED_DOCS_SCHEMA, TRAINING_ROWS)
        .withColumns(colliding_columns)
        .repartition(3)
    )
    expected = reference_profiles(method)
    assert collect_sorted_rows(profiles_df) == sorted(
        (lang, rank, *entry)
        for lang in expected
        for rank, entry in enumerate(expected[lang])
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "\u0301",
        "q",
        "l'ba-ke7mo",
        "x" * 5000,
        generate_language_text("south", 0, 200_000),
    ]
    texts += [
        generate_language_text(lang, n, n)
        for lang in SYLLABLES
        for n in (1, 1, 2, 9, 300)
    ]
    docs_df = frame("doc_id bigint, text string", list(enumerate(texts))).withColumns(
        colliding_columns
    )
    actual = collect_sorted_rows(docs_df.select("doc_id", method.identify(profiles_df)))
    assert [tuple(row[1]) for row in actual] == [
        reference_prediction(t, expected, method) for t in texts
    ]


def test_distinguishes_similar_languages_and_gives_unknown_language_max_distance(frame):
    method = RankProfiles()
    prediction_col = method.identify(
        method.learn(frame(LABELLED_DOCS_SCHEMA, TRAINING_ROWS))
    ).alias("verdict")
    unseen_rows = [
        (n, generate_language_text(lang, 1000 + n, 15), lang)
        for n, lang in enumerate([*SYLLABLES] * 50)
    ]
    *known_results, (_, unknown_prediction) = collect_sorted_rows(
        frame(LABELLED_DOCS_SCHEMA, [*unseen_rows, (999, "αβγ δεζ ηθι", None)]).select(
            "doc_id", prediction_col
        )
    )
    assert [prediction["lang"] for _, prediction in known_results] == [
        lang for *_, lang in unseen_rows
    ]
    assert min(prediction["score"] for _, prediction in known_results) > 0.9
    assert max(prediction["distance"] for _, prediction in known_results) < 0.3
    assert tuple(unknown_prediction) == ("east", 0.25, 1)


def test_predicts_undetermined_without_labelled_text(frame):
    for training_rows in ([], [(1, "ba ke", None), (2, None, "north")]):
        prediction_col = SMALL_RANK_PROFILES.identify(
            SMALL_RANK_PROFILES.learn(frame(LABELLED_DOCS_SCHEMA, training_rows))
        )
        assert collect_sorted_rows(
            frame(LABELLED_DOCS_SCHEMA, TRAINING_ROWS).select(prediction_col).distinct()
        ) == [(("und", 0, 1),)]
        assert frame(LABELLED_DOCS_SCHEMA, []).select(prediction_col).collect() == []


def test_rejects_profiles_too_large_to_broadcast(frame, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_PROFILE_ROWS", 100)
    with pytest.raises(ValueError, match="too many languages"):
        SMALL_RANK_PROFILES.identify(
            SMALL_RANK_PROFILES.learn(frame(LABELLED_DOCS_SCHEMA, TRAINING_ROWS))
        )


def test_report_does_not_train_on_held_out_documents(spark, tmp_path):
    def run_report(subdir, rows):
        write_table(tmp_path / subdir / "documents.parquet", LABELLED_DOCS_SCHEMA, rows)
        return collect_sorted_rows(
            queries.identified_languages(spark, str(tmp_path / subdir))
        )

    baseline = run_report("honest", TRAINING_ROWS)
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in baseline if is_held_out}
    relabelled_rows = [
        (n, text, "false" if n in held_out_ids else lang)
        for n, text, lang in TRAINING_ROWS
    ]
    assert held_out_ids and run_report("relabelled", relabelled_rows) == baseline


@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 7, 2**30])] * 3)))
def test_count_by_key_matches_counter_whether_or_not_rows_fit_in_int64(rows):
    first_keys, second_keys, weights = np.array(rows, np.int64).reshape(-1, 3).T
    expected = Counter()
    for *key, weight in rows:
        expected[*key] += weight
    actual = zip(*count_by_key(first_keys, second_keys, weights=weights))
    assert list(actual) == [(*key, total) for key, total in sorted(expected.items())]
    assert list(zip(*count_by_key(first_keys))) == sorted(Counter(first_keys).items())
