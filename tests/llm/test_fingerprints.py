"""Compare scaled sketches with exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from candleworks.llm.fingerprints import ScaledSketch
from candleworks.llm.likeness import similarity_report, with_next_document
from candleworks.llm.shingles import shingle_set
from tests.comparison import collect_sorted_rows
from tests.llm.made_up_corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    shingles_of,
    apply_random_edits,
)

SKETCH = ScaledSketch()


def estimate_similarity(frame, text_a, text_b, sketch=SKETCH):
    pair_df = frame("one string, other string", [(text_a, text_b)])
    sketches_df = pair_df.select(
        sketch.of("one").alias("a"), sketch.of("other").alias("b")
    )
    estimates_df = sketches_df.select(
        sketch.resemblance("a", "b"), sketch.containment("a", "b")
    )
    return tuple(estimates_df.first())


def test_sketch_keeps_hashes_within_threshold_or_falls_back_to_minimum(frame):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e " * 50,
        *(generate_text(n, n) for n in (4, 5, 6, 9, 300, 50_000)),
    ]
    docs_df = frame(DOCS_SCHEMA, list(enumerate(texts)))
    sketches_df = docs_df.select("text", shingle_set("text"), SKETCH.of("text"))
    for text, hashes, sketch in sketches_df.collect():
        assert len(hashes) == len(shingles_of(text))
        assert sketch == (
            [value for value in hashes if value <= SKETCH.threshold] or hashes[:1]
        )


def test_estimates_are_exact_at_scale_one(frame):
    original = generate_text(1, 200)
    edited = apply_random_edits(generate_text(1, 200), 2, 9)
    a, b = shingles_of(original), shingles_of(edited)
    expected = len(a & b) / len(a | b), len(a & b) / len(a)
    assert estimate_similarity(
        frame, original, edited, ScaledSketch(scale=1)
    ) == pytest.approx(expected)


def test_containment_detects_passage_in_much_longer_text(frame):
    passage = generate_text(1, 600)
    long_text = generate_text(2, 60_000)
    resemblance, containment = estimate_similarity(
        frame, passage, f"{long_text} {passage}"
    )
    assert resemblance < 0.02 and containment == 1
    half_passage = " ".join(passage.split()[:300])
    assert estimate_similarity(frame, passage, f"{half_passage} {long_text}")[
        1
    ] == pytest.approx(0.5, abs=0.15)


@pytest.mark.parametrize(
    ("one", "other", "resemblance"),
    [
        (None, "", 1),
        ("", "word", 0),
        ("two words", "TWO\n words ", 1),
        ("two words", "others", 0),
    ],
)
def test_short_texts_are_similar_only_when_equal_after_normalization(
    frame, one, other, resemblance
):
    assert estimate_similarity(frame, one, other)[0] == resemblance


def test_merged_sketch_equals_sketch_of_union(frame):
    texts = [
        generate_text(1, 4000),
        apply_random_edits(generate_text(1, 4000), 3, 99),
        "tiny",
        None,
    ]
    sketches_df = frame(DOCS_SCHEMA, [(7, text) for text in texts]).withColumn(
        "own", SKETCH.of("text")
    )
    merged = SKETCH.merge(*(SKETCH.of(F.lit(text).cast("string")) for text in texts))
    merged_hashes, estimated_count = sketches_df.select(
        merged, SKETCH.shingle_count(merged)
    ).first()
    merged_rows = SKETCH.merge_by(sketches_df, "doc_id", "own").collect()
    assert sorted(merged_rows) == [(7, value) for value in merged_hashes]
    assert estimated_count == pytest.approx(
        len(set().union(*map(shingles_of, texts))), rel=0.15
    )


def test_text_serialization_round_trips(frame):
    docs_df = frame(
        DOCS_SCHEMA,
        list(
            enumerate(
                [*EDGE_CASE_TEXTS, *(generate_text(n, 3 * n) for n in range(1, 30))]
            )
        ),
    )
    round_tripped = SKETCH.from_text(SKETCH.to_text(SKETCH.of("text")))
    assert all(
        original == decoded
        for original, decoded in docs_df.select(
            SKETCH.of("text"), round_tripped
        ).collect()
    )
    assert docs_df.limit(0).select(round_tripped).collect() == []


def test_similarity_to_next_and_edited_documents_is_exact_at_scale_one(frame):
    def jaccard(a, b):
        a, b = shingles_of(a), shingles_of(b)
        return len(a & b) / len(a | b) if a | b else 1

    texts = [
        *(apply_random_edits(generate_text(1, 80), n, n % 5) for n in range(30)),
        *EDGE_CASE_TEXTS,
        generate_text(1, 80),
    ]
    exact_sketch = ScaledSketch(scale=1)
    docs_df = frame(DOCS_SCHEMA, list(enumerate(texts))).repartition(3)
    report_df = similarity_report(
        with_next_document(docs_df, exact_sketch),
        F.expr("left(text, 300)"),
        exact_sketch,
    )
    assert collect_sorted_rows(report_df, "doc_id", "near_edited", "near_next") == [
        (doc_id, jaccard(text, (text or "")[:300]), jaccard(text, next_text))
        for doc_id, (text, next_text) in enumerate(zip(texts, texts[1:] + texts[:1]))
    ]
