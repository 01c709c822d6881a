"""Compare the containment search with a brute-force reference. The benchmark items are synthetic."""

import re

import duckdb
import pytest
from pyspark.sql import functions as F

from candleworks.llm import queries
from candleworks.llm.decontamination import ContainmentSearch
from candleworks.operators import joins
from tests.comparison import collect_sorted_rows
from tests.llm.made_up_corpus import (
    COLLIDING_COLUMN_NAMES,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    shingles_of,
    apply_random_edits,
)

ITEM_SCHEMA = "item_id bigint, text string"
BENCHMARK_ITEMS = [(n, generate_text(1000 + n, 14 + 5 * n)) for n in range(10)]
EDGE_CASE_ITEMS = [
    *BENCHMARK_ITEMS,
    BENCHMARK_ITEMS[0],
    (None, generate_text(77, 30)),
    (20, None),
    (21, ""),
    (22, "one two"),
]

CONTAMINATED_TEXTS = [
    f"{generate_text(n, 4**(n % 8))} {apply_random_edits(BENCHMARK_ITEMS[n % 10][1], n, n % 3).upper()}\n{generate_text(-n, 7)}"
    for n in range(60)
]
ROWS = [
    *enumerate(
        [
            *CONTAMINATED_TEXTS,
            *EDGE_CASE_TEXTS,
            BENCHMARK_ITEMS[3][1],
            generate_text(77, 30),
            f"{BENCHMARK_ITEMS[1][1]} {BENCHMARK_ITEMS[2][1]}",
        ]
    ),
    (0, CONTAMINATED_TEXTS[0]),
    (0, generate_text(5, 50)),
    (None, CONTAMINATED_TEXTS[3]),
    (None, generate_text(6, 50)),
]


def brute_force_overlaps(items):
    return {
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles), text)
        for doc_id, text in ROWS
        if (doc_shingles := shingles_of(text))
        for item_id, item in items
        if (item_shingles := shingles_of(item))
        and len(item_shingles & doc_shingles) / len(item_shingles) >= 0.8
    }


@pytest.mark.parametrize(
    "items", [BENCHMARK_ITEMS, EDGE_CASE_ITEMS], ids=["plain", "odd"]
)
def test_matches_equal_brute_force(frame, items):
    matches_df = ContainmentSearch().matches(
        frame(DOCS_SCHEMA, ROWS), frame(ITEM_SCHEMA, items)
    )
    actual = collect_sorted_rows(matches_df.drop("containment"))
    expected = brute_force_overlaps(items)
    assert len(actual) == len(expected) > 25
    assert set(actual) == {match[:4] for match in expected}


@pytest.mark.parametrize("broadcast_bytes", [0, 10**8])
def test_clean_preserves_uncontaminated_rows_and_columns_without_python_udfs(
    frame, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    docs_df = frame(DOCS_SCHEMA, ROWS).withColumns(
        {name: F.lit(name) for name in COLLIDING_COLUMN_NAMES}
    )
    clean_df = ContainmentSearch().clean(docs_df, frame(ITEM_SCHEMA, BENCHMARK_ITEMS))
    contaminated = {
        (match[0], match[4]) for match in brute_force_overlaps(BENCHMARK_ITEMS)
    }
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df) == [
        row for row in collect_sorted_rows(docs_df) if row[:2] not in contaminated
    ]
    assert not re.search(
        "Python|Pandas|InArrow", clean_df._jdf.queryExecution().toString()
    )


def test_short_items_are_found_inside_longer_documents(frame):
    items = list(enumerate(["red", "green fig", "a blue jay", "why is grass wet"]))
    texts = [
        f"{generate_text(n, 3**(n % 7))} {items[n % 4][1].upper()} {generate_text(-n, 9)}"
        for n in range(28)
    ]
    dense_text = " ".join("abcdefghijklmnopqrstuvwxyz") + " red"
    rows = [
        *enumerate([*texts, dense_text]),
        (99, "fig green a blue reddish jay why is grass dry"),
    ]
    docs_df = frame(DOCS_SCHEMA, rows)
    benchmark_df = frame(ITEM_SCHEMA, [*items, (9, generate_text(77, 30))])
    expected = [(n, n % 4, 1, 1, 1.0) for n in range(29)]
    assert (
        collect_sorted_rows(ContainmentSearch().matches(docs_df, benchmark_df))
        == expected
    )

    connection = duckdb.connect()
    connection.register("documents", docs_df.toArrow())
    connection.register("benchmark", benchmark_df.toArrow())
    assert sorted(connection.sql(queries.BENCHMARK_LEAKS_SQL).fetchall()) == expected


def test_single_word_items_are_reported_but_skipped_by_default(frame, caplog):
    docs_df = frame(
        DOCS_SCHEMA,
        [
            (1, f"a {generate_text(1, 40)}"),
            (2, f"a {BENCHMARK_ITEMS[0][1]}"),
            (3, generate_text(3, 40)),
        ],
    )
    benchmark_df = frame(ITEM_SCHEMA, [BENCHMARK_ITEMS[0], (50, "A"), (51, None)])
    search = ContainmentSearch()
    assert collect_sorted_rows(search.clean(docs_df, benchmark_df), "doc_id") == [
        (1,),
        (3,),
    ]
    assert (
        collect_sorted_rows(search.too_short(benchmark_df)) == [(50, "A")]
        and "1 benchmark items" in caplog.text
    )
    assert collect_sorted_rows(
        ContainmentSearch(min_item_words=1).clean(docs_df, benchmark_df), "doc_id"
    ) == [(3,)]


def test_shared_template_does_not_add_candidates_or_reduce_recall(frame, monkeypatch):
    original_candidates = ContainmentSearch._candidates
    captured = {}

    def spy_candidates(*args):
        captured["n_candidates"] = (candidates_df := original_candidates(*args)).count()
        return candidates_df

    def spy_signature(
        search, n_shared, original_signature=ContainmentSearch._signature
    ):
        captured["signed_for"] = n_shared
        return original_signature(search, n_shared)

    monkeypatch.setattr(ContainmentSearch, "_candidates", spy_candidates)
    monkeypatch.setattr(ContainmentSearch, "_signature", spy_signature)
    template = "which of the following is true"
    items = [(n, f"{template} {generate_text(2000 + n, 18)}") for n in range(500)]
    # Even-numbered documents contain just 16 of an item's 20 shingles; the rest have only the template.
    prefixes = (" ".join(item.split()[: 6 if n % 2 else 20]) for n, item in items)
    docs = [
        (n, f"{generate_text(n, n)} {prefix} end {generate_text(-n, 30)}")
        for n, prefix in enumerate(prefixes)
    ]
    benchmark_df = frame(ITEM_SCHEMA, [*items, (999, "an item of five words")])
    actual = collect_sorted_rows(
        ContainmentSearch().matches(frame(DOCS_SCHEMA, docs), benchmark_df),
        "doc_id",
        "item_id",
    )
    assert {*actual} <= {(n, n) for n in range(0, 500, 2)} and len(actual) >= 248
    # Of the 250,000 pairs, a few extra are candidates because their items start with the same word.
    assert captured["n_candidates"] < 300 and captured["signed_for"] >= 13


def test_empty_tables_produce_no_matches(frame):
    assert (
        ContainmentSearch()
        .matches(frame(DOCS_SCHEMA, []), frame(ITEM_SCHEMA, BENCHMARK_ITEMS))
        .isEmpty()
    )
    assert ContainmentSearch().clean(
        frame(DOCS_SCHEMA, ROWS), frame(ITEM_SCHEMA, [])
    ).count() == len(ROWS)


def test_larger_documents_and_shorter_items_get_longer_signatures():
    search = ContainmentSearch()
    assert search.bin_bits(8, 100) < search.bin_bits(8, 10) < search.bin_bits(14, 10)
