"""Compare the Jaccard similarity join with a brute-force all-pairs reference."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from candleworks.llm import jaccard
from candleworks.llm.jaccard import JaccardJoin
from tests.comparison import collect_sorted_rows
from tests.llm.made_up_corpus import (
    COLLIDING_COLUMN_NAMES,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    shingles_of,
    apply_random_edits,
)

LONG_TEXT_WORDS = generate_text(0, 3000).split()
TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    "ONE two",
    # Variants on both sides of the threshold, and a transitive chain whose ends share no shingles.
    *(apply_random_edits(generate_text(n % 3, 150), n, n % 6) for n in range(150)),
    *(" ".join(LONG_TEXT_WORDS[start : start + 100]) for start in range(200, 400, 8)),
    # Distinct texts that share one passage, and nested sets of 8, 10 and 13 shingles.
    *(
        f"{generate_text(n, 10 + n % 30)} {generate_text(9, 120)}"
        for n in range(500, 540)
    ),
    *(" ".join(LONG_TEXT_WORDS[1000 : 1000 + n]) for n in (12, 14, 17)),
    generate_text(8, 40_000),
    apply_random_edits(generate_text(8, 40_000), 1, 500),
]
ROWS = [(n * 37 % 1009 - 500, text) for n, text in enumerate(TEXTS)]


def brute_force_similar_pairs(percent, width):
    shingle_sets = [(doc_id, shingles_of(text, width)) for doc_id, text in sorted(ROWS)]
    for (id_a, a), (id_b, b) in combinations(shingle_sets, 2):
        if (n_shared := len(a & b)) and 100 * n_shared >= percent * (
            len(a) + len(b) - n_shared
        ):
            yield id_a, id_b, n_shared


@pytest.mark.parametrize(
    ("percent", "width", "block_bytes"), [(80, 5, 40_000), (55, 2, 10**9)]
)
def test_groups_are_connected_components_of_similar_pairs(
    frame, percent, width, block_bytes
):
    components = {doc_id: doc_id for doc_id, _ in ROWS}
    for id_a, id_b, _ in brute_force_similar_pairs(percent, width):
        if (roots := sorted({components[id_a], components[id_b]}))[1:]:
            components = {
                doc_id: roots[0] if root in roots else root
                for doc_id, root in components.items()
            }
    groups_df = JaccardJoin(percent, width, block_bytes).groups(
        frame(DOCS_SCHEMA, ROWS).repartition(3)
    )
    expected = [
        (doc_id, len(shingles_of(text, width)), components[doc_id])
        for doc_id, text in ROWS
    ]
    assert collect_sorted_rows(groups_df) == sorted(expected)


def test_links_include_all_similar_pairs_of_distinct_texts(frame):
    canonical_ids = set(
        {text: doc_id for doc_id, text in sorted(ROWS, reverse=True)}.values()
    )
    expected = [
        pair
        for pair in brute_force_similar_pairs(80, 5)
        if canonical_ids.issuperset(pair[:2])
    ]
    assert (
        collect_sorted_rows(
            JaccardJoin().links(frame(DOCS_SCHEMA, ROWS)).drop("jaccard")
        )
        == expected
    )


def test_comparison_count_is_linear_in_group_size(frame, monkeypatch):
    pair_counts, original_linked = [], jaccard._linked

    def spy_linked(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_linked(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_linked", spy_linked)
    rows = [
        (n, apply_random_edits(generate_text(1, 200), n, n % 4)) for n in range(3000)
    ]
    assert set(
        collect_sorted_rows(
            JaccardJoin().groups(frame(DOCS_SCHEMA, rows)), "component_id"
        )
    ) == {(0,)}
    assert sum(pair_counts) < 3 * len(rows)


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(frame):
    a = generate_text(1, 100)
    b = generate_text(2, 100)
    c = generate_text(3, 100)
    rows = [(5, a), (5, a), (6, f"{a} more"), (None, a), (5, b), (None, c), (None, c)]
    rows += [(8, None), (9, ""), (9, "")]
    docs_df = frame(DOCS_SCHEMA, rows).withColumns(
        {name: F.lit(name) for name in COLLIDING_COLUMN_NAMES}
    )
    deduplicated_df = JaccardJoin().one_of_each_group(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(None, c), *sorted([(5, a), (5, b)]), (8, None), (9, ""), (9, "")]
    assert collect_sorted_rows(deduplicated_df) == [
        (*row, *COLLIDING_COLUMN_NAMES) for row in expected
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_documents_are_not_linked(frame, rows):
    assert collect_sorted_rows(JaccardJoin().groups(frame(DOCS_SCHEMA, rows))) == [
        (n, 0, n) for n, _ in rows
    ]
