"""Compare the filter audit with a reference that applies the filters in every order."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from candleworks.llm import filter_audit, queries
from candleworks.llm.filter_audit import FilterAudit
from candleworks.operators import joins
from tests.comparison import collect_sorted_rows
from tests.llm.made_up_corpus import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    generate_text,
)
from tests.made_up_market import write_table
from tests.settings import overridden

DOCS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def generate_tables():
    rng = random.Random(0)
    distinct_words = [f"w{n}" for n in range(200)]
    boundary_texts = [
        " ".join(distinct_words),
        " ".join(distinct_words[1:]),
        "\x0b".join(distinct_words[:100] * 2),
        " ".join([*distinct_words[:100] * 2, "w0"]),
        " ".join([*distinct_words[:100] * 2, "W0"]),
        "\xa0".join(distinct_words),
        "ABC" + "𝄞" * 97,
        "ABC" + "𝄞" * 96,
        "ÄÖÜÉ",
    ]
    base_texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *(generate_text(n, 150 + 10 * n) for n in range(12)),
    ]
    texts = [
        *base_texts,
        *(f"{text} |" for text in base_texts),
        *(f"{text}".upper() for text in base_texts),
    ]
    docs = [
        (n, rng.choice(texts), rng.choice(["aa", "bb", "", None]))
        for n in range(-5, 200)
    ]
    docs += [
        *docs[:9],
        (3, "one", "aa"),
        (None, "one", "aa"),
        (900, generate_text(0, 100_000), "rare"),
    ]
    label_values = [0, 1, None]
    labels = [
        (n, rng.choice(label_values), rng.choice(label_values))
        for n in [None, 3, 3, 999, *range(150)]
    ]
    return docs, labels


def reference_failed_filters(doc_id, text, docs):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    same_text_ids = [
        other_id
        for other_id, other_text, _ in docs
        if (other_text or "") == text and other_id is not None
    ]
    conditions = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": doc_id is not None and min(same_text_ids) < doc_id,
    }
    return {name for name, fails in conditions.items() if fails}


def reference_funnels(docs, labels):
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    filter_results = [
        (lang or "", n, reference_failed_filters(n, text or "", docs))
        for n, text, lang in docs
    ]
    rows, shapley = [], Counter()
    for group in {group for group, *_ in filter_results}:
        group_docs = [
            (n, failed) for doc_group, n, failed in filter_results if doc_group == group
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = group_docs
            for step, name in enumerate(order, start=1):
                removed = [n for n, failed in remaining if name in failed]
                remaining = [
                    (n, failed) for n, failed in remaining if name not in failed
                ]
                n_redundant = sum(name in failed for _, failed in group_docs) - len(
                    removed
                )
                n_unique = sum(failed == {name} for _, failed in group_docs)
                removed_per_label = (
                    sum(n in ids for n in removed) for ids in (good_ids, toxic_ids)
                )
                rows.append(
                    (
                        group,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        n_redundant,
                        n_unique,
                        *removed_per_label,
                    )
                )
                shapley[group, name] += len(removed)
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in rows)


@pytest.mark.parametrize("under_strain", [False, True])
def test_report_matches_sequential_filtering(
    spark, tmp_path, monkeypatch, under_strain
):
    docs, labels = generate_tables()
    if under_strain:
        # Force hash collisions, prevent broadcasting the hashes directly, and salt every duplicate hash.
        monkeypatch.setattr(
            filter_audit, "_text_hash", lambda text: F.xxhash64(text) % 7
        )
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(filter_audit, "_PIECE_BYTES", 100)
    write_table(tmp_path / "documents.parquet", DOCS_SCHEMA, docs)
    write_table(tmp_path / "labels.parquet", LABELS_SCHEMA, labels)
    assert collect_sorted_rows(
        queries.filter_funnels(spark, str(tmp_path))
    ) == reference_funnels(docs, labels)


def test_custom_filters_and_orders_handle_column_name_collisions(frame):
    docs_df = frame(
        DOCS_SCHEMA, [(1, "a", "x"), (2, "a", "x"), (3, "long", None), (4, None, "x")]
    )
    colliding_names = (
        *COLLIDING_COLUMN_NAMES,
        "hash",
        "part",
        "failed",
        "failed_alone",
        "salt",
        "n",
        "bits",
    )
    docs_df = docs_df.withColumns({name: F.col("doc_id") for name in colliding_names})
    audit = FilterAudit({"short": F.length("text") < 2, "even": F.col("size") % 2 == 0})
    funnel_df = audit.funnels(
        audit.combinations(docs_df, F.lit("all")), [("copy", "short")]
    )
    assert collect_sorted_rows(funnel_df.drop("part", "filter_order")) == [
        (1, "copy", 3, 1, 0, 0, 2),
        (2, "short", 2, 1, 1, 1, 8),
    ]


def test_duplicates_of_one_text_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "_PIECE_BYTES", 1000)
    docs_df = spark.range(8000).selectExpr(
        "id AS doc_id", "'same' AS text", "1L AS hash"
    )
    with (
        overridden(spark, "spark.sql.adaptive.enabled", "false"),
        overridden(spark, "spark.sql.shuffle.partitions", 16),
    ):
        duplicates_df = filter_audit._find_duplicates(
            docs_df, docs_df.selectExpr("hash", "64L AS size")
        )
        partition_sizes = [
            n
            for _, n in duplicates_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 7999 and max(partition_sizes) < 2500


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_table(tmp_path / "documents.parquet", DOCS_SCHEMA, [])
    write_table(tmp_path / "labels.parquet", LABELS_SCHEMA, [])
    assert queries.filter_funnels(spark, str(tmp_path)).collect() == []


def test_rejects_filter_name_reserved_for_deduplication(spark):
    with pytest.raises(ValueError, match="different names"):
        FilterAudit({"copy": F.lit(True)})
