"""Tests for the secret scanner. All keys and passwords are synthetic."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candleworks.llm import queries
from candleworks.llm.secret_scan import SecretScanner, sliding_entropy
from tests.comparison import collect_sorted_rows
from tests.llm.made_up_corpus import (
    COLLIDING_COLUMN_NAMES,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
)

scan = SecretScanner().scan
BASE64_ALPHABET = string.ascii_letters + string.digits + "+/"


def random_key(seed, alphabet=BASE64_ALPHABET, length=40):
    return "".join(random.Random(seed).choices(alphabet, k=length))


@given(st.text("abcdef012", max_size=80), st.integers(1, 24))
def test_sliding_entropy_matches_brute_force(text, window_size):
    window_counts = (
        Counter(text[start : start + window_size])
        for start in range(len(text) - window_size + 1)
    )
    expected = [
        -sum(n / window_size * math.log2(n / window_size) for n in c.values())
        for c in window_counts
    ]
    assert list(sliding_entropy(text, window_size)) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("𝄞 PassWord = 'twelve.chars'", [("assign", 14, 26)]),
        ("password=eleven.char", []),
        ("token=token: long-enough-value", []),
        ("toKen=long-enough-value", []),
        ("apikey:" + "ab" * 8, [("assign", 7, 23), ("hex", 7, 23)]),
        ("xAKIA" + "Z" * 14, [("access", 1, 19)]),
        ("AKIA" + "Z" * 13 + " " + "f" * 15, []),
        ("AKIA" + "1" * 16, [("access", 0, 20), ("hex", 4, 20)]),
    ],
)
def test_detects_known_patterns(text, spans):
    assert scan(text) == spans


@pytest.mark.parametrize(
    ("kind", "alphabet"),
    [
        ("entropy_base64", BASE64_ALPHABET),
        ("entropy_hex", "0123456789ABCDEF"),
        ("entropy_base32", string.ascii_uppercase + "234567"),
    ],
)
def test_detects_unlabeled_random_keys(kind, alphabet):
    results = [scan(f"use {random_key(seed, alphabet)} here") for seed in range(300)]
    assert sum(bool(spans) for spans in results) >= 294
    assert sum(spans == [(kind, 4, 44)] for spans in results) >= 270


@pytest.mark.parametrize(("length", "least"), [(20, 950), (40, 990)])
@pytest.mark.parametrize("digits", ["", string.digits])
@pytest.mark.parametrize(
    "letters", [string.ascii_letters, string.ascii_lowercase, string.ascii_uppercase]
)
def test_detects_short_and_letter_only_keys(letters, digits, length, least):
    keys = (random_key(seed, letters + digits, length) for seed in range(1000))
    assert sum(bool(scan(f"use {key} here")) for key in keys) >= least


def test_long_numbers_are_not_flagged_as_high_entropy():
    spans = scan(" ".join(random_key(seed, string.digits, 60) for seed in range(300)))
    assert {kind for kind, _, _ in spans} == {"hex"}


def test_sliding_window_detects_key_inside_low_entropy_string():
    ((_, start, end),) = scan("x" * 500 + random_key(1) + "x" * 500)
    assert 490 <= start <= 500 and 540 <= end <= 550


def test_prose_and_identifiers_are_not_flagged():
    identifiers = [
        "Donaudampfschifffahrtsgesellschaftskapitaen",
        "usr/local/share/python3/site-packages/quickly_jumping",
        "AbstractSingletonProxyFactoryBean",
        "getElementsByTagNameWithinFrame",
        "wiki/List_of_Olympic_Games_by_Host_City_2024",
    ]
    assert (
        scan(
            f"{generate_text(1, 50_000)} {generate_text(2, 500).replace(' ', '')} {' '.join(identifiers)}"
        )
        == []
    )


def test_allow_list_suppresses_entropy_matches_but_not_known_patterns():
    key = random_key(3)
    for allowed_text in (
        f"sha384-{key}",
        f"data:image/png;base64,{key * 9}",
        f"{key}EXAMPLE{key * 3}",
    ):
        assert scan(allowed_text) == [] and SecretScanner(allow_list=()).scan(
            allowed_text
        )
    assert scan("data:image/png;base64," + f"{key}{'A' * 99}" * 3) == []
    assert scan(f"secret={key}EXAMPLE") == [("assign", 7, 54)]


def test_placeholder_in_variable_name_does_not_suppress_value():
    assert scan(f"example_app_key={random_key(3, length=32)}") == [
        ("entropy_base64", 16, 48)
    ]


def test_report_matches_regex_reference_on_edge_case_and_duplicate_rows(
    frame, spark, tmp_path
):
    keywords = "password|passwd|secret|token|api_?key"
    patterns = {
        "assign": (rf"(?ai)(?:{keywords})[\"']? *[:=] *[\"']?([\w+/.=-]+)", 12),
        "access": ("(AKIA[A-Z0-9]+)", 18),
        "hex": ("([0-9a-f]+)", 16),
    }
    rng = random.Random(0)
    fragments = [
        "𝄞 ",
        "Token",
        "api_key'",
        " = ",
        ":",
        "AKIA",
        "0" * 9,
        "f3" * 4,
        "Z" * 7,
    ]
    fragments.append(random_key(5))
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n)) for n in range(200)),
    ]
    rows = [*enumerate(texts), (len(texts) - 1, texts[-1]), (None, texts[-2])]
    docs = frame(DOCS_SCHEMA, rows).withColumns(
        {name: F.lit(0) for name in (*COLLIDING_COLUMN_NAMES, "found", "spans")}
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    def format_spans(spans):
        return ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda s: s[1])
        )

    expected = Counter()
    for doc_id, text in rows:
        pattern_spans = [
            (kind, *match.span())
            for kind, (pattern, min_length) in patterns.items()
            for match in re.finditer(pattern, text or "")
            if len(match[1]) >= min_length
        ]
        entropy_spans = [span for span in scan(text or "") if span[0] not in patterns]
        counts = (sum(span[0] == kind for span in pattern_spans) for kind in patterns)
        digest = hashlib.sha256(format_spans(pattern_spans).encode()).hexdigest()
        expected[
            doc_id, *counts, digest, format_spans(pattern_spans + entropy_spans)
        ] += 1
    assert all(any(row[column_index] for row in expected) for column_index in (1, 2, 3))
    assert (
        Counter(collect_sorted_rows(queries.secret_spans(spark, str(tmp_path))))
        == expected
    )


def test_report_assignment_span_starts_at_keyword(frame, spark, tmp_path):
    texts = [
        "𝄞 PassWord = 'twelve.chars'",
        f"{'0' * 16}api_key:{'ab' * 8}",
        "token = eleven.char",
    ]
    frame(DOCS_SCHEMA, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (1, 0, 0, "assign:2:26"),
        (1, 0, 2, "hex:0:17,assign:16:40,hex:24:40"),
        (0, 0, 0, ""),
    ]
    assert collect_sorted_rows(queries.secret_spans(spark, str(tmp_path))) == [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (*counts, spans) in enumerate(expected)
    ]


def test_redaction_replaces_all_secrets_and_preserves_other_text(frame):
    secret_text = f"é token={'ab' * 8} and {random_key(4)}."
    docs = frame(
        DOCS_SCHEMA,
        list(
            enumerate(
                [
                    secret_text,
                    f"{generate_text(1, 200_000)} {secret_text}",
                    *EDGE_CASE_TEXTS,
                ]
            )
        ),
    )
    scanner = SecretScanner()
    redacted_text = "é token=[SECRET] and [SECRET]."
    redacted_df = docs.withColumn("text", scanner.redacted())
    expected = [
        redacted_text,
        f"{generate_text(1, 200_000)} {redacted_text}",
        *(text or "" for text in EDGE_CASE_TEXTS),
    ]
    assert collect_sorted_rows(redacted_df) == list(enumerate(expected))
    assert not any(spans for (spans,) in redacted_df.select(scanner.spans()).collect())
    assert docs.limit(0).select(scanner.spans()).collect() == []
