"""Synthetic test texts and pure-Python reference implementations of text processing."""

import random
import re
import string

import duckdb
import pyarrow as pa

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    "key",
    "row",
    "row_key",
    "score",
    "digest",
    "size",
    "_salt",
    "ticket",
    "shard",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO\n",
    "\x00\x1c\x85 ",
    "É 𝄞 İ ß 日本語",
]

_SYLLABLES = "ba ke li mo nu ra se ti vo zu an er in ol ut".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    for start in range(0, n_words, 11):
        words[start] = words[start].capitalize()
        words[start - 1] += "."
    return " ".join(words)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return the text with random words replaced, deleted or duplicated."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[f"edit{rng.randrange(3)}"], [], [words[index]] * 2]
        )
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def shingles_of(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    """Return all shingles of ``width`` words, or a single shingle if there are fewer words."""
    words = split_words(text)
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in an in-process DuckDB with a view for each corpus table."""
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "labels", "pages", "conversations"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(sql).to_arrow_table()
