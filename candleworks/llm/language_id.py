"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A text is tokenized into lowercased runs of letters and combining marks, each padded with a space at
both ends. Its n-grams are the substrings of those tokens, excluding a lone space. A *profile* lists
the most frequent n-grams, with ties in code point order. The out-of-place distance from a
document's profile to a language's is the sum of the rank differences of the document's n-grams; a
missing n-gram incurs a penalty equal to the maximum length of a language profile.

Language profiles are trained on the full text of every labelled document. Only n-gram counts are
shuffled, after map-side aggregation, and documents are classified without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleworks.llm.tallies import dense_ranks, sort_rows, count_by_key
from candleworks.llm.text import (
    map_texts,
    matches,
    lengths_to_offsets,
    concat_ranges,
    iter_text_chunks,
    sanitize_text,
)
from candleworks.scratch import materialize_as_parquet

# The ISO 639 code for a language that can't be determined.
UNDETERMINED = "und"

# Maximum number of n-grams across all profiles, which are broadcast at about 30 bytes each.
MAX_PROFILE_ROWS = 2_000_000

# Every byte of text starts several n-grams, so chunks are kept small.
_CHUNK_BYTES = 1 << 19

# A task flushes its partial counts to the shuffle once it has buffered this many.
_COUNTS_PER_FLUSH = 1_000_000

# Hash buckets for the first stage of top-k ranking, so no task gets all of a language's n-grams.
_HEATS = 64

_VERDICT = "struct<lang: string, score: double, distance: double>"


class _NgramCounts(NamedTuple):
    """Counts per (``group``, ``gram``); ``gram`` indexes the sorted vocabulary ``spellings``."""

    spellings: pa.Array
    group: np.ndarray
    gram: np.ndarray
    count: np.ndarray


def _encode_characters(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode space-padded texts into (alphabet, character ids, padded lengths)."""
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points, indices = dense_ranks(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    )
    lowercased = pc.utf8_lower(pa.array(map(chr, code_points), pa.large_string()))
    normalized = pc.replace_substring_regex(
        lowercased, r"[^\pL\pM]", " "
    ).dictionary_encode()
    lengths = np.fromiter(map(len, padded), np.int64)
    return (
        normalized.dictionary,
        normalized.indices.to_numpy().astype(np.int64).take(indices),
        lengths,
    )


def _count_ngrams(texts: pa.Array, group_ids: np.ndarray, longest: int) -> _NgramCounts:
    """Count n-grams per group of texts.

    Each n-gram is encoded as a (prefix id, last character id) pair, so that strings are built only
    for distinct n-grams. N-grams that cross a token boundary are dropped after counting.
    """
    alphabet, char_ids, lengths = _encode_characters(texts)
    groups = np.repeat(group_ids, lengths)
    separator = pa.scalar("", alphabet.type)
    grams = alphabet
    gram_ids = char_ids
    vocabulary = []
    counts = []
    for prefix_length in range(longest):
        if prefix_length:
            pairs, gram_ids = dense_ranks(
                gram_ids[:-1] * len(alphabet) + char_ids[prefix_length:]
            )
            prefix_ids, last_char_ids = np.divmod(pairs, len(alphabet))
            grams = pc.binary_join_element_wise(
                grams.take(prefix_ids), alphabet.take(last_char_ids), separator
            )
        group, gram, count = count_by_key(groups[prefix_length:], gram_ids)
        valid_idx = np.flatnonzero(matches(grams, "^ ?[^ ]+ ?$").take(gram))
        counts.append(
            (
                group.take(valid_idx),
                gram.take(valid_idx) + sum(map(len, vocabulary)),
                count[valid_idx],
            )
        )
        vocabulary.append(grams)
    vocabulary, (group, gram, count) = pa.concat_arrays(vocabulary), map(
        np.hstack, zip(*counts)
    )
    order = pc.sort_indices(vocabulary).to_numpy()
    return _NgramCounts(
        vocabulary.take(order), group, np.argsort(order).take(gram), count
    )


class _Postings:
    """Inverted index from each profile n-gram to its languages and its rank in each."""

    def __init__(self, profiles: pa.Table):
        profiles = profiles.sort_by("gram")
        self.languages = profiles["lang"].unique().sort()
        gram_counts = profiles["gram"].cast(pa.large_string()).value_counts()
        self.grams = gram_counts.field("values")
        # Append an empty posting list for out-of-vocabulary n-grams.
        self.sizes = np.append(gram_counts.field("counts").to_numpy(), 0)
        self.starts = lengths_to_offsets(self.sizes)
        self.language = pc.index_in(profiles["lang"], self.languages).to_numpy()
        self.rank = profiles["rank"].to_numpy()


@dataclass(frozen=True)
class RankProfiles:
    """Trains and applies rank-order profiles of n-grams of up to ``longest`` characters.

    A document profile keeps the top ``document_size`` n-grams and a language profile the top
    ``language_size``. The longer language profile lets a short text's rarer n-grams contribute too.
    """

    longest: int = 3
    document_size: int = 300
    language_size: int = 2000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 0 < self.document_size <= self.language_size:
            raise ValueError(
                "Sizes must be positive, and a language's at least a document's."
            )

    def learn(self, docs: DataFrame, label: Column | str = "lang") -> DataFrame:
        """Build a profile per ``label``, as rows of ``lang``, 0-based ``rank``, ``gram`` and ``n``.

        Every row is counted, including duplicates. Rows without a label or without letters are
        ignored, so a language that has only such rows gets no profile.
        """
        labelled = docs.select(sanitize_text(), label).toDF("text", "lang").dropna()
        counts = (
            labelled.withColumn("lang", F.col("lang").cast("string"))
            .mapInArrow(self._task_counts, "lang string, gram string, n bigint")
            .groupBy("lang", "gram")
            .agg(F.sum("n").alias("n"))
        )
        for partition_cols in (
            ["lang", F.pmod(F.hash("gram"), F.lit(_HEATS))],
            ["lang"],
        ):
            window = Window.partitionBy(*partition_cols).orderBy(F.desc("n"), "gram")
            ranked = counts.withColumn("rank", F.row_number().over(window) - 1)
            counts = ranked.filter(F.col("rank") < self.language_size)
        return materialize_as_parquet(counts.select("lang", "rank", "gram", "n"))

    def identify(self, profiles: DataFrame, text: Column | str = "text") -> Column:
        """Predict the language of ``text``, as a struct of ``lang``, ``score`` and ``distance``.

        The distance to the nearest language is normalized by the maximum possible, so a value near
        1 suggests a language without a profile. The score is a confidence from 0 to 1: a language's
        weight halves for each missing-n-gram penalty's worth of distance. Ties are broken by name.
        The result is ``und`` with score 0 and distance 1 if the text is null or has no letters, or
        if there are no profiles. Raises ``ValueError`` if ``profiles`` has more than
        ``MAX_PROFILE_ROWS`` rows.
        """
        table = (
            profiles.select("lang", "rank", "gram")
            .limit(MAX_PROFILE_ROWS + 1)
            .toArrow()
        )
        if len(table) > MAX_PROFILE_ROWS:
            raise ValueError("These are too many languages for profiles of this size.")
        broadcast_postings = profiles.sparkSession.sparkContext.broadcast(
            _Postings(table)
        )
        return map_texts(
            lambda texts: self._verdicts(texts, broadcast_postings.value),
            _VERDICT,
            text,
            _CHUNK_BYTES,
        )

    def _task_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
            grouped = pa.concat_tables(tables).group_by(
                ["lang", "gram"], use_threads=False
            )
            return (
                grouped.aggregate([("n", "sum")])
                .rename_columns({"n_sum": "n"})
                .to_batches()
            )

        partial_counts: list[pa.Table] = []
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            labels = chunk["lang"].dictionary_encode()
            counts = _count_ngrams(
                chunk["text"], labels.indices.to_numpy(), self.longest
            )
            langs = labels.dictionary.take(counts.group)
            grams = counts.spellings.take(counts.gram).cast(langs.type)
            partial_counts.append(
                pa.table({"lang": langs, "gram": grams, "n": counts.count})
            )
            if sum(map(len, partial_counts)) >= _COUNTS_PER_FLUSH:
                yield from merge_counts(partial_counts)
                partial_counts = []
        if partial_counts:
            yield from merge_counts(partial_counts)

    def _distances(
        self, counts: _NgramCounts, n_texts: int, postings: _Postings
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text-by-language distance matrix and each text's maximum possible distance."""
        n_languages = len(postings.languages)
        rarity = counts.count.max(initial=0) - counts.count
        _, _, grams = sort_rows(counts.group, rarity, counts.gram)
        n_distinct = np.bincount(counts.group, minlength=n_texts)
        profile_sizes = n_distinct.clip(max=self.document_size)
        top_grams = grams[
            concat_ranges(lengths_to_offsets(n_distinct)[:-1], profile_sizes)
        ]
        text_idx = np.repeat(np.arange(n_texts), profile_sizes)
        rank = concat_ranges(0 * profile_sizes, profile_sizes)

        vocab_to_list_idx = pc.index_in(counts.spellings, postings.grams).fill_null(
            len(postings.grams)
        )
        list_idx = vocab_to_list_idx.to_numpy()[top_grams]
        list_sizes = postings.sizes[list_idx]
        posting_idx = concat_ranges(postings.starts[list_idx], list_sizes)
        match_scores = self.language_size - np.abs(
            np.repeat(rank, list_sizes) - postings.rank[posting_idx]
        )
        flat_idx = (
            np.repeat(text_idx, list_sizes) * n_languages
            + postings.language[posting_idx]
        )
        similarities = np.bincount(
            flat_idx, match_scores, n_texts * n_languages
        ).reshape(n_texts, n_languages)
        max_distances = profile_sizes * self.language_size
        return max_distances[:, None] - similarities, max_distances

    def _verdicts(self, texts: pa.Array, postings: _Postings) -> pa.StructArray:
        field_names = ["lang", "score", "distance"]
        (undetermined,) = pa.StructArray.from_arrays(
            [[UNDETERMINED], [0.0], [1.0]], field_names
        )
        if not len(postings.languages):
            return pa.repeat(undetermined, len(texts))
        counts = _count_ngrams(texts, np.arange(len(texts)), self.longest)
        distances, max_distances = self._distances(counts, len(texts), postings)
        min_distances = distances.min(axis=1)
        weights = np.exp2((min_distances[:, None] - distances) / self.language_size)
        nearest_langs = postings.languages.take(distances.argmin(axis=1)).cast(
            pa.string()
        )
        fields = [
            nearest_langs,
            1 / weights.sum(axis=1),
            min_distances / max_distances.clip(1),
        ]
        predictions = pa.StructArray.from_arrays(fields, field_names)
        return pc.if_else(matches(texts, r"\pL"), predictions, undetermined)
