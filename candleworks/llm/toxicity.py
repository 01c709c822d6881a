"""Score toxicity with gradient-boosted trees over dense text features and isotonic calibration.

Scores depend only on the text. Apart from a small English seed list, the lexicon is learned from
the labelled examples, so it covers the languages and slang they contain. It retains every term with
a nonzero weight. If its measured size is too large to broadcast, each text is instead joined to the
entries for its own terms.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.llm.tallies import count_by_key
from candleworks.llm.text import Words, iter_text_chunks, sanitize_text
from candleworks.llm.toxicity_features import Lexicon, dense_features, terms_by_kind
from candleworks.operators.joins import salted_join
from candleworks.operators.key_sets import KeySet
from candleworks.scratch import materialize_as_parquet

# Training features use an out-of-fold lexicon to prevent target leakage. Otherwise every rare word
# in a toxic example would look toxic, and the trees would rely too heavily on the lexicon.
_NUM_FOLDS = 10

# The folds held out from tree training for calibration.
_CALIBRATION_FILTER = "fold < 3"

# Assumed rate at which a toxic term's occurrences are in toxic texts, and the prior probability
# that a term is toxic.
_TERM_PURITY, _TERM_PRIOR = 0.9, 0.003

# Terms whose log-odds of being toxic are at or below this threshold get zero weight.
_NEGLIGIBLE_LOG_ODDS = -3

_TERM_KEY_COLUMNS = ["kind", "term"]


@dataclass(frozen=True)
class ToxicityModel:
    """Model fitted by :func:`fit_toxicity`. Without trees, every text scores ``base_rate``."""

    base_rate: float
    lexicon: KeySet | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the toxicity probability ``score`` per row, including duplicates.

        Texts are never truncated, and null text is treated as empty. Other columns are ignored.
        """
        if self.trees is None:
            return docs.select("doc_id", F.lit(self.base_rate).alias("score"))
        texts_df = docs.select(
            "doc_id", sanitize_text().alias("text"), F.lit(_NUM_FOLDS).alias("fold")
        )
        features_df = _with_features(texts_df, self.lexicon)
        scored_df = self.trees.transform(
            features_df.withColumn("features", array_to_vector("features"))
        )
        return self.calibration.transform(scored_df).select("doc_id", "score")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000, n_trees: int = 25
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` hash-sampled ids of ``labels`` (``doc_id``, ``toxic``).

    Null ids and labels are dropped, and an id with conflicting labels is treated as toxic. Unless
    both classes are present, the model predicts the base rate for every text, or 0 if there are no
    examples. About 30% of the examples are held out for calibration. If either split would lack a
    class, all examples are used for both training and calibration, making scores overconfident.
    """
    grouped_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    sampled_df = materialize_as_parquet(
        grouped_labels.agg(
            F.max(F.col("toxic").cast("boolean").cast("int")).alias("label")
        )
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples_df = (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(F.broadcast(sampled_df), "doc_id")
        .select(
            "doc_id",
            "text",
            "label",
            F.pmod(F.hash("text"), F.lit(_NUM_FOLDS)).alias("fold"),
        )
    )
    class_counts = (
        examples_df.groupBy("label", F.expr(_CALIBRATION_FILTER)).count().collect()
    )
    base_rate = sum(row["count"] * row["label"] for row in class_counts) / max(
        sum(row["count"] for row in class_counts), 1
    )
    if base_rate in (0, 1):
        return ToxicityModel(base_rate)

    lexicon = _fit_lexicon(examples_df, base_rate)
    features_df = _build_feature_table(examples_df, lexicon)
    can_hold_out = len(class_counts) == 4
    trees = GBTClassifier(
        maxIter=n_trees,
        maxDepth=3,
        stepSize=0.2,
        maxBins=64,
        checkpointInterval=-1,
        seed=0,
    ).fit(
        features_df.filter(f"NOT ({_CALIBRATION_FILTER})")
        if can_hold_out
        else features_df
    )
    calibration = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    ).fit(
        trees.transform(
            features_df.filter(_CALIBRATION_FILTER) if can_hold_out else features_df
        )
    )
    return ToxicityModel(base_rate, lexicon, trees, calibration)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _to_lexicon(entries: pa.StructArray) -> Lexicon:
    kinds, terms, weights = entries.flatten()
    return Lexicon(
        kinds.to_numpy(),
        terms,
        weights.flatten().to_numpy().reshape(-1, _NUM_FOLDS + 1).T,
    )


def _extract_terms(
    texts: pa.Array,
) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Yield each term kind with its distinct terms and distinct (term index, text index) pairs."""
    words = Words(texts)
    for kind, terms in enumerate(terms_by_kind(words.vocabulary)):
        encoded = terms.dictionary_encode()
        term_idx, text_idx, _ = count_by_key(
            encoded.indices.to_numpy()[words.codes], words.text_index()
        )
        yield kind, encoded.dictionary, term_idx, text_idx


def _join_lexicon_entries(texts_df: DataFrame, lexicon: KeySet) -> DataFrame:
    """Add the lexicon ``entries`` for each text's terms, salting frequent terms to avoid skew."""

    def explode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            for kind, terms, term_idx, text_idx in _extract_terms(chunk["text"]):
                columns = {
                    "kind": np.full(len(term_idx), kind),
                    "term": terms.take(term_idx),
                }
                yield pa.record_batch(columns | {"key": chunk["key"].take(text_idx)})

    keyed_df = texts_df.withColumn("key", F.xxhash64("text"))
    terms_df = keyed_df.select("key", "text").mapInArrow(
        explode_terms, "kind long, term string, key long"
    )
    matched_df = salted_join(
        lexicon.sift(terms_df).distinct(),
        lexicon.table,
        _TERM_KEY_COLUMNS,
        spread_by="key",
    )
    entries_df = matched_df.groupBy("key").agg(
        F.collect_list(F.struct(*_TERM_KEY_COLUMNS, "weights")).alias("entries")
    )
    return salted_join(keyed_df, entries_df, ["key"], spread_by="doc_id", how="left")


def _with_features(texts_df: DataFrame, lexicon: KeySet) -> DataFrame:
    """Replace ``text`` with ``features``, using the out-of-fold weights for each row's ``fold``."""
    passthrough_schema = texts_df.drop("text").schema
    if lexicon.is_small:
        entries = lexicon.table.toArrow().to_struct_array().combine_chunks()
        broadcast = texts_df.sparkSession.sparkContext.broadcast(_to_lexicon(entries))
    else:
        broadcast, texts_df = None, _join_lexicon_entries(texts_df, lexicon)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            chunk_lexicon = (
                broadcast.value
                if broadcast
                else _to_lexicon(chunk["entries"].flatten())
            )
            matrix = dense_features(
                chunk["text"], chunk_lexicon, chunk["fold"].to_numpy()
            )
            yield chunk.select(passthrough_schema.names).append_column(
                "features", _matrix_to_list_array(matrix)
            )

    return texts_df.mapInArrow(
        extract_features, f"{passthrough_schema.toDDL()}, features array<double>"
    )


def _build_feature_table(examples_df: DataFrame, lexicon: KeySet) -> DataFrame:
    """Return the out-of-fold ``features``, ``label`` and ``fold`` of each distinct example."""
    features_df = _with_features(examples_df, lexicon).drop("doc_id")
    # Tree training scans this bounded table about 100 times, so use few, deterministic partitions.
    sorted_df = (
        features_df.distinct()
        .repartition(2, "features")
        .sortWithinPartitions(*features_df.columns)
    )
    return (
        materialize_as_parquet(sorted_df)
        .coalesce(2)
        .withColumn("features", array_to_vector("features"))
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency per chunk, with one column per (fold, label) cell."""
    for chunk in iter_text_chunks(batches):
        cell_ids = 2 * chunk["fold"].to_numpy() + chunk["label"].to_numpy()
        for kind, terms, term_idx, text_idx in _extract_terms(chunk["text"]):
            n_terms, n_cells = len(terms), 2 * _NUM_FOLDS
            counts = np.bincount(
                cell_ids[text_idx] * n_terms + term_idx, minlength=n_cells * n_terms
            )
            count_cols = {
                f"n{cell}": row
                for cell, row in enumerate(counts.reshape(n_cells, n_terms))
            }
            yield pa.record_batch(
                {"kind": np.full(n_terms, kind), "term": terms, **count_cols}
            )


def _fit_lexicon(examples_df: DataFrame, base_rate: float) -> KeySet:
    """Weight each term by the posterior probability that it is toxic, not independent of the label.

    ``weights`` holds one out-of-fold weight per fold, followed by the weight fitted on all folds.
    """
    purity = base_rate + (1 - base_rate) * _TERM_PURITY
    toxic_log_ratio = math.log(purity / base_rate)
    clean_log_ratio = math.log((1 - purity) / (1 - base_rate))
    count_cols = [f"n{cell}" for cell in range(2 * _NUM_FOLDS)]
    schema = ", ".join(
        ["kind long", "term string", *(f"{name} long" for name in count_cols)]
    )
    fold_cols = zip(count_cols[::2], count_cols[1::2])
    fold_log_ratios = [
        f"{clean} * {clean_log_ratio}D + {toxic} * {toxic_log_ratio}D"
        for clean, toxic in fold_cols
    ]
    log_odds = f"transform(array({', '.join(fold_log_ratios)}, 0D), left_out -> total - left_out)"
    weights = f"transform({log_odds}, odds -> if(odds > {_NEGLIGIBLE_LOG_ODDS}, 1 / (1 + exp(-odds)), 0))"
    weights_df = (
        examples_df.mapInArrow(_count_terms, schema)
        .groupBy(*_TERM_KEY_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .filter(f"term != '' AND {' + '.join(count_cols[1::2])} > 1")
        .withColumn(
            "total", F.expr(" + ".join(fold_log_ratios)) + math.log(_TERM_PRIOR)
        )
        .selectExpr(*_TERM_KEY_COLUMNS, f"{weights} AS weights")
    )
    return KeySet(weights_df.filter("array_max(weights) > 0"), _TERM_KEY_COLUMNS)
