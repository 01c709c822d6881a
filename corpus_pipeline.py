"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the
corpus tables. All but the last preserve the input columns, including any extra ones. Every column
is nullable, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.llm.decontamination import ContainmentSearch
from candleworks.llm.jaccard import JaccardJoin
from candleworks.llm.packing import SequencePacker
from candleworks.llm.quality import fit_quality
from candleworks.llm.queries import read_table
from candleworks.llm.secret_scan import SecretScanner
from candleworks.scratch import materialize_as_parquet


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on ``docs`` and drop rejected rows and null or empty texts."""
    return fit_quality(docs).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per cluster."""
    return JaccardJoin().one_of_each_group(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a ``benchmark`` item of five words or more.

    Shorter items match by chance, so they are only counted in a warning. Rows without words are kept.
    """
    return ContainmentSearch().clean(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` for the redacted rows.

    No rows are dropped. Rows without secrets, including those with null text, are unchanged.
    """
    redacted_text = F.when(F.col("text").isNotNull(), SecretScanner().redacted())
    column_updates = {"text": redacted_text}
    if "n_chars" in docs.columns:
        redacted_length = F.length(redacted_text).cast(docs.schema["n_chars"].dataType)
        column_updates["n_chars"] = F.when(
            redacted_text != F.col("text"), redacted_length
        ).otherwise(F.col("n_chars"))
    return docs.withColumns(column_updates)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents, returning one row per chunk with its ``ids`` and their CRC32."""
    return SequencePacker().pack(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
