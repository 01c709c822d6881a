"""Sketch-based similarity of each document to the next one by ID and to an edited version of itself."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleworks.llm.fingerprints import ScaledSketch
from candleworks.session import get_parallelism


def _count_bounds_at_most_id(bounds: list[int]) -> Column:
    bounds_col = F.from_json(F.lit(str(bounds)), "array<bigint>")
    return F.size(F.filter(bounds_col, lambda bound: bound <= F.col("doc_id")))


def _partition_by_id_range(docs: DataFrame) -> DataFrame:
    """Range-partition rows by ID into one ``block`` per task, with null IDs in the last block.

    Each block's first row is replicated to the end of the previous block and flagged ``is_guest``.
    """
    n_tasks = get_parallelism(docs.sparkSession)
    (quantiles,) = docs.agg(
        F.percentile_approx("doc_id", [i / n_tasks for i in range(n_tasks)])
    ).first()
    by_id_range = docs.filter("doc_id IS NOT NULL").groupBy(
        _count_bounds_at_most_id(quantiles or [])
    )
    lower_bounds = sorted(
        row[1] for row in by_id_range.agg(F.min("doc_id")).collect()
    ) or [0]
    n_blocks = F.lit(len(lower_bounds))
    replica_flags = F.when(
        F.col("doc_id").isin(lower_bounds), F.lit([False, True])
    ).otherwise(F.lit([False]))
    return (
        docs.withColumn("is_guest", F.explode(replica_flags))
        .withColumn(
            "block",
            F.pmod(
                _count_bounds_at_most_id(lower_bounds) - F.expr("1 + int(is_guest)"),
                n_blocks,
            ),
        )
        .repartitionById(len(lower_bounds), "block")
    )


def with_next_document(docs: DataFrame, sketch: ScaledSketch) -> DataFrame:
    """Return ``doc_id``, ``text``, its sketch (``own``) and the ``next`` document's text and sketch.

    Documents are ordered by ID with nulls last, then by text, and the last wraps around to the first.
    Null text is treated as empty, other columns are ignored, and each text is shuffled and sketched once.
    """
    block_window = Window.partitionBy("block").orderBy(
        "is_guest", F.asc_nulls_last("doc_id"), "text"
    )
    return (
        _partition_by_id_range(docs.selectExpr("doc_id", "coalesce(text, '') AS text"))
        .withColumn("own", sketch.of("text"))
        .withColumn("next", F.lead(F.struct("text", "own")).over(block_window))
        .filter("NOT is_guest")
        .select("doc_id", "text", "own", "next")
    )


def similarity_report(
    docs_with_next: DataFrame, edited_text: Column, sketch: ScaledSketch
) -> DataFrame:
    """Compare each row from :func:`with_next_document` with its ``edited_text`` and the next document.

    ``near_edited`` and ``near_next`` estimate Jaccard similarity. ``contained_in_edited`` estimates
    the fraction of the original shingles that remain after the edit.
    """
    edited_df = docs_with_next.withColumn("edited", edited_text).withColumn(
        "of_edited", sketch.of("edited")
    )
    return edited_df.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        sketch.to_text("own").alias("fingerprint"),
        sketch.to_text("of_edited").alias("edited_fingerprint"),
        sketch.resemblance("own", "of_edited").alias("near_edited"),
        sketch.resemblance("own", F.expr("coalesce(next.own, array())")).alias(
            "near_next"
        ),
        sketch.containment("own", "of_edited").alias("contained_in_edited"),
    )
