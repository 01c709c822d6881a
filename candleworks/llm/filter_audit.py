"""Measure how corpus filters overlap, and what each one removes under every filter ordering.

Each filter is evaluated once per document. Documents are then counted by the combination of
filters that they fail, and the funnel for any ordering is derived from that small aggregate.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.functions.columns import as_column
from candleworks.operators.key_sets import KeySet
from candleworks.scratch import materialize_as_parquet
from candleworks.session import get_parallelism

# This many filters have 40,320 permutations, the most that a report can reasonably list.
MAX_FILTERS = 8

# Approximate size of each salt bucket when the duplicates of one text are split across tasks.
_PIECE_BYTES = 4 << 20


def _text_hash(text: Column) -> Column:
    return F.xxhash64(text)


def _find_duplicates(rows: DataFrame, hashes: DataFrame) -> DataFrame:
    """Return the ``rows`` whose ``text`` also occurs in a row with a smaller ``doc_id``.

    ``hashes`` has every row's ``hash`` and ``size``, so that only texts with a duplicate hash are
    shuffled. Comparing against the minimum id is sufficient, so the right side of the semi join
    keeps only that id and each row has at most one match. The most skewed hashes, at most one per
    task, are salted.
    """
    parallelism = get_parallelism(rows.sparkSession)
    hash_stats = hashes.groupBy("hash").agg(
        F.count("*").alias("n"), F.sum("size").alias("size")
    )
    duplicate_hashes = KeySet(hash_stats.filter("n > 1").drop("n"), ["hash"])
    skewed_hashes = (
        duplicate_hashes.table.filter(F.col("size") > _PIECE_BYTES)
        .orderBy(F.desc("size"), "hash")
        .limit(parallelism)
        .selectExpr(
            "hash", f"least(size div {_PIECE_BYTES} + 1, {parallelism}) AS pieces"
        )
    )
    candidates = (
        duplicate_hashes.sift(rows)
        .join(F.broadcast(skewed_hashes), "hash", "left")
        .fillna(1, "pieces")
    )
    candidates = materialize_as_parquet(candidates)
    salted = candidates.withColumn("salt", F.expr("pmod(xxhash64(doc_id), pieces)"))
    min_ids = (
        candidates.groupBy("hash", "text", "pieces")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("salt", F.expr("explode(sequence(0, pieces - 1))"))
    )
    join_condition = F.expr(
        "other.hash = own.hash AND other.salt = own.salt AND other.text = own.text"
        " AND other.doc_id < own.doc_id"
    )
    other = min_ids.hint("merge").alias("other")
    return salted.alias("own").join(other, join_condition, "left_semi")


@dataclass(frozen=True)
class FilterAudit:
    """Audits named ``filters``, each a condition that is true for the documents that fail it.

    An additional deduplication filter, named by ``copies``, fails a document whose text also occurs
    under a smaller ``doc_id``, even if that document is itself filtered out. A null condition
    passes, and a null text equals the empty string. Every row is a document: rows with equal ids
    are not duplicates of each other, and a null id is neither smaller nor greater than any other.
    """

    filters: Mapping[str, Column]
    copies: str = "copy"

    def __post_init__(self) -> None:
        if self.copies in self.filters or len(self.names) > MAX_FILTERS:
            raise ValueError(
                f"An audit takes up to {MAX_FILTERS} filters with different names."
            )

    @property
    def names(self) -> list[str]:
        """All filter names in bitmask order, least significant bit first."""
        return [*self.filters, self.copies]

    def failures(self, docs: DataFrame, part: Column | str) -> DataFrame:
        """Return each document's ``doc_id``, ``part`` and bitmask of ``failed`` filters.

        A null ``part`` becomes the empty string. Rows that are equal in these columns and in their
        text are collapsed into one, with their count in ``n_rows``.
        """
        text = F.coalesce("text", F.lit(""))
        failure_bits = (
            F.when(condition, 1 << i).otherwise(0)
            for i, condition in enumerate(self.filters.values())
        )
        rows = docs.select(
            "doc_id",
            F.coalesce(as_column(part).cast("string"), F.lit("")).alias("part"),
            _text_hash(text).alias("hash"),
            sum(failure_bits, F.lit(0)).alias("failed_alone"),
            (F.octet_length(text).cast("bigint") + 64).alias("size"),
            text.alias("text"),
        )
        filter_results = materialize_as_parquet(rows.drop("text"))
        duplicates = _find_duplicates(
            rows.filter("doc_id IS NOT NULL").drop("size"), filter_results
        )
        key_cols = ["doc_id", "part", "hash", "failed_alone"]
        flags = filter_results.selectExpr(
            *key_cols, "failed_alone AS bits", "1 AS n"
        ).union(
            duplicates.selectExpr(
                *key_cols, f"{1 << len(self.filters)} AS bits", "0 AS n"
            )
        )
        aggregates = F.expr("bit_or(bits) AS failed"), F.expr("sum(n) AS n_rows")
        return flags.groupBy(*key_cols).agg(*aggregates).drop("hash", "failed_alone")

    def combinations(
        self,
        docs: DataFrame,
        part: Column | str,
        labels: DataFrame | None = None,
        **categories: Column,
    ) -> DataFrame:
        """Count documents (``n_docs``) per ``part`` and combination of ``failed`` filters.

        The ``n_of_kind`` struct has a count for each of the ``categories``, which are conditions on
        ``labels``. A document is in a category if any label row with its ``doc_id`` meets the
        condition.
        """
        failures_df = self.failures(docs, part)
        if categories:
            category_flags = (
                F.bool_or(condition).alias(name)
                for name, condition in categories.items()
            )
            doc_categories = labels.groupBy("doc_id").agg(
                F.struct(*category_flags).alias("kind")
            )
            failures_df = failures_df.join(
                doc_categories.hint("merge"), "doc_id", "left"
            )
        category_counts = (
            F.expr(f"sum(if(kind.`{name}`, n_rows, 0)) AS `{name}`")
            for name in categories
        )
        return failures_df.groupBy("part", "failed").agg(
            F.sum("n_rows").alias("n_docs"),
            F.struct(*category_counts).alias("n_of_kind"),
        )

    def funnels(
        self, combinations: DataFrame, orders: Iterable[Sequence[str]] | None = None
    ) -> DataFrame:
        """Return funnel metrics per ``part``, ``filter_order`` and 1-based ``step``.

        ``orders`` defaults to all permutations. ``kept`` counts the documents left after the step's
        ``filter``, ``removed`` those it drops, and ``<category>_lost`` those it drops per category.
        ``redundant`` documents fail the filter but were dropped earlier, and ``unique_fails`` fail
        no other filter. ``shapley`` is the filter's removals summed over all permutations; each of
        a document's failed filters comes first in an equal share of them.
        """

        def sum_if(name: str, condition: str, count: str = "n_docs") -> Column:
            return F.expr(f"sum(if({condition}, {count}, 0))").alias(name)

        fails_filter = "failed & own != 0"
        removed_earlier = "failed & earlier != 0"
        removed_at_step = f"{fails_filter} AND NOT {removed_earlier}"
        shapley_share = (
            f"n_docs * ({math.factorial(len(self.names))} div bit_count(failed))"
        )
        categories = combinations.schema["n_of_kind"].dataType.names
        return (
            self._in_steps(
                combinations, permutations(self.names) if orders is None else orders
            )
            .groupBy("part", "filter_order", "step", "filter")
            .agg(
                sum_if("kept", "failed & (earlier | own) = 0"),
                sum_if("removed", removed_at_step),
                sum_if("redundant", f"{fails_filter} AND {removed_earlier}"),
                sum_if("unique_fails", "failed = own"),
                *(
                    sum_if(
                        f"{category}_lost", removed_at_step, f"n_of_kind.`{category}`"
                    )
                    for category in categories
                ),
                sum_if("shapley", fails_filter, shapley_share),
            )
        )

    def _in_steps(
        self, combinations: DataFrame, orders: Iterable[Sequence[str]]
    ) -> DataFrame:
        """Explode rows by order and step, adding the ``own`` and ``earlier`` filter bitmasks."""
        # Encode each order as a string of its filters' bit positions to keep the query plan small.
        encoded_orders = {
            "".join(str(self.names.index(name)) for name in order) for order in orders
        }
        digits = F.explode(F.split(F.lit(" ".join(sorted(encoded_orders))), " "))
        bit_positions_sql = "cast(regexp_extract_all(digits, '.', 0) AS array<int>)"
        earlier_mask_sql = "aggregate(slice(bits, 1, place), 0, (mask, one) -> mask | shiftleft(1, one))"
        return (
            combinations.withColumn("digits", digits)
            .withColumn("bits", F.expr(bit_positions_sql))
            .withColumn(
                "filter_order", F.transform("bits", lambda bit: F.lit(self.names)[bit])
            )
            .selectExpr("*", "posexplode(filter_order) AS (place, filter)")
            .selectExpr("*", "place + 1 AS step", "shiftleft(1, bits[place]) AS own")
            .withColumn("earlier", F.expr(earlier_mask_sql))
        )
