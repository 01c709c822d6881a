"""Find benchmark items inside training documents, using only built-in Spark functions.

An item of q shingles inside a document of n has a Jaccard similarity of only q / n, so no single
MinHash length suits all documents. As in LSH Ensemble (Zhu et al., 2016), documents are partitioned
by size, and each partition's upper bound determines its signature length. Items get one signature
per partition. A document and an item whose signatures agree in any position form a candidate pair,
which is then verified by exact shingle containment.

Signatures use one-permutation MinHash (Li et al., 2012): the hash range is split into bins, and
each bin keeps its minimum hash, so a long signature costs no more to compute than a short one.

Benchmarks repeat phrases like "which of the following", and every document with such a phrase would
be a candidate for every item with it. Common shingles are therefore excluded from an item's
signature, as long as a match must still share some of the remaining ones. If that guaranteed
overlap is too small for a short signature, as for an item of a few words, those shingles are looked
up directly, so that they don't increase the signature length of other items.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.llm.shingles import (
    SHINGLE_WORDS,
    bind_once,
    shingle_hashes,
    shingle_set,
)
from candleworks.operators.joins import LookupTable
from candleworks.scratch import materialize_as_parquet

_log = logging.getLogger(__name__)

# Size partition p holds sets of at most 2**p shingles. The last one covers the maximum array size.
_NUM_PARTITIONS = 32

# A shingle is common if it occurs in more than this many items.
_COMMON_ITEM_THRESHOLD = 4

# An item gets signatures if a match must share at least this many of its indexed shingles.
_MIN_SIGNATURE_SHINGLES = 6

# Sentinel partition for the bucket keys of shingles that are looked up directly.
_NO_SIGNATURE = -1


def _row_key() -> Column:
    """Build a key that distinguishes null or duplicate ids and avoids skew from duplicate texts."""
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))


def _document_shingles(widths: list[int]) -> Column:
    """Return the sorted, distinct shingle hashes of ``text`` across all given widths."""
    return F.sort_array(
        F.array_distinct(F.concat(*(shingle_hashes("text", n) for n in widths)))
    )


def _word_count() -> Column:
    return F.size(shingle_hashes("text", 1))


def _bucket_keys(hashes: Column, partition: Column) -> Column:
    return F.transform(hashes, lambda value: value.bitwiseXOR(partition.cast("bigint")))


@dataclass(frozen=True)
class ContainmentSearch:
    """Finds documents that contain at least a ``threshold`` fraction of an item's shingles.

    There are no false positives. The false negative probability is at most ``miss_rate``; that
    bound is for the shortest item exactly at the threshold, and it falls exponentially from there.
    Texts without words match nothing. An item shorter than ``width`` words is a single shingle, and
    matches every document that contains that exact word sequence. Duplicate items count once.
    Texts are never truncated, ids may be null, and an empty table matches nothing.
    """

    threshold: float = 0.8
    width: int = SHINGLE_WORDS
    miss_rate: float = 1e-3
    min_item_words: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("The threshold and the miss rate must be shares above 0.")

    def matches(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return one row per matching document and item; duplicate documents are reported once.

        ``items`` has ``item_id`` and ``text``. The result has ``doc_id``, ``item_id``,
        ``n_item_shingles``, ``n_shared`` and ``containment``.
        """
        matches_df = self._verified(docs, items)
        return matches_df.select(
            F.col("row_key.id").alias("doc_id"), *matches_df.columns[1:]
        )

    def clean(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Drop rows of ``docs`` that contain an item of at least ``min_item_words`` words.

        All columns are preserved. A shorter item, such as the answer "A", occurs in any corpus by
        chance, so it is ignored. :meth:`matches` still reports such items, :meth:`too_short` lists
        them, and their count is logged as a warning.
        """
        if n_short := self.too_short(items).count():
            _log.warning(
                "%d benchmark items are too short to remove documents for.", n_short
            )
        matches_df = self._verified(
            docs, items.filter(_word_count() >= self.min_item_words)
        )
        contaminated_keys = LookupTable(
            matches_df.select("row_key").distinct(), ["row_key"]
        )
        keyed_docs = docs.select(
            _row_key().alias("row_key"), F.struct("*").alias("row")
        )
        return contaminated_keys.attach_to(keyed_docs, None, "left_anti").select(
            "row.*"
        )

    def too_short(self, items: DataFrame) -> DataFrame:
        """Return the ``items`` that have words, but too few to be used by :meth:`clean`."""
        return items.filter(_word_count().between(1, self.min_item_words - 1))

    def bin_bits(self, partition: int, n_shared: int) -> int:
        """Return the base-2 logarithm of the signature length for one size partition.

        With ``load`` other hashes per bin, a shared shingle is its bin's minimum with probability
        (1 - exp(-load)) / load. A match is missed only if that fails for all ``n_shared`` of them.
        """
        for bits in range(1, 63):
            load = 2**partition / self.threshold / 2**bits
            if (1 + math.expm1(-load) / load) ** n_shared <= self.miss_rate:
                return bits
        return 63

    def _indexed(self, item_sets: DataFrame) -> DataFrame:
        """Return each item's ``size``, rarest ``shingles`` and required overlap ``n_shared``."""
        item_shingles = item_sets.selectExpr("item_key", "explode(shingles) AS shingle")
        common_shingles = (
            item_shingles.groupBy("shingle")
            .count()
            .filter(F.col("count") > _COMMON_ITEM_THRESHOLD)
        )
        max_missing_sql = (
            f"size(by_rarity) - greatest(floor({self.threshold}D * size(by_rarity)), 1)"
        )
        return materialize_as_parquet(
            LookupTable(common_shingles, ["shingle"])
            .attach_to(item_shingles, "item_key", "left")
            .groupBy("item_key")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(`count`, shingle))).shingle AS by_rarity"
                ),
                F.expr("count_if(`count` IS NULL) AS n_rare"),
            )
            .withColumn("n_spare", F.expr(max_missing_sql))
            .withColumn("n_kept", F.expr("int(greatest(n_rare, n_spare + 1))"))
            .selectExpr(
                "item_key",
                "size(by_rarity) AS size",
                "sort_array(slice(by_rarity, 1, n_kept)) AS shingles",
                "n_kept - n_spare AS n_shared",
            )
        )

    def _signature(self, n_shared: int) -> Column:
        """Return a bucket key per non-empty bin of sorted ``shingles``, given ``partition``."""
        shifts = F.lit(
            [64 - self.bin_bits(p, n_shared) for p in range(_NUM_PARTITIONS)]
        )

        def select_bin_minima(shift: Column) -> Column:
            def is_first_in_bin(value: Column, position: Column) -> Column:
                changed_bits = value.bitwiseXOR(F.get("shingles", position - 1))
                return (position == 0) | (
                    F.call_function("shiftright", changed_bits, shift) != 0
                )

            return F.filter("shingles", is_first_in_bin)

        return _bucket_keys(
            bind_once(shifts[F.col("partition")], select_bin_minima), F.col("partition")
        )

    def _candidates(
        self, docs: DataFrame, item_sets: DataFrame, widths: list[int]
    ) -> DataFrame:
        """Return the distinct (``row_key``, ``item_key``) pairs that share an LSH bucket."""
        items = self._indexed(item_sets)
        has_signature = F.col("n_shared") >= _MIN_SIGNATURE_SHINGLES
        min_shared, needs_direct_lookup = items.agg(
            F.min(F.when(has_signature, F.col("n_shared"))), F.bool_or(~has_signature)
        ).first()
        signature = (
            self._signature(min_shared)
            if min_shared
            else F.array().cast("array<bigint>")
        )
        direct_keys = _bucket_keys(F.col("shingles"), F.lit(_NO_SIGNATURE))

        # A text has at most one word for every two bytes, so higher partitions are empty.
        max_text_bytes = docs.agg(F.max(F.octet_length("text"))).first()[0] or 0
        max_partition = min(
            (len(widths) * (max_text_bytes // 2 + 1) - 1).bit_length(),
            _NUM_PARTITIONS - 1,
        )
        signature_buckets = (
            items.filter(has_signature)
            .withColumn(
                "partition", F.explode(F.sequence(F.lit(0), F.lit(max_partition)))
            )
            .filter(F.pow(2, "partition") / F.col("size") >= self.threshold)
            .select("item_key", F.explode(signature).alias("bucket"))
        )
        direct_buckets = items.filter(~has_signature).select(
            "item_key", F.explode(direct_keys)
        )
        index = LookupTable(signature_buckets.union(direct_buckets), ["bucket"])

        doc_sets = docs.select(
            _row_key().alias("row_key"), _document_shingles(widths).alias("shingles")
        ).withColumn(
            "partition", F.expr("int(ceil(log2(greatest(size(shingles), 1))))")
        )
        buckets = F.concat(signature, direct_keys) if needs_direct_lookup else signature
        hits = index.thin_out(
            doc_sets.select("row_key", F.explode(buckets).alias("bucket"))
        )
        return index.attach_to(hits, "row_key").select("row_key", "item_key").distinct()

    def _verified(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        width = F.least(_word_count(), F.lit(self.width)).alias("width")
        item_sets = materialize_as_parquet(
            items.select(
                "item_id", shingle_set("text", self.width).alias("shingles"), width
            )
            .distinct()
            .withColumn("item_key", F.xxhash64("item_id", "shingles"))
        ).filter("size(shingles) > 0")
        widths = item_sets.agg(F.collect_set("width")).first()[0] or [self.width]
        # Each document's candidate list is bounded by the size of the benchmark.
        candidates = LookupTable(
            self._candidates(docs, item_sets, widths)
            .groupBy("row_key")
            .agg(F.collect_list("item_key").alias("item_keys")),
            ["row_key"],
        )
        pairs = (
            candidates.attach_to(docs.select(_row_key().alias("row_key"), "text"), None)
            .select(
                "row_key", "item_keys", _document_shingles(widths).alias("in_document")
            )
            .select("row_key", "in_document", F.explode("item_keys").alias("item_key"))
        )
        item_size = F.size("shingles").cast("long")

        def filter_by_containment(n_shared: Column) -> Column:
            match = F.struct(
                n_shared.alias("n_shared"), (n_shared / item_size).alias("containment")
            )
            return F.filter(
                F.array(match), lambda m: m["containment"] >= self.threshold
            )

        overlap = F.size(F.array_intersect("in_document", "shingles")).cast("long")
        return (
            LookupTable(item_sets, ["item_key"])
            .attach_to(pairs, "row_key")
            .select(
                "row_key",
                "item_id",
                item_size.alias("n_item_shingles"),
                F.inline(bind_once(overlap, filter_by_containment)),
            )
            .distinct()
        )
