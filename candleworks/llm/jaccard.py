"""An exact Jaccard self-join on word n-grams, using vertical partitioning.

Based on Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics"
(2017). The global n-gram ordering is split into fragments, which splits each text's set into
segments. The overlap of two texts is counted per fragment, and the partial counts are summed per
pair. No task needs two full texts, and a long or frequently matched text is spread over many tasks.

Only pairs that pass the prefix and position filters (Xiao et al., 2008) are verified: similar texts
must share an n-gram early enough in the ordering that the rest can still reach the threshold.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.llm.shingle_sets import (
    BLOCK_BYTES,
    RANK_HASH_BITS,
    build_ranked_sets,
    text_digest,
)
from candleworks.llm.shingles import SHINGLE_WORDS
from candleworks.operators.graph import connected_components
from candleworks.operators.joins import LookupTable, skew_join
from candleworks.scratch import materialize_as_parquet

# Each frequency band of the ordering is split into two fragments.
_FRAGMENT_SHIFT = RANK_HASH_BITS - 1

# With at most this many comparisons left per posting, running them all beats another hub pass.
_FEW_COMPARISONS = 64

_COULD_LINK = "a.size <= b.reach AND b.size <= a.reach"


@dataclass(frozen=True)
class JaccardJoin:
    """Links texts whose n-gram sets have ``100 * intersection >= percent * union``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words
    is a single n-gram. A null text, or one without words, has no n-grams and matches nothing, not
    even its exact duplicates. Texts are never truncated. Each row is a document, even if its id is
    null or duplicated. Other columns are ignored, and an empty input gives an empty result.
    """

    percent: int = 80
    width: int = SHINGLE_WORDS
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.width < 1:
            raise ValueError(
                "The percentage must be from 1 to 100, and the width at least 1."
            )

    def links(self, docs: DataFrame) -> DataFrame:
        """Return all similar pairs of distinct texts, identifying each text by its minimum id.

        The columns are ``doc_id``, ``other_id``, ``n_shared`` and ``jaccard``. A group of k near
        duplicates has about k * k / 2 pairs, so prefer :meth:`groups` unless you need them all.
        """
        sets = self._sets(docs)
        postings = _build_prefix_postings(sets, self.percent).selectExpr(
            "rank", "struct(*) AS posting"
        )
        pairs = _find_candidate_pairs(postings, postings, "a.set_id < b.set_id")
        similar_pairs = _linked(pairs, _segments(sets), self.percent)
        for side in ("a", "b"):
            doc_ids = sets.selectExpr(f"set_id AS {side}", f"first_id AS {side}_id")
            similar_pairs = skew_join(
                similar_pairs, doc_ids, [side], "b" if side == "a" else "a"
            )
        return similar_pairs.selectExpr(
            "if(b_id < a_id, b_id, a_id) AS doc_id",
            "if(b_id < a_id, a_id, b_id) AS other_id",
            "n_shared",
            "n_shared / (both_sizes - n_shared) AS jaccard",
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``.

        ``component_id`` is the minimum non-null id in the row's connected component.
        """
        return self._memberships(docs).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "if(size = 0, doc_id, leader.first_id) AS component_id",
        )

    def one_of_each_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping each group's minimum-id row and all rows without words.

        All columns are preserved, and null ids sort last. Among rows with equal id and text, the
        one whose JSON representation sorts first is kept.
        """
        key_stats = (
            self._memberships(docs)
            .filter("size > 0")
            .groupBy(F.struct("doc_id", "digest").alias("key"))
            .agg(
                F.expr(
                    "any(doc_id <=> leader.first_id AND digest = leader.digest) AS leads"
                ),
                F.count("*").alias("n_rows"),
            )
        )
        duplicate_keys = LookupTable(
            key_stats.filter("NOT leads OR n_rows > 1").drop("n_rows"), ["key"]
        )
        key = F.struct(
            F.col("doc_id").cast("long").alias("doc_id"), text_digest().alias("digest")
        )
        keyed_docs = docs.select(key.alias("key"), F.struct("*").alias("row"))
        deduplicated = duplicate_keys.attach_to(keyed_docs, None, "left_anti")
        if not duplicate_keys.table.filter("leads").isEmpty():
            tied_rows = (
                duplicate_keys.attach_to(keyed_docs, None)
                .filter("leads")
                .groupBy("key")
            )
            deduplicated = deduplicated.unionByName(
                tied_rows.agg(F.min_by("row", F.to_json("row")).alias("row"))
            )
        return deduplicated.select("row.*")

    def _sets(self, docs: DataFrame) -> DataFrame:
        return materialize_as_parquet(
            build_ranked_sets(docs, self.width, self.percent, self.block_bytes)
        )

    def _memberships(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``digest``, ``doc_id``, ``size`` and group representative ``leader``."""
        sets = self._sets(docs)
        texts = sets.selectExpr(
            "set_id",
            "digest",
            "size",
            "struct(first_id IS NULL AS last, first_id, digest) AS own",
        )
        labelled = materialize_as_parquet(
            _with_components(texts, _connected_components(sets, self.percent))
        )
        leaders = labelled.groupBy("component").agg(F.min("own").alias("leader"))
        with_leaders = skew_join(labelled, leaders, ["component"], "set_id")
        doc_digests = materialize_as_parquet(
            docs.select(F.col("doc_id").cast("long"), text_digest().alias("digest"))
        )
        return skew_join(
            doc_digests,
            with_leaders.select("digest", "size", "leader"),
            ["digest"],
            "doc_id",
        )


def _segments(sets: DataFrame) -> DataFrame:
    """Split each set into one ``segment`` per ``fragment`` in which it has shared n-grams."""
    boundaries_sql = (
        "filter(sequence(0, size(ranks)), i -> i IN (0, size(ranks)) OR"
        f" shiftright(ranks[i] ^ ranks[i - 1], {_FRAGMENT_SHIFT}) != 0)"
    )
    split_sql = (
        "cuts -> transform(slice(cuts, 2, size(cuts)), (stop, i) -> struct("
        f"shiftright(ranks[cuts[i]], {_FRAGMENT_SHIFT}) AS fragment,"
        " slice(ranks, cuts[i] + 1, stop - cuts[i]) AS segment))"
    )
    return sets.filter("ranks IS NOT NULL").selectExpr(
        "set_id", "size", f"inline(transform(array({boundaries_sql}), {split_sql})[0])"
    )


def _linked(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """Return the candidates (``a``, ``b``) whose overlap across fragments meets the threshold.

    Both joins have a plain shuffle on each side, so adaptive query execution can split the skewed
    partition of a set with many candidates.
    """
    left = segments.toDF("a", "size_a", "fragment", "segment_a")
    right = segments.toDF("b", "size_b", "fragment", "segment_b")
    partial_overlaps = (
        pairs.join(left.hint("merge"), "a")
        .join(right.hint("merge"), ["b", "fragment"])
        .selectExpr(
            "a",
            "b",
            "size_a + size_b AS both_sizes",
            "size(array_intersect(segment_a, segment_b)) AS overlap",
        )
    )
    return materialize_as_parquet(
        partial_overlaps.groupBy("a", "b", "both_sizes")
        .agg(F.sum("overlap").alias("n_shared"))
        .filter(f"100 * n_shared >= {percent} * (both_sizes - n_shared)")
    )


def _build_prefix_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Build a posting for each n-gram that could be the first one a set shares with a match.

    ``reach`` is the size of the largest set that could match using the n-grams from that position
    on. ``commonness`` is the mean frequency band of the set's n-grams, which is highest for the
    original of many variants.
    """
    min_overlap_sql = f"({percent} * size + 99) div 100"
    return (
        sets.filter("ranks IS NOT NULL")
        .selectExpr(
            "set_id",
            "size",
            "size(ranks) AS n_ranks",
            f"aggregate(ranks, 0L, (sum, r) -> sum + shiftright(r, {RANK_HASH_BITS})) / size"
            " AS commonness",
            f"slice(ranks, 1, int(size(ranks) - {min_overlap_sql} + 1)) AS prefix",
        )
        .selectExpr("*", "posexplode(prefix) AS (position, rank)")
        .selectExpr(
            "rank",
            "set_id",
            "size",
            f"(n_ranks - position) * {100 + percent}L div {percent} - size AS reach",
            "commonness",
        )
    )


def _find_candidate_pairs(
    probes: DataFrame, postings: DataFrame, condition: str
) -> DataFrame:
    """Join ``probes`` to ``postings`` on n-gram and return distinct candidates (``a``, ``b``)."""
    joined = skew_join(
        postings.toDF("rank", "b"), probes.toDF("rank", "a"), ["rank"], "b"
    )
    return (
        joined.filter(f"{condition} AND {_COULD_LINK}")
        .selectExpr(
            "least(a.set_id, b.set_id) AS a", "greatest(a.set_id, b.set_id) AS b"
        )
        .distinct()
    )


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(
        components.toDF("set_id", "component"), "set_id", "left"
    ).withColumn("component", F.coalesce("component", "set_id"))


def _find_unresolved_postings(postings: DataFrame) -> DataFrame:
    """Return each n-gram whose postings span several components, with the largest one's ``hub``."""
    return (
        postings.groupBy("rank", "component")
        .agg(
            F.count("*").alias("n"),
            F.expr("max(struct(commonness, set_id, size, reach)) AS best"),
        )
        .groupBy("rank")
        .agg(
            F.sum("n").alias("total"),
            F.expr("max(struct(n, best.*, component)) AS hub"),
        )
        .filter("total > hub.n")
    )


def _connected_components(sets: DataFrame, percent: int) -> DataFrame:
    """Compute the components of the similarity graph, skipping pairs that are already connected.

    Each set is first compared with a single hub, which clusters near duplicates with one comparison
    per member. This repeats while many comparisons remain and each pass at least halves them. All
    remaining cross-component candidate pairs are then verified, so the result is exact regardless
    of how effective the hub passes were.
    """
    segments = _segments(sets)
    postings = materialize_as_parquet(
        _build_prefix_postings(sets, percent).withColumn("component", F.col("set_id"))
    )
    unresolved_ngrams = _find_unresolved_postings(postings)
    components = sets.selectExpr("set_id AS node", "set_id AS component").limit(0)
    prev_remaining = None

    def merge_components(pairs: DataFrame) -> DataFrame:
        edges = _linked(pairs, segments, percent).select("a", "b")
        return (
            components
            if edges.isEmpty()
            else connected_components(edges.union(components))
        )

    while True:
        hub_pairs = (
            skew_join(postings, unresolved_ngrams, ["rank"], "set_id")
            .selectExpr("struct(set_id, size, reach, component) AS a", "hub AS b")
            .filter(f"a.component != b.component AND {_COULD_LINK}")
            .groupBy(F.col("a.set_id").alias("a"))
            .agg(F.max("b")["set_id"].alias("b"))
        )
        components = merge_components(hub_pairs)
        postings = materialize_as_parquet(
            _with_components(postings.drop("component"), components)
        )
        unresolved_ngrams = materialize_as_parquet(_find_unresolved_postings(postings))
        n_remaining, n_postings = unresolved_ngrams.selectExpr(
            "coalesce(sum(double(total - hub.n) * total), 0)", "coalesce(sum(total), 0)"
        ).first()
        if n_remaining <= _FEW_COMPARISONS * n_postings or (
            prev_remaining and 2 * n_remaining > prev_remaining
        ):
            break
        prev_remaining = n_remaining

    if not n_remaining:
        return components
    unresolved_postings = materialize_as_parquet(
        skew_join(postings, unresolved_ngrams, ["rank"], "set_id").selectExpr(
            "rank",
            "struct(set_id, size, reach, component) AS posting",
            "component != hub.component AS is_stray",
        )
    )
    probes = unresolved_postings.filter("is_stray").drop("is_stray")
    return merge_components(
        _find_candidate_pairs(
            probes, unresolved_postings.drop("is_stray"), "a.component != b.component"
        )
    )
