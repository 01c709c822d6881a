"""Predefined corpus queries, each a function of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``), and where needed
``benchmark.parquet`` (``item_id``, ``text``) and ``labels.parquet`` (``doc_id``, ``quality``,
``toxic``). Each ``*_SQL`` constant is a straightforward DuckDB reference implementation that the
tests compare with the Spark result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.llm.decontamination import ContainmentSearch
from candleworks.llm.filter_audit import FilterAudit
from candleworks.llm.jaccard import JaccardJoin
from candleworks.llm.language_id import RankProfiles
from candleworks.llm.language_model import fit_byte_model
from candleworks.llm.packing import SequencePacker
from candleworks.llm.quality import MIN_QUALITY, fit_quality
from candleworks.llm.secret_scan import PATTERN_KINDS, SecretScanner
from candleworks.llm.shares import build_text_shards
from candleworks.llm.token_alignment import TokenAligner, with_link_statistics
from candleworks.llm.toxicity import fit_toxicity
from candleworks.llm.unigrams import UnigramModel, word_counts

_WORDS_SQL = r"""regexp_extract_all(translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+')"""
_SHINGLES_SQL = """list_distinct(list_transform(
    range(1, if(len(words) = 0, 1, greatest(len(words) - 3, 2))),
    lambda i: array_to_string(words[i:i + 4], ' ')))"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold from the CRC-32 of the id string, so other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


BENCHMARK_LEAKS_SQL = rf"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION SELECT false, doc_id, text FROM documents),
sets AS (
    SELECT is_item, id, row_number() OVER () AS row, words, {_SHINGLES_SQL} AS shingles
    FROM (SELECT *, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words
          FROM texts WHERE text IS NOT NULL)),
short AS (SELECT DISTINCT len(words) AS n FROM sets WHERE is_item AND len(words) BETWEEN 1 AND 4),
members AS (
    SELECT is_item, id, row, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
    UNION ALL
    SELECT is_item, id, row, len(shingles), unnest(list_distinct(list_transform(
        range(1, len(words) - n + 2), lambda i: array_to_string(words[i:i + n - 1], ' '))))
    FROM sets, short WHERE NOT is_item AND len(words) > n)
SELECT d.id AS doc_id, i.id AS item_id, i.size AS n_item_shingles, count(*) AS n_shared,
       count(*) / i.size AS containment
FROM members d JOIN members i ON d.shingle = i.shingle AND i.is_item AND NOT d.is_item
GROUP BY d.row, d.id, i.row, i.id, i.size HAVING containment >= 0.8
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents to benchmark items when they contain at least 80% of the item's shingles.

    Shingles are five words long. A shorter item must appear in full.
    """
    return ContainmentSearch().matches(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and flag scores of 0.7 or higher.

    The labels of a third of the documents are ``held_out`` from training, for measuring accuracy.
    """
    held_out = _assign_fold(3).eqNullSafe(1)
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.7D) AS predicted"),
    )


JACCARD_GROUPS_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, row_number() OVER () AS row, {_SHINGLES_SQL} AS shingles
    FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents)),
members AS (SELECT row, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.row AS a, b.row AS b FROM members a JOIN members b USING (shingle)
    GROUP BY a.row, b.row, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reachable AS (
    SELECT row, doc_id FROM sets
    UNION SELECT links.b, reachable.doc_id FROM reachable JOIN links ON links.a = reachable.row)
SELECT sets.doc_id, len(shingles) AS n_shingles,
       (SELECT min(doc_id) FROM reachable WHERE reachable.row = sets.row) AS component_id
FROM sets
"""


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents at a Jaccard similarity threshold of 0.8."""
    return JaccardJoin().groups(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per known pattern and the spans of all its secrets.

    ``spans`` lists them as ``kind:start:end``; an assignment's span covers its name and its value.
    ``base_sha256`` hashes that list for the known patterns only, so that scans can be compared.
    """

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", SecretScanner(whole_matches=True).spans().alias("found")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high-quality prose, with a ``keep`` flag."""
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", fit_quality(docs).score().alias("score"))
    return scored.withColumn("keep", F.col("score") >= MIN_QUALITY)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the byte model and word-unigram baseline.

    A tenth of the documents is ``held_out`` from both models. Scores for the training documents
    are slightly optimistic.
    """
    held_out = _assign_fold(10).eqNullSafe(0)
    docs = read_table(spark, data_dir, "documents")
    shards = build_text_shards(docs, "doc_id", is_training=~held_out)
    vocabulary = word_counts(shards)
    unigram_model = UnigramModel(vocabulary)
    byte_model = fit_byte_model(docs.filter(~held_out), vocabulary)
    byte_scores = byte_model.score_shares(shards, baseline=unigram_model)
    passthrough_cols = (
        "doc_id",
        held_out.alias("held_out"),
        "log10_probability",
        "bits_per_byte",
    )
    scores = unigram_model.scores(byte_scores, F.col("of_words"), *passthrough_cols)
    return scores.selectExpr(
        "* EXCEPT (log10_probability, bits_per_byte)",
        "log10_probability AS score",
        "bits_per_byte",
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace the token ids of each packed piece with their CRC-32 checksum."""
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return with_checksums(
        SequencePacker().pack(read_table(spark, data_dir, "documents"))
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone, with a confidence and a distance.

    A third of the documents is ``held_out`` from the profiles, for measuring accuracy.
    """
    held_out = _assign_fold(3).eqNullSafe(1)
    docs = read_table(spark, data_dir, "documents")
    classifier = RankProfiles()
    prediction = classifier.identify(classifier.learn(docs.filter(~held_out)))
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    ).selectExpr(
        "doc_id",
        "held_out",
        "verdict.lang AS lang_pred",
        "verdict.score",
        "verdict.distance",
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two vocabularies and report how common the links are.

    ``groups_sha256`` hashes the groups' ids, so that alignments can be compared. It is empty for
    a text without tokens.
    """
    aligned = TokenAligner(spark).links(read_table(spark, data_dir, "documents"))
    hashed = aligned.withColumn(
        "groups", F.expr("if(n_groups = 0, '', sha2(groups, 256))")
    )
    return with_link_statistics(hashed).selectExpr(
        "* EXCEPT (groups)", "groups AS groups_sha256"
    )


FILTER_FUNNELS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS (
    SELECT doc_id, part, list_filter([
        if(len(words) < 200, 'A', NULL),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', NULL),
        if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 3 * length(whole), 'C', NULL),
        if(regexp_matches(whole, '[#$%&*|]'), 'D', NULL),
        if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', NULL)],
        lambda name: name IS NOT NULL) AS failed
    FROM texts),
names AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS name),
orders AS (
    SELECT [a.name, b.name, c.name, d.name, e.name] AS filters
    FROM names a, names b, names c, names d, names e WHERE len(list_distinct(filters)) = 5),
fates AS (
    SELECT part, array_to_string(filters, '') AS filter_order, CAST(step AS INTEGER) AS step,
        filters[step] AS name, len(failed) AS n_failed, list_contains(failed, name) AS fails,
        list_has_any(failed, filters[:step - 1]) AS is_gone,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM judged, orders, range(1, 6) steps(step))
SELECT part, filter_order, step, count(*) FILTER (NOT fails AND NOT is_gone) AS kept,
    count(*) FILTER (fails AND NOT is_gone) AS removed,
    count(*) FILTER (fails AND is_gone) AS redundant,
    count(*) FILTER (fails AND n_failed = 1) AS unique_fails,
    count(*) FILTER (fails AND NOT is_gone AND is_good) AS good_lost,
    count(*) FILTER (fails AND NOT is_gone AND is_toxic) AS toxic_lost,
    CAST(sum(removed) OVER (PARTITION BY part, name) AS BIGINT) AS shapley
FROM fates GROUP BY part, filter_order, step, name
"""


def filter_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per language, what five common filters remove at each step of all 120 orderings.

    A rejects documents with under 200 words, B those with under half of their words distinct, C
    those with over 3% of their characters in A-Z, D those containing any of ``#$%&*|``, and E
    duplicates of an earlier document. ``good_lost`` and ``toxic_lost`` count the removed documents
    with those labels.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)
    filters = {
        "A": F.size(words) < 200,
        "B": 2 * F.size(F.array_distinct(words)) < F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long")
        > 3.0 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    audit = FilterAudit(filters, copies="E")
    counts = audit.combinations(
        read_table(spark, data_dir, "documents"),
        "lang",
        read_table(spark, data_dir, "labels"),
        good=F.col("quality") == 1,
        toxic=F.col("toxic") == 1,
    )
    funnels = audit.funnels(counts).drop("filter")
    return funnels.withColumn("filter_order", F.array_join("filter_order", ""))
