"""Tests for materialized table metrics and for exact and approximate (Bloom filter) key membership."""

import pytest
from pyspark.sql import functions as F

from candleworks.operators import joins
from candleworks.operators.bloom import BloomFilter
from candleworks.operators.joins import MaterializedTable
from candleworks.operators.key_sets import KeySet
from tests.comparison import collect_sorted_rows
from tests.settings import counting_jobs


def test_materialized_table_collects_metrics_in_write_job(spark):
    with counting_jobs(spark) as jobs:
        materialized = MaterializedTable(spark.range(1000), greatest=F.max("id"))
    assert len(jobs) == 1 and materialized.is_small
    assert materialized.figures == {"n_rows": 1000, "n_bytes": 9890, "greatest": 999}
    assert materialized.table.count() == 1000


def test_materialized_table_collects_metrics_for_empty_input(spark, frame):
    df = spark.range(9)
    for empty_df in (
        frame("id bigint", []),
        df.filter("false"),
        df.filter("id < 0").distinct().join(df, "id"),
    ):
        assert MaterializedTable(empty_df).figures == {"n_rows": 0, "n_bytes": None}


@pytest.mark.parametrize(
    ("max_blocks", "strangers"), [(10**6, 0.002), (390, 0.015), (117, 0.27), (40, 0.66)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, max_blocks, strangers
):
    monkeypatch.setattr("candleworks.operators.bloom.MAX_BLOCKS", max_blocks)
    df = spark.range(200_000).selectExpr(
        "id", "string(id % 7) AS symbol", "id div 7 AS bin"
    )
    bloom = BloomFilter(
        df.filter("id % 10 = 0").selectExpr("symbol", "int(bin)"), 20_000
    )
    by_membership = bloom.flag(df, "passes").groupBy(F.expr("id % 10 = 0"))
    (_, false_positive_rate), (_, true_positive_rate) = collect_sorted_rows(
        by_membership.agg(F.expr("avg(int(passes))"))
    )
    assert (
        bloom.n_blocks <= max_blocks
        and true_positive_rate == 1
        and false_positive_rate < strangers
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_key_set_filters_and_flags_rows_without_shuffle(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    df = spark.range(600, numPartitions=3).selectExpr(
        "id % 6 AS a", "id div 6 AS b", "id"
    )
    key_set = KeySet(df.filter("a < 2 AND b % 10 = 0"), ["a", "b"])
    id_and_partition = "id", "spark_partition_id()"
    expected = [(n, n // 200) for n in range(600) if n % 60 < 2]
    assert collect_sorted_rows(key_set.sift(df), *id_and_partition) == expected
    assert (
        collect_sorted_rows(key_set.flag(df, "hit").filter("hit"), *id_and_partition)
        == expected
    )
    assert key_set.flag(df, "hit").filter("NOT hit").count() == 580
    assert key_set.sift(df, ["a"]).count() == 200
    assert KeySet(df.limit(0), ["a"]).sift(df).isEmpty()
