"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from candleworks.operators import joins
from candleworks.queries import discover_queries
from tests.settings import overridden

QUERIES = discover_queries()


@pytest.fixture(autouse=True)
def as_if_nothing_were_small(spark):
    with (
        overridden(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        overridden(spark, "spark.sql.maxMetadataStringLength", 1000),
    ):
        yield


def executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def find_file_scans(plan):
    return [line for line in plan.splitlines() if "FileScan" in line]


@pytest.mark.parametrize(
    ("name", "n_tables"),
    [
        ("find_gaps", 1),
        ("price_spikes", 1),
        ("max_drawdown", 1),
        ("ema_macd", 1),
        ("running_vwap", 1),
        ("build_candles", 1),
        ("stitch_history_and_live", 2),
        ("reconcile_trades_with_candles", 2),
        ("backtest_crossover", 1),
    ],
)
def test_each_table_is_scanned_once_without_expensive_operators(
    spark, awkward_dir, name, n_tables
):
    plan = executed_plan(QUERIES[name](spark, awkward_dir))
    assert len(find_file_scans(plan)) == n_tables
    assert not re.search("Cartesian|Broadcast|SinglePartition|Python|Pandas", plan)


def test_large_trades_are_filtered_before_any_shuffle(spark, awkward_dir):
    plan = executed_plan(QUERIES["approx_large_trades"](spark, awkward_dir))
    assert "Exchange hashpartitioning" not in plan.split("BroadcastHashJoin")[1]


def test_analytics_push_down_minute_granularity_filter(spark, awkward_dir):
    (scan,) = find_file_scans(
        executed_plan(QUERIES["daily_returns"](spark, awkward_dir))
    )
    assert "EqualTo(granularity,60)" in scan


def test_range_query_prunes_partitions_and_pushes_down_time_filter(spark, awkward_dir):
    (scan,) = find_file_scans(executed_plan(QUERIES["query_range"](spark, awkward_dir)))
    assert "granularity=60/symbol=ZORVA-USD]" in scan
    assert re.search(r"PartitionFilters: .*ym#\d+ >= 202402.*ym#\d+ <= 202403", scan)
    assert "GreaterThanOrEqual(time,1707523200)" in scan


@pytest.mark.parametrize(
    ("name", "unread"),
    [("find_gaps", "close"), ("rate_limit_pressure", "body")],
)
def test_unused_columns_are_pruned(spark, awkward_dir, name, unread):
    assert unread not in "".join(
        find_file_scans(executed_plan(QUERIES[name](spark, awkward_dir)))
    )


@pytest.mark.parametrize(
    "name", ["audit_pages", "flatten_tickers", "feed_health", "approx_feed_delay"]
)
def test_payloads_are_parsed_once(spark, awkward_dir, name):
    plan = executed_plan(QUERIES[name](spark, awkward_dir))
    parsed_types = re.findall(
        r"from_json\(StructField\(sealed,MapType\(StringType,(\w+)", plan
    )
    # The string parse is a fallback that runs only for payloads the typed parse rejects.
    assert len(parsed_types) == 2 and parsed_types.count("StringType") == 1


def test_skew_join_splits_hot_key_and_keeps_unmatched_rows(spark):
    skewed_df = spark.range(8000).withColumn(
        "key", F.expr("if(id % 10 = 0, nullif(id, 0), 1)")
    )
    with overridden(spark, "spark.sql.adaptive.enabled", "false"):
        with overridden(spark, "spark.sql.shuffle.partitions", 16):
            joined_df = joins.skew_join(
                skewed_df, spark.range(99).toDF("key"), ["key"], "id", "left"
            )
            partition_sizes = [
                n
                for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
            ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 2000


@pytest.mark.parametrize("fits", [True, False])
def test_lookup_is_broadcast_only_if_small_and_avoids_partition_skew(
    spark, monkeypatch, fits
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10**6 if fits else 10**3)
    skewed_df = spark.range(4000).withColumn("key", F.expr("if(id % 10 = 0, id, 1)"))
    lookup = joins.LookupTable(spark.range(4000).toDF("key"), ["key"])
    with overridden(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = lookup.attach_to(skewed_df, spread_by="id")
        assert ("BroadcastHashJoin" in executed_plan(joined_df)) == fits
        partition_sizes = [
            n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 2000
