"""Test per-request accounting for a streaming backfill. All rows are synthetic."""

import random
from unittest.mock import Mock

import pyarrow.parquet as pq
from candleworks.streaming.runner import replay

RANGES_SCHEMA = "request_id bigint, symbol string, granularity int, start_time bigint, end_time bigint"
VOLUMES_SCHEMA = "symbol string, granularity int, time bigint, volume double"


def test_single_file_replay_batch_is_splittable_by_row_group(spark, tmp_path):
    df = spark.range(100_000, numPartitions=1).selectExpr(
        "id", "sha2(string(id), 512) AS body"
    )
    replay({str(tmp_path): df}, "id", Mock(), deliveries=1)
    (footer,) = map(pq.read_metadata, tmp_path.glob("*.parquet"))
    assert footer.num_rows == 100_000 and footer.num_row_groups >= 4
