"""Helpers for comparing Spark and DuckDB results on the same input tables."""

from collections.abc import Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from candleworks.queries import Query
from candleworks.schemas import LANDED_TABLES

# Subtracting nearly equal prices loses relative precision, so scale the tolerance by the price.
_TOLERANCE_SCALE_COLUMNS = {"macd": "ema12", "signal": "ema12"}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in an in-process DuckDB with a view for each landing table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in LANDED_TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(sql).to_arrow_table()


def run_queries_concurrently(
    spark: SparkSession, data_dir: str, queries: Mapping[str, Query]
) -> dict[str, Future[pa.Table]]:
    """Run queries in a thread pool. Small queries are latency-bound, so this is several times faster."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda query: query(spark, data_dir).toArrow(), query)
            for name, query in queries.items()
        }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows, or only the given expressions, as sorted tuples with nulls first."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert to pandas with the same dtypes as ``run_sql(...).to_pandas()``."""
    return df.toArrow().to_pandas()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error can't reorder rows."""
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_columns])


def _match_mask(actual: pa.Table, expected: pa.Table, column: str) -> np.ndarray:
    actual_values = actual[column]
    expected_values = expected[column]
    if not pa.types.is_floating(actual_values.type):
        return np.array(
            [
                a == b
                for a, b in zip(actual_values.to_pylist(), expected_values.to_pylist())
            ],
            dtype=bool,
        )
    scale = np.nan_to_num(
        np.abs(expected[_TOLERANCE_SCALE_COLUMNS.get(column, column)].to_numpy())
    )
    both_null = (
        actual_values.is_null().to_numpy() & expected_values.is_null().to_numpy()
    )
    return both_null | np.isclose(
        actual_values, expected_values, rtol=0, atol=1e-9 * scale + 1e-15
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, comparing floats with a relative tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for column in actual.column_names:
        mismatches = np.flatnonzero(~_match_mask(actual, expected, column))[:3]
        assert not mismatches.size, (
            actual.take(mismatches).to_pylist(),
            expected.take(mismatches).to_pylist(),
        )
