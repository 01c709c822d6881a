"""Small helpers for composing column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``expr``, evaluating it once even if referenced repeatedly."""
    return F.get(F.transform(F.array(expr), func), 0)


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Catalyst inlines a regular column's expression into every filter that references it, but does
    not inline the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
