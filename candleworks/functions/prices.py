"""Arithmetic on positive prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candleworks.functions.columns import ColumnOrName, as_column


def log_ratio(price: ColumnOrName, base: ColumnOrName) -> Column:
    """Compute ``ln(price / base)``, staying finite even if an outlier overflows the division.

    A single infinite return would corrupt every downstream aggregate and model.
    """
    ratio = as_column(price) / as_column(base)
    return F.when(ratio.between(1e-300, 1e300), F.ln(ratio)).otherwise(
        F.ln(price) - F.ln(base)
    )
