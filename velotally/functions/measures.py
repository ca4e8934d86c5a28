"""Ratios and unit conversions. A null or zero divisor returns null instead of failing the job."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide


def pct_change(value: Column, base: Column) -> Column:
    """Return the unrounded percentage change from ``base`` to ``value``."""
    return try_divide(value - base, base) * 100


def share_of_group(value_col: str, *group_cols: str) -> Column:
    """Return each row's fraction of its group total. Intended for aggregates with few rows per group."""
    return try_divide(value_col, F.sum(value_col).over(Window.partitionBy(*group_cols)))


def sum_or_zero(value_col: str) -> Column:
    """Sum a double column, returning 0 instead of null when all values are null."""
    return coalesce(F.sum(value_col), lit(0.0))


def metres_to_km(metres: Column) -> Column:
    """Convert metres to kilometres."""
    return metres / 1000.0
