"""Data quality tests that a table must pass before it is published."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from velotally.errors import DataTestError


def build_null_report(
    df: DataFrame, required: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one row with the null count for each of ``columns`` (all by default). Only required columns can fail."""
    results = []
    for name in columns or df.columns:
        null_count = count_if(col(name).isNull())
        is_required = lit(name in required)
        results.append(
            struct(
                lit(name).alias("column_name"),
                count("*").alias("n_rows"),
                null_count.alias("failures"),
                is_required.alias("is_required"),
                (~is_required | (null_count == 0)).alias("passed"),
            )
        )
    return df.agg(array(*results).alias("results")).select(inline("results"))


def require_not_null(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``DataTestError`` if any of the columns contains a null."""
    failed_checks = (
        build_null_report(df, columns, columns).where(~col("passed")).take(len(columns))
    )
    if failed_checks:
        raise DataTestError(
            "; ".join(
                f"{row.column_name} is null in {row.failures} rows"
                for row in failed_checks
            )
        )
