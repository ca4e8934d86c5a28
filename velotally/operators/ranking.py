"""Ranking within groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    map_from_arrays,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from velotally.functions.arrays import running_sums
from velotally.operators.joins import join_null_safe
from velotally.storage.scratch import materialize


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so hot keys do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn(rank_col, rank)
        .where(col(rank_col) <= n)
        .withColumn(rank_col, col(rank_col).cast("bigint"))
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, treating null as a regular key value."""
    return top_per_key(df, keys, order_by, 1, "_position").drop("_position")


def compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Compute the cumulative row count for each distinct ``order_by`` value within its key.

    Returns ``n_at_most`` and ``n_in_group`` per key and value. To avoid sorting a whole group in one
    task, rows are counted per distinct value, then range-partitioned and sorted within each
    partition. Only the per-partition totals are accumulated across partitions.
    """
    value_counts = (
        df.groupBy(*keys, *order_by)
        .agg(count("*").alias("_size"))
        .repartitionByRange(*keys, *order_by)
    )
    # Range boundaries are sampled, so materialize to give both uses below the same partitioning.
    partitioned = materialize(
        value_counts.withColumn("_range", spark_partition_id()), "ranges"
    )
    size = col("_size")
    range_sizes = col("_sizes")
    end_offset_by_range = map_from_arrays(
        range_sizes["_range"], running_sums(range_sizes["_size"])
    )
    range_offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.sum(size).alias("_size"))
        .groupBy(*keys)
        .agg(
            F.sum(size).alias("n_in_group"),
            sort_array(collect_list(struct("_range", size))).alias("_sizes"),
        )
        .select(
            *keys, "n_in_group", explode(end_offset_by_range).alias("_range", "_end")
        )
    )
    descending_window = Window.partitionBy(*keys, "_range").orderBy(
        *map(desc, order_by)
    )
    local_counts = partitioned.withColumn(
        "_above", F.sum(size).over(descending_window) - size
    )
    return join_null_safe(local_counts, range_offsets, [*keys, "_range"]).select(
        *keys, *order_by, (col("_end") - col("_above")).alias("n_at_most"), "n_in_group"
    )
