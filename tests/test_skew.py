"""Skew-aware joins and rankings match their naive equivalents when one key holds a third of all rows."""

from collections.abc import Iterator

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, count, lit, nullif, spark_partition_id, when

from tests.support.building import collect_sorted_rows
from velotally.operators.joins import fits_broadcast, join_lookup, join_null_safe
from velotally.operators.ranking import compute_cumulative_counts

N_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    id_col = col("id")
    key = when(id_col % 3 == 0, 0).when(id_col % 10 != 1, id_col)
    return spark.range(N_ROWS, numPartitions=8).select(key.alias("key"), id_col)


@pytest.fixture
def lookup(spark):
    return spark.range(0, N_ROWS, 2).select(
        nullif("id", lit(2)).alias("key"), (col("id") * 7).alias("label")
    )


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Simulate large tables by preventing automatic broadcast joins and AQE partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "1kb",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_non_broadcast_lookup_join_matches_null_safe_join(skewed, lookup, how):
    assert not fits_broadcast(lookup)
    assert collect_sorted_rows(
        join_lookup(skewed, lookup, ["key"], how)
    ) == collect_sorted_rows(join_null_safe(skewed, lookup, ["key"], how))


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_is_distributed_across_partitions(skewed, lookup):
    partition_sizes = (
        join_lookup(skewed, lookup, ["key"]).groupBy(spark_partition_id()).count()
    )
    assert (
        max(size for (size,) in collect_sorted_rows(partition_sizes, "count"))
        < N_ROWS / 5
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("spread_by", [(), ["id"]])
def test_large_lookup_join_scans_input_once_with_mismatched_key_types(
    skewed, lookup, spread_by, capsys
):
    int_key_lookup = lookup.withColumn("key", col("key").cast("int"))
    joined_df = join_lookup(skewed, int_key_lookup, ["key"], spread_by=spread_by)
    joined_df.explain()
    assert capsys.readouterr().out.count(f"Range (0, {N_ROWS}, step=1") == 1
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        join_null_safe(skewed, int_key_lookup, ["key"], "left")
    )


@pytest.mark.usefixtures("as_if_large")
def test_cumulative_counts_match_window_function(skewed):
    df = skewed.select(
        nullif(col("id") % 2, lit(0)).alias("group"),
        (col("key") % 500 - 99.5).alias("value"),
    )
    df = df.dropna(subset=["value"])
    window = Window.partitionBy("group")
    expected_df = df.select(
        "*", count("*").over(window.orderBy("value")), count("*").over(window)
    ).distinct()

    actual_df = compute_cumulative_counts(df, ["group"], ["value"])

    assert collect_sorted_rows(
        actual_df, "group", "value", "n_at_most", "n_in_group"
    ) == collect_sorted_rows(expected_df)
