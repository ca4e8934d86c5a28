"""Null-safe and skew-aware joins."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from velotally.storage.scratch import materialize

# A hot key holds more than 1 / MAX_HOT_KEYS of all rows, which bounds the number of hot keys.
MAX_HOT_KEYS = 10_000

_MIN_ROWS_PER_SALT = 100
_ROW_OVERHEAD_BYTES = 16
# Spark compares compressed file sizes to its broadcast threshold, but our size estimate is uncompressed.
_COMPRESSION_ALLOWANCE = 4


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping one copy of each join key column."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized DataFrame's uncompressed size is at most four times the broadcast threshold."""
    n_bytes = F.sum(octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES)
    return (
        df.select(n_bytes).first()[0] or 0
    ) <= _COMPRESSION_ALLOWANCE * _get_broadcast_threshold(df.sparkSession)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join unaggregated rows to a materialized lookup table with one or a few rows per key. The join is null-safe.

    A small lookup is broadcast. Otherwise both sides are shuffled once. Hot keys are salted by
    input partition ID, or by a hash of the ``spread_by`` columns, and only the lookup rows for
    those keys are replicated. ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.
    """
    if fits_broadcast(lookup):
        return join_null_safe(df, broadcast(lookup), keys, how)
    hot_keys = _find_hot_keys(df, keys)
    max_salts = hot_keys.select(F.max("_n_salts")).first()[0]
    if not max_salts:
        return join_null_safe(df, lookup.hint("merge"), keys, how)

    def add_salted_key(side: DataFrame, salt: Column) -> DataFrame:
        key = struct(*keys).try_cast(df.select(*keys).schema.toNullable())
        return (
            side.withColumns({"_key": key, "_hash": xxhash64(key)})
            .join(broadcast(hot_keys), "_hash", "left")
            .withColumn("_salt", salt)
            .withColumn("_hash", xxhash64("_hash", col("_salt").cast("bigint")))
            .drop("_n_salts", "_salt")
        )

    n_salts = coalesce("_n_salts", lit(1))
    salted_df = add_salted_key(
        df, pmod(xxhash64(*spread_by) if spread_by else spark_partition_id(), n_salts)
    )
    replicated = add_salted_key(lookup, explode(sequence(lit(0), n_salts - 1))).drop(
        *keys
    )
    # Rows are much larger in the shuffle than in storage, so the join uses more partitions than the scan.
    n_partitions = max(
        2 * max_salts, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    join_key = ["_hash", "_key"]
    return (
        salted_df.repartition(n_partitions, *join_key)
        .join(replicated.hint("merge"), join_key, how)
        .drop(*join_key)
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each hot key's ``_hash`` and salt count. Hashing keeps the row size independent of key length."""
    key_counts = (
        df.select(
            xxhash64(struct(*keys)).alias("_hash"), spark_partition_id().alias("reader")
        )
        .groupBy("_hash")
        .agg(count("*").alias("size"), (F.max("reader") + 1).alias("n_readers"))
    )
    rows_per_salt = greatest(
        key_counts.select(F.sum("size")).scalar() / MAX_HOT_KEYS,
        lit(_MIN_ROWS_PER_SALT),
    )
    n_salts = least(ceil(col("size") / rows_per_salt), "n_readers").alias("_n_salts")
    return materialize(
        key_counts.select("_hash", n_salts).where(col("_n_salts") > 1), "hot_keys"
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
