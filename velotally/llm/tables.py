"""Helpers for reading and materializing corpus tables, and DataFrame transformations shared across operators."""

import json
import logging
from collections.abc import Callable, Iterable, Sequence
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    from_json,
    inline,
    lit,
    max_by,
    spark_partition_id,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from velotally.operators.joins import fits_broadcast, join_lookup
from velotally.session import defaults_for_now
from velotally.storage.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small config table as a literal in the query plan, so executors need no Python workers for it."""
    field_names = StructType.fromDDL(schema).names
    rows_json = json.dumps([dict(zip(field_names, row, strict=True)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"array<struct<{schema}>>"))
    )


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` by writing them to the shared scratch directory and reading them back.

    The upstream shuffle files are never read again and can be as large as the corpus, so Spark is
    configured to clean them up when the write finishes instead of waiting for garbage collection.
    """
    with defaults_for_now(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return materialize(rows, label)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``compute``, then delete its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(store, compute(), label)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized table is small enough, and a sort-merge join otherwise."""
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that work across documents.

    Rows with a null id are dropped with a warning. For duplicate ids, the row whose text sorts last is kept.
    If all ids are unique and non-null, this costs one scan of the ids and does not shuffle the text.
    """
    id_counts = documents.groupBy("doc_id").agg(count("*").alias("n_rows"))
    n_invalid_ids = id_counts.where(
        col("doc_id").isNull() | (col("n_rows") > 1)
    ).count()
    if not n_invalid_ids:
        return documents
    log.warning(
        "%d document ids are null or repeated; one row per id that is not null is used.",
        n_invalid_ids,
    )
    row = struct("*")
    return (
        documents.where(col("doc_id").isNotNull())
        .select("doc_id", row.alias("row"), struct("text", to_json(row)).alias("rank"))
        .groupBy("doc_id")
        .agg(max_by("row", "rank").alias("row"))
        .select("row.*")
    )


def select_text_columns(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that downstream tasks expect."""
    return documents.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with ``exclusions`` on ``doc_id``, preserving all document columns."""
    excluded_ids = broadcast_if_small(
        store(exclusions.select("doc_id"), "unwanted_ids")
    )
    return documents.join(
        excluded_ids, documents["doc_id"] == excluded_ids["doc_id"], "anti"
    )


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running total of ``value_col`` per ``keys`` group as ``output_col``. ``order_by`` must have no ties.

    Rows are evenly range-partitioned and summed per partition; only subtotals are exchanged between partitions.
    """
    # Range boundaries are sampled, so materialize the result to give both uses below the same partitioning.
    partitioned = store(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        ),
        "ranges",
    )
    preceding_total = F.sum("_total").over(
        Window.partitionBy(*keys).orderBy("_range")
    ) - col("_total")
    subtotals = partitioned.groupBy(*keys, "_range").agg(
        F.sum(value_col).alias("_total")
    )
    offsets = store(
        subtotals.select(*keys, "_range", preceding_total.alias("_before")),
        "range_starts",
    )
    window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = join_lookup(partitioned, offsets, [*keys, "_range"])
    return joined.withColumn(
        output_col, col("_before") + F.sum(value_col).over(window)
    ).drop("_range", "_before")
