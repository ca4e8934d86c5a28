"""Reconciliation of the publisher's file listing against deliveries and the data lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, when

from velotally.functions.file_keys import file_name, programme_of
from velotally.operators.joins import join_lookup
from velotally.sources.count_files import (
    Deliveries,
    select_count_rows,
    get_latest_deliveries,
)
from velotally.sources.schemas import COUNT_COLUMNS
from velotally.storage.scratch import materialize

_FILE_KEY_COLUMNS = ["programme", "file_name"]


def reconcile_files(
    listing: DataFrame, deliveries: DataFrame, counts: DataFrame
) -> DataFrame:
    """Count listing entries, deliveries and loaded rows per programme and file name, and derive a status."""
    key, seen_in = col("file_key"), col("seen_in")
    file_occurrences = (
        listing.select(*_FILE_KEY_COLUMNS, lit("listing").alias("seen_in"))
        .union(
            deliveries.select(
                programme_of(key).alias("programme"), file_name(key), lit("deliveries")
            )
        )
        .where(col("programme").isNotNull())
        .union(counts.select("programme", "source_file", lit("lake")))
    )
    is_delivered = col("n_deliveries") > 0
    is_loaded = col("n_lake_rows") > 0
    status = (
        when(col("n_listed") == 0, "unlisted")
        .when(is_delivered & is_loaded, "revised")
        .when(is_delivered, "pending")
        .when(is_loaded, "current")
        .otherwise("missing")
    )
    return (
        file_occurrences.groupBy(*_FILE_KEY_COLUMNS)
        .agg(
            count_if(seen_in == "listing").alias("n_listed"),
            count_if(seen_in == "deliveries").alias("n_deliveries"),
            count_if(seen_in == "lake").alias("n_lake_rows"),
        )
        .withColumn("status", status)
    )


def listing_findings(listing: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Flag listed file keys as ``name_clash`` (duplicate file name across folders) or ``not_delivered``."""
    duplicate_names = (
        listing.groupBy(*_FILE_KEY_COLUMNS).count().where(col("count") > 1)
    )
    collisions = listing.join(duplicate_names, _FILE_KEY_COLUMNS, "semi").withColumn(
        "finding", lit("name_clash")
    )
    delivered_keys = deliveries.select("file_key").distinct()
    undelivered = listing.join(delivered_keys, "file_key", "anti").withColumn(
        "finding", lit("not_delivered")
    )
    return collisions.unionByName(undelivered).select(
        "programme", "file_key", "finding"
    )


def diff_pending_revisions(
    deliveries: Deliveries, listing: DataFrame, counts: DataFrame
) -> DataFrame:
    """Diff each loaded file against its latest listed delivery to preview the next load's changes.

    Rows are compared on all eleven columns, and duplicates are counted. An updated row therefore
    appears as one removal and one addition.
    """
    file_cols = ["programme", "source_file"]
    latest_deliveries = get_latest_deliveries(deliveries.table, listing)
    revisions = materialize(
        latest_deliveries.join(counts.select(*file_cols).distinct(), file_cols),
        "revisions",
    )
    old_rows = join_lookup(
        counts, revisions.select(*file_cols), file_cols, "semi"
    ).select(*file_cols, *COUNT_COLUMNS)
    new_rows = select_count_rows(deliveries.records(revisions)).select(
        *file_cols, *COUNT_COLUMNS
    )
    n_old, n_new = col("n_old"), col("n_new")
    diff_counts = (
        old_rows.withColumn("is_new", lit(False))
        .union(new_rows.withColumn("is_new", lit(True)))
        .groupBy(*file_cols, *COUNT_COLUMNS)
        .agg(count_if(~col("is_new")).alias("n_old"), count_if("is_new").alias("n_new"))
        .groupBy(*file_cols)
        .agg(
            F.sum(least(n_old, n_new)).alias("n_unchanged"),
            F.sum(n_old - least(n_old, n_new)).alias("n_removed"),
            F.sum(n_new - least(n_old, n_new)).alias("n_added"),
        )
    )
    return (
        revisions.select(*file_cols, "delivery_id")
        .join(diff_counts, file_cols, "left")
        .fillna(0)
    )
