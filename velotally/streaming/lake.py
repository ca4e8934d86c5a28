"""Streaming jobs that ingest count files into the lake and store deduplicated counts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from velotally.functions.periods import year_partition
from velotally.jobs.ingest import get_lake, load_deliveries
from velotally.operators.joins import join_lookup, join_null_safe
from velotally.operators.screens import split_duplicate_candidates
from velotally.programmes import PROGRAMMES, union_by_programme
from velotally.session import run_concurrently
from velotally.sources.count_files import Deliveries
from velotally.sources.schemas import COUNT_SCHEMA, COUNT_COLUMNS, LONG, build_schema
from velotally.storage.batches import BatchTable
from velotally.storage.scratch import materialize
from velotally.storage.warehouse import Warehouse
from velotally.streaming.runner import run_stream

_DISTINCT_COUNTS_TABLE = "distinct_counts"
_SERIES_KEY = (
    "site_id",
    "wave",
    "survey_date",
    "survey_round",
    "direction",
    "path_type",
    "travel_mode",
)


def ingest_arriving_files(
    deliveries: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    day_first: bool = False,
) -> DataFrame:
    """Load each incoming delivery into its programme's lake and return both lakes' current rows.

    The lake ignores versions that are not newer than the stored one, so out-of-order deliveries
    and replayed batches don't change the result.
    """

    def load_batch(batch_df: DataFrame, _batch_no: int) -> None:
        _load_lakes(warehouse, Deliveries(batch_df), day_first)

    return run_stream(
        deliveries,
        warehouse,
        "arriving_files",
        load_batch,
        partial(_publish_lakes, warehouse),
        interval,
    )


def ingest_changed_files(
    list_deliveries: Callable[[], Deliveries],
    warehouse: Warehouse,
    interval: str | None = None,
    day_first: bool = False,
) -> DataFrame:
    """Ingest deliveries like ``ingest_arriving_files``, but by polling a directory of raw files.

    Spark's file stream source misses empty files, names starting with ``_`` or ``.``, and files modified in
    place. Instead, the directory is listed on every trigger and the lake's ledger identifies new versions.
    """

    def poll_and_load(*_args: object) -> None:
        _load_lakes(warehouse, list_deliveries(), day_first)

    if not interval:
        poll_and_load()
        return _publish_lakes(warehouse)
    trigger_stream = warehouse.spark.readStream.format("rate").load()
    return run_stream(
        trigger_stream,
        warehouse,
        "changed_files",
        poll_and_load,
        partial(_publish_lakes, warehouse),
        interval,
    )


def store_distinct_counts(
    counts: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> DataFrame:
    """Deduplicate incoming counts, append the new ones to ``distinct_counts`` and return that table.

    Duplicates can arrive years apart, so deduplication state could never expire. To avoid storing every
    row again in the state store, each batch is checked against the table itself. Within a batch, only
    candidate duplicates are compared with each other.
    """
    table_path = warehouse.path(f"tables/{_DISTINCT_COUNTS_TABLE}")
    table = BatchTable(
        warehouse.spark,
        table_path,
        build_schema(COUNT_SCHEMA, year=LONG),
        partition_by=["year"],
    )

    def append_new_counts(batch_df: DataFrame, batch_no: int) -> None:
        duplicate_candidates, unique_counts = split_duplicate_candidates(
            batch_df, _SERIES_KEY
        )
        new_counts = unique_counts.union(duplicate_candidates.distinct())
        if prior_batches := table.batches(before=batch_no):
            new_counts = join_null_safe(
                new_counts,
                _get_dedup_candidates(table.read(prior_batches), batch_df),
                COUNT_COLUMNS,
                "anti",
            )
        table.write(
            new_counts.withColumn("year", year_partition(col("wave"))), batch_no
        )

    def publish() -> DataFrame:
        return warehouse.spark.table(
            table.register(warehouse, _DISTINCT_COUNTS_TABLE)
        ).select(*COUNT_COLUMNS)

    return run_stream(
        counts.select(*COUNT_COLUMNS),
        warehouse,
        _DISTINCT_COUNTS_TABLE,
        append_new_counts,
        publish,
        interval,
    )


def _load_lakes(warehouse: Warehouse, deliveries: Deliveries, day_first: bool) -> None:
    lakes = [get_lake(warehouse, programme) for programme in PROGRAMMES]
    load_tasks = [
        partial(load_deliveries, lake, deliveries, day_first=day_first)
        for lake in lakes
    ]
    run_concurrently(deliveries.table.sparkSession, *load_tasks)


def _publish_lakes(warehouse: Warehouse) -> DataFrame:
    return union_by_programme(
        {
            programme: get_lake(warehouse, programme).publish(warehouse)
            for programme in PROGRAMMES
        }
    )


def _get_dedup_candidates(stored_counts: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the stored counts for the sites and waves in ``batch_df``.

    Only the matching year partitions are scanned, and only the matching rows are shuffled.
    """
    site_waves = materialize(
        batch_df.select("site_id", "wave").distinct(), "arrived_site_waves"
    )
    years = site_waves.select(collect_set(year_partition(col("wave")))).first()[0]
    # Force a sort-merge join: stored counts compress so well that their on-disk size could trigger a broadcast.
    return join_lookup(
        stored_counts.where(col("year").isin(years)),
        site_waves,
        site_waves.columns,
        "semi",
    ).hint("merge")
