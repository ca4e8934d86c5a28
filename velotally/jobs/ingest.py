"""Jobs that ingest delivered count files into the lake."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    lit,
    try_sum,
    when,
    zeroifnull,
)

from velotally.dataset import Dataset
from velotally.errors import EmptyListingError
from velotally.functions.file_keys import is_csv
from velotally.operators.file_quality import date_order
from velotally.operators.joins import join_lookup
from velotally.operators.ranking import first_per_key
from velotally.operators.reconciliation import listing_findings
from velotally.programmes import PROGRAMMES, Programme, union_by_programme
from velotally.session import run_concurrently
from velotally.sources import count_files
from velotally.sources.listing import extract_count_files, read_pages, unreadable_pages
from velotally.storage.batches import BATCH_COLUMN
from velotally.storage.lake import CountLake
from velotally.storage.scratch import materialize
from velotally.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def discover_files(data: Dataset, warehouse: Warehouse) -> DataFrame:
    """Find each programme's files in the saved bucket listing.

    Stores and returns the ``listed_files`` report. Pages that need refetching go to ``unreadable_pages``.
    """
    listing = materialize(read_pages(data.table("bucket_listings")), "listing")

    def report_unreadable_pages() -> None:
        if not warehouse.report(
            "unreadable_pages", unreadable_pages(listing)
        ).isEmpty():
            logger.warning(
                "Some listing pages are unreadable; see %s.",
                warehouse.full_name("unreadable_pages"),
            )

    listed, _ = run_concurrently(
        data.spark,
        lambda: warehouse.report("listed_files", extract_count_files(listing)),
        report_unreadable_pages,
    )
    return listed


def require_listed_files(
    data: Dataset, warehouse: Warehouse, programmes: Sequence[Programme]
) -> DataFrame:
    """Run ``discover_files``, raising ``EmptyListingError`` if a programme has no listed CSV file."""
    listed = discover_files(data, warehouse)
    listed_programmes = (
        listed.where(is_csv(col("file_key")))
        .select(collect_set("programme"))
        .first()[0]
    )
    for programme in programmes:
        if programme.name not in listed_programmes:
            raise EmptyListingError(
                f"The listing in {data.folder} names no CSV file of {programme.name} counts."
            )
    return listed


def ingest_counts(
    data: Dataset,
    warehouse: Warehouse,
    programmes: Sequence[Programme] = PROGRAMMES,
    day_first: bool = False,
) -> DataFrame:
    """Load the listed count files that are not yet in the lake, and return the lake's counts.

    Raises ``EmptyListingError`` before loading anything if a programme has no listed CSV file.
    """
    listed = require_listed_files(data, warehouse, programmes)
    bootstrap_lakes(data, warehouse, programmes)
    return union_by_programme(
        load_listed_files(data, warehouse, listed, programmes, day_first)
    )


def replace_revised_files(
    data: Dataset, warehouse: Warehouse, day_first: bool = False
) -> DataFrame:
    """Apply new and revised files to the existing counts, and return the state of each file in the lake.

    ``action`` is ``kept`` for a file from the seed data, ``added`` if the file's current delivery
    is its first version, or ``replaced`` if it superseded a version that had ``rows_before`` rows.
    """
    counts = update_lakes(
        data, warehouse, require_listed_files(data, warehouse, PROGRAMMES), day_first
    )
    return union_by_programme(
        {
            programme: _get_file_states(get_lake(warehouse, programme), df)
            for programme, df in counts.items()
        }
    )


def reload_count_files(
    data: Dataset, warehouse: Warehouse, files: Mapping[str, bool] | None = None
) -> DataFrame:
    """Reparse loaded files with a per-file date order, and return the counts with a ``reloaded`` flag.

    ``files`` maps each source file to reload to whether its dates are day-first. By default, a file is reloaded if most
    of its unambiguous dates contradict the order it was loaded with. A file can be reloaded only if it came from a
    delivery that is still available. Later loads keep the correction until a newer version arrives.
    """
    deliveries = data.deliveries()

    def reload(lake: CountLake) -> DataFrame:
        loaded = lake.files().join(
            deliveries.table.select("delivery_id"), "delivery_id", "semi"
        )
        loaded = materialize(
            loaded.select("source_file", "delivery_id", "published_at", "day_first"),
            "held_files",
        )
        to_reload = (
            _find_wrong_date_order_files(loaded, deliveries)
            if files is None
            else _select_named_files(loaded, files)
        )
        _load_versions(lake, deliveries, to_reload.withColumn("is_reload", lit(True)))
        flags = lake.files().select(
            "source_file", col("is_reload").isNotNull().alias("reloaded")
        )
        return join_lookup(
            lake.publish(warehouse),
            materialize(flags, "reloaded_files"),
            ["source_file"],
        )

    counts = run_concurrently(
        data.spark,
        *(partial(reload, get_lake(warehouse, programme)) for programme in PROGRAMMES),
    )
    return union_by_programme(dict(zip(PROGRAMMES, counts)))


def get_lake(warehouse: Warehouse, programme: Programme) -> CountLake:
    """Return a programme's lake under the warehouse root."""
    return CountLake(warehouse.spark, warehouse.root, programme)


def seed_lake(data: Dataset, lake: CountLake) -> None:
    """Seed an empty lake from the programme's input count table, if there is one."""
    if data.has_parquet(lake.programme.counts_table):
        lake.seed(data.table(lake.programme.counts_table))


def bootstrap_lakes(
    data: Dataset, warehouse: Warehouse, programmes: Sequence[Programme] = PROGRAMMES
) -> None:
    """Seed the lakes if they are in the data folder, where they take precedence over the input count tables."""
    if warehouse.root == data.folder:
        for programme in programmes:
            seed_lake(data, data.lake(programme))


def update_lakes(
    data: Dataset, warehouse: Warehouse, listed: DataFrame, day_first: bool = False
) -> dict[Programme, DataFrame]:
    """Seed both lakes from the input count tables, load the ``listed`` files, and return each lake's counts."""
    run_concurrently(
        data.spark,
        *(
            partial(seed_lake, data, get_lake(warehouse, programme))
            for programme in PROGRAMMES
        ),
    )
    return load_listed_files(data, warehouse, listed, PROGRAMMES, day_first)


def load_listed_files(
    data: Dataset,
    warehouse: Warehouse,
    listed: DataFrame,
    programmes: Sequence[Programme],
    day_first: bool = False,
) -> dict[Programme, DataFrame]:
    """Load the deliveries for the listed file keys, publish the lakes and return each lake's counts.

    Name collisions and listed files that were never delivered go to the ``listing_findings`` report.
    """
    deliveries = data.deliveries()
    is_in_scope = is_csv(col("file_key")) & col("programme").isin(
        [programme.name for programme in programmes]
    )

    def load(programme: Programme) -> DataFrame:
        lake = get_lake(warehouse, programme)
        load_deliveries(lake, deliveries, listed, day_first)
        return lake.publish(warehouse)

    def report_findings() -> None:
        warehouse.report(
            "listing_findings",
            listing_findings(listed.where(is_in_scope), deliveries.table),
        )

    *counts, _ = run_concurrently(
        data.spark,
        *(partial(load, programme) for programme in programmes),
        report_findings,
    )
    return dict(zip(programmes, counts))


def load_deliveries(
    lake: CountLake,
    deliveries: count_files.Deliveries,
    listed: DataFrame | None = None,
    day_first: bool = False,
) -> None:
    """Load the latest delivery of each of the programme's files, unless the lake has it or a newer one.

    If ``listed`` is given, only deliveries whose ``file_key`` appears in it are considered. Deduplication
    uses only keys and timestamps, so superseded deliveries are never parsed.
    """
    latest = count_files.get_latest_deliveries(deliveries.table, listed).where(
        col("programme") == lake.programme.name
    )
    _load_versions(
        lake,
        deliveries,
        lake.newer_versions(latest).withColumn("day_first", lit(day_first)),
    )


def _load_versions(
    lake: CountLake, deliveries: count_files.Deliveries, versions: DataFrame
) -> None:
    versions = materialize(versions, "versions_to_load")
    n_files = versions.count()
    logger.info("Found %d %s files to load.", n_files, lake.programme.name)
    if n_files:
        records = deliveries.records(
            versions.select("delivery_id", "published_at", "source_file", "day_first")
        )
        entries = lake.replace_files(
            versions, count_files.select_loadable_records(records, col("day_first"))
        )
        _log_load(lake.programme, entries)


def _find_wrong_date_order_files(
    loaded: DataFrame, deliveries: count_files.Deliveries
) -> DataFrame:
    """Return loaded versions whose unambiguous dates mostly contradict ``day_first``, with that flag inverted."""
    day_first = col("day_first")
    day_first_margin = col("n_day_first") - col("n_month_first")
    date_stats = loaded.join(
        date_order(deliveries.records(loaded.select("delivery_id", "published_at"))),
        "delivery_id",
    )
    misparsed = date_stats.where(
        when(day_first, day_first_margin < 0).otherwise(day_first_margin > 0)
    )
    return misparsed.select(loaded.columns).withColumn("day_first", ~day_first)


def _select_named_files(loaded: DataFrame, files: Mapping[str, bool]) -> DataFrame:
    name = col("source_file")
    return loaded.where(name.isin(list(files))).withColumn(
        "day_first", name.isin(list(filter(files.get, files)))
    )


def _log_load(programme: Programme, entries: DataFrame) -> None:
    is_unusable = (col("n_rows") == 0) & (col("n_rejected") > 0)
    n_rows, n_rejected, n_unusable = entries.agg(
        F.sum("n_rows"), F.sum("n_rejected"), count_if(is_unusable)
    ).first()
    logger.info(
        "Loaded %d %s counts and rejected %d records.",
        n_rows,
        programme.name,
        n_rejected,
    )
    if n_unusable:
        logger.warning(
            "%d %s files had only rejected records; has their layout changed?",
            n_unusable,
            programme.name,
        )


def _get_file_states(lake: CountLake, counts: DataFrame) -> DataFrame:
    previous_versions = lake.ledger().select(
        "source_file",
        col(BATCH_COLUMN).alias("replaces_batch_no"),
        col("n_rows").alias("rows_replaced"),
    )
    file_totals = counts.groupBy("source_file").agg(
        count("*").alias("n_stored"), try_sum("count_value").alias("total")
    )
    is_seeded = col("delivery_id").isNull()
    is_new = col("replaces_batch_no").isNull()
    return (
        first_per_key(lake.changes(), ["source_file"], [desc(BATCH_COLUMN)])
        .join(previous_versions, ["source_file", "replaces_batch_no"], "left")
        .join(file_totals, "source_file", "left")
        .select(
            "source_file",
            when(is_seeded, "kept")
            .when(is_new, "added")
            .otherwise("replaced")
            .alias("action"),
            when(is_seeded, col("n_rows"))
            .otherwise(zeroifnull("rows_replaced"))
            .alias("rows_before"),
            zeroifnull("n_stored").alias("rows_after"),
            col("total").alias("total_count"),
        )
    )
