"""Streaming jobs that read from a data folder.

Each job processes all available new files and then stops. If ``interval`` is given,
it keeps running and polls for new files at that interval.
"""

from pyspark.sql import DataFrame

from velotally.dataset import Dataset
from velotally.jobs.ingest import bootstrap_lakes
from velotally.programmes import STRATEGIC
from velotally.storage.warehouse import Warehouse
from velotally.streaming import lake, summaries

# Process a backlog in micro-batches of this many files, so that an interruption loses little work.
FILES_PER_BATCH = 10_000


def watch_files(
    data: Dataset,
    warehouse: Warehouse,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    day_first: bool = False,
) -> DataFrame:
    """Load count files into the lake as they arrive, whether or not they are in the bucket listing.

    ``files_per_batch`` applies to the files of a Parquet table. Pending plain files are loaded in a single batch.
    """
    bootstrap_lakes(data, warehouse)
    if data.plain_folder("count_files"):
        return lake.ingest_changed_files(
            data.deliveries, warehouse, interval, day_first
        )
    return lake.ingest_arriving_files(
        data.stream("count_files", files_per_batch), warehouse, interval, day_first
    )


def watch_copies(
    data: Dataset,
    warehouse: Warehouse,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate incoming strategic counts into the ``distinct_counts`` table."""
    return lake.store_distinct_counts(
        data.stream(STRATEGIC.counts_table, files_per_batch), warehouse, interval
    )


def watch_flows(
    data: Dataset,
    warehouse: Warehouse,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Keep both programmes' daily flows up to date in ``live_daily_flow``."""
    counts = data.count_stream(files_per_batch=files_per_batch)
    return summaries.track_daily_flows(counts, data.dimension(), warehouse, interval)


def watch_loads(
    data: Dataset,
    warehouse: Warehouse,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track daily load volume, missing counts and late-arriving records in ``daily_loads``."""
    return summaries.track_loads(
        data.count_stream(files_per_batch=files_per_batch), warehouse, interval
    )


def watch_completion(
    data: Dataset,
    warehouse: Warehouse,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track the completeness of each strategic survey day in ``day_completion``."""
    return summaries.track_completion(
        data.stream(STRATEGIC.counts_table, files_per_batch), warehouse, interval
    )
