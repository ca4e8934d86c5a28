"""Scheduler entry point for the end-to-end daily job."""

from datetime import date

from pyspark.sql import DataFrame

from velotally.dataset import Dataset
from velotally.jobs.build import build_count_models, build_site_dimension
from velotally.jobs.ingest import require_listed_files, update_lakes
from velotally.jobs.lengths import ingest_lengths
from velotally.jobs.sites import ingest_sites
from velotally.programmes import PROGRAMMES
from velotally.session import run_concurrently
from velotally.storage.warehouse import Warehouse


def daily_refresh(
    data: Dataset,
    warehouse: Warehouse,
    as_of: date | None = None,
    day_first: bool = False,
) -> DataFrame:
    """Load the day's count files, sites and lengths, rebuild every model, and return ``flow_change``.

    ``as_of`` defaults to today. Files already loaded by a previous or interrupted run are skipped,
    so the job is safe to rerun. Models are rebuilt only after all three loads have succeeded.
    Raises ``EmptyListingError`` before loading anything if a programme has no listed CSV file.
    """
    listed = require_listed_files(data, warehouse, PROGRAMMES)
    _, sites_df, _ = run_concurrently(
        data.spark,
        lambda: update_lakes(data, warehouse, listed, day_first),
        lambda: ingest_sites(data, warehouse),
        lambda: ingest_lengths(data, warehouse),
    )
    build_site_dimension(warehouse, sites_df)
    build_count_models(warehouse, as_of or date.today())
    return warehouse.read("flow_change")
