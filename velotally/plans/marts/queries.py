"""Queries that build dimension and fact tables, individually or together. Each build uses a new warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from velotally.dataset import Dataset
from velotally.jobs import build, daily
from velotally.operators.sites import stage_sites
from velotally.operators.staging import preview
from velotally.plans.shared import REPORT_DATE, run_job
from velotally.programmes import (
    CYCLEWAYS,
    PROGRAMMES,
    STRATEGIC,
    Programme,
    union_by_programme,
)
from velotally.sources.schemas import COUNT_COLUMNS
from velotally.storage.warehouse import Warehouse

# The deliveries cover the year after the lake's latest year, so the refresh reports one year later.
REFRESH_DATE = date(REPORT_DATE.year + 1, 3, 1)


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    limit: int | None = None,
) -> DataFrame:
    """Build and test all models, and return each model's kind and size."""
    return run_job(build.build_warehouse, spark, data_dir, as_of=as_of, limit=limit)


def daily_refresh(
    spark: SparkSession, data_dir: str, as_of: date = REFRESH_DATE
) -> DataFrame:
    """Run the full daily job and return each site's change against its baselines."""
    return run_job(daily.daily_refresh, spark, data_dir, as_of=as_of)


def site_code_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lookups of the area and road codes in use, with their descriptions."""
    staged = stage_sites(Dataset(spark, data_dir).sites())
    return build.build_code_lookups(Warehouse.scratch(spark, "lookups"), staged)


def site_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the site dimension: one row per registered site, with its area and road type decoded."""
    return build.build_site_dimension(
        Warehouse.scratch(spark, "dimension"), Dataset(spark, data_dir).sites()
    )


def strategic_count_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the strategic count fact table with site attributes, excluding pedestrians."""
    return _build_count_facts(spark, data_dir, STRATEGIC)


def cycleway_count_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cycleways count fact table with site attributes, excluding motor traffic."""
    return _build_count_facts(spark, data_dir, CYCLEWAYS)


def staging_preview(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return a deterministic preview of each programme's staged rows for model development."""
    data = Dataset(spark, data_dir)
    return union_by_programme(
        {
            programme: preview(data.staged(programme).select(*COUNT_COLUMNS), limit)
            for programme in PROGRAMMES
        }
    )


def _build_count_facts(
    spark: SparkSession, data_dir: str, programme: Programme
) -> DataFrame:
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "facts")
    build.register_counts(data, warehouse, programme)
    build.build_site_dimension(warehouse, data.sites())
    build.publish_staged_counts(warehouse, programme)
    return build.build_count_facts(warehouse, programme)
