"""Load jobs, each run against a new warehouse."""

from pyspark.sql import DataFrame, SparkSession

from velotally.dataset import Dataset
from velotally.jobs import incremental, ingest, lengths, objects, sites, upkeep
from velotally.plans.shared import run_job
from velotally.programmes import CYCLEWAYS, STRATEGIC
from velotally.sources.schemas import COUNT_COLUMNS
from velotally.storage.warehouse import Warehouse


def ingest_cycleway_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the listed cycleways deliveries into an empty lake and return the counts."""
    return run_job(
        ingest.ingest_counts, spark, data_dir, programmes=[CYCLEWAYS]
    ).select(*COUNT_COLUMNS, "source_file")


def ingest_strategic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the listed strategic deliveries into an empty lake and return the counts."""
    return run_job(
        ingest.ingest_counts, spark, data_dir, programmes=[STRATEGIC]
    ).select(*COUNT_COLUMNS, "source_file")


def ingest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered site lists into a typed table with one row per site id."""
    return run_job(sites.ingest_sites, spark, data_dir)


def network_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network length in metres per area and road type, read back from the CSV that the models join to."""
    return run_job(lengths.ingest_lengths, spark, data_dir)


def replace_revised_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply new and revised deliveries to the existing lake and report the outcome per source file."""
    return run_job(ingest.replace_revised_files, spark, data_dir)


def reload_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the listed deliveries, reload files detected as day-first with that date order, and return the counts."""

    def ingest_and_reload(data: Dataset, warehouse: Warehouse) -> DataFrame:
        ingest.ingest_counts(data, warehouse)
        return ingest.reload_count_files(data, warehouse)

    return run_job(ingest_and_reload, spark, data_dir).select(
        "programme", "source_file", *COUNT_COLUMNS, "reloaded"
    )


def import_object_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the legacy loader's Parquet objects, replacing the matching files, and return the lake's counts."""
    return run_job(objects.import_object_lake, spark, data_dir).select(
        "programme", "source_file", *COUNT_COLUMNS
    )


def export_object_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the lake as one Parquet object per count file and return control totals."""
    return run_job(objects.export_object_lake, spark, data_dir)


def merge_site_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered site lists into the register and return it with each site's merge action."""
    return run_job(sites.merge_site_register, spark, data_dir)


def incremental_flow_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strategic daily flows inserted, updated or deleted by new and revised deliveries."""
    return run_job(incremental.refresh_flows, spark, data_dir)


def compact_count_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake into a single table and return control totals per programme and year."""
    return run_job(upkeep.compact_counts, spark, data_dir)
