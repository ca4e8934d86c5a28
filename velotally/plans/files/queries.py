"""Inspect the publisher's listings and delivered files before ingestion."""

from pyspark.sql import DataFrame, SparkSession

from velotally.dataset import Dataset
from velotally.jobs import ingest
from velotally.operators import file_quality, legacy_repair, reconciliation, repair
from velotally.plans.shared import run_job
from velotally.sources.count_files import Deliveries, select_count_rows
from velotally.sources.file_parts import AFTER_COMPLETE_LINE
from velotally.sources.lines import explode_numbered_lines
from velotally.sources.listing import extract_count_files, read_pages
from velotally.sources.site_files import build_site_file_report, site_records


def discover_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each programme's files in the saved listing and report unreadable pages."""
    return run_job(ingest.discover_files, spark, data_dir)


def classify_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number every delivered line and classify it as blank, short, complete or long."""
    return legacy_repair.classify_lines(
        explode_numbered_lines(_load_deliveries(spark, data_dir).blocks())
    )


def repair_count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each delivery's records, marking them as intact, merged from multiple lines or rejected."""
    return repair.repair_records(_load_deliveries(spark, data_dir).blocks())


def legacy_record_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records the legacy loader would accept from each delivery, to explain historical loads."""
    return legacy_repair.legacy_records(
        _load_deliveries(spark, data_dir).blocks(AFTER_COMPLETE_LINE)
    )


def legacy_load_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records the legacy loader would drop or wrongly accept per delivery, to identify files to reload."""
    legacy = legacy_record_repair(spark, data_dir)
    repaired = repair_count_records(spark, data_dir)
    return legacy_repair.compare_loader_records(
        _load_deliveries(spark, data_dir).table, legacy, repaired
    )


def parse_count_files(
    spark: SparkSession, data_dir: str, day_first: bool = False
) -> DataFrame:
    """Parse every delivery into typed count rows."""
    return select_count_rows(_load_deliveries(spark, data_dir).all_records(), day_first)


def file_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's row count and the number of rows missing a date, path or count."""
    return file_quality.build_quality_profile(
        _load_deliveries(spark, data_dir).table, parse_count_files(spark, data_dir)
    )


def ingest_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows retained and dropped at each ingestion stage, per delivery."""
    deliveries = _load_deliveries(spark, data_dir)
    return file_quality.audit_row_counts(deliveries.parts(), deliveries.all_records())


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each CSV delivery's header with the expected header."""
    return file_quality.header_drift(_load_deliveries(spark, data_dir).parts())


def date_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer day-first or month-first order and count ambiguous dates for each delivery with slash-separated dates."""
    return file_quality.date_order(_load_deliveries(spark, data_dir).all_records())


def listing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file name is listed, delivered and loaded."""
    data = Dataset(spark, data_dir)
    listed_files = extract_count_files(read_pages(data.table("bucket_listings")))
    return reconciliation.reconcile_files(
        listed_files, data.table("count_files"), data.counts()
    )


def revision_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows the next load would keep, remove and add for each loaded file that was redelivered and relisted."""
    data = Dataset(spark, data_dir)
    listed_files = extract_count_files(read_pages(data.table("bucket_listings")))
    return reconciliation.diff_pending_revisions(
        data.deliveries(), listed_files, data.counts()
    )


def site_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered site list is rejected, with its empty, duplicate and retained row counts."""
    files = Dataset(spark, data_dir).table("site_files")
    return build_site_file_report(files, site_records(files))


def _load_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    return Dataset(spark, data_dir).deliveries()
