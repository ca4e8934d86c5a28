"""Jobs that ingest delivered site lists into the warehouse."""

from pyspark.sql import DataFrame

from velotally.dataset import SITES_FOLDER, Dataset
from velotally.operators.sites import deduplicate_sites, merge_sites
from velotally.session import run_concurrently
from velotally.sources.schemas import SITE_COLUMNS, STORED_SITE_SCHEMA
from velotally.sources.site_files import (
    deduplicate_site_records,
    build_site_file_report,
    site_records,
)
from velotally.storage.batches import BATCH_COLUMN
from velotally.storage.scratch import materialize
from velotally.storage.warehouse import Warehouse


def ingest_sites(data: Dataset, warehouse: Warehouse) -> DataFrame:
    """Overwrite the ``monitoring_locations`` table with the delivered site lists, deduplicated by site id.

    The ``site_list_audit`` report shows which files were rejected and how many rows were dropped per file.
    """
    files = data.table("site_files")
    records = materialize(site_records(files), "site_records")
    incoming_sites = (
        deduplicate_site_records(records)
        .select(*SITE_COLUMNS)
        .toDF(*STORED_SITE_SCHEMA.names)
    )
    stored_sites, _ = run_concurrently(
        data.spark,
        lambda: warehouse.store("monitoring_locations", incoming_sites, SITES_FOLDER),
        lambda: warehouse.report(
            "site_list_audit", build_site_file_report(files, records)
        ),
    )
    return stored_sites.toDF(*SITE_COLUMNS)


def merge_site_register(data: Dataset, warehouse: Warehouse) -> DataFrame:
    """Upsert the delivered site lists into the stored register, keeping sites that are no longer listed.

    The register is seeded from the ``site_register`` input. Each merge is written as a new
    version, and the ``merged_sites`` view switches to it only once the write is complete.
    """
    versions = Dataset(data.spark, warehouse.root).site_versions()
    if not versions.batches():
        versions.write(deduplicate_sites(data.table("site_register")), 0)
    last_batch = versions.last_batch()
    incoming_sites = deduplicate_site_records(site_records(data.table("site_files")))
    versions.write(
        merge_sites(versions.read([last_batch]), incoming_sites), last_batch + 1
    )
    table = versions.register(warehouse, "site_versions")
    return warehouse.view(
        "merged_sites",
        f"SELECT * EXCEPT ({BATCH_COLUMN}) FROM {table} WHERE {BATCH_COLUMN} = {last_batch + 1}",
    )
