"""Jobs that import and export counts in the legacy object lake layout: one Parquet object per count file."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_sum

from velotally.dataset import Dataset
from velotally.jobs.ingest import get_lake, seed_lake
from velotally.programmes import PROGRAMMES, Programme, union_by_programme
from velotally.session import run_concurrently
from velotally.sources import object_lake
from velotally.sources.inputs import read_plain_files
from velotally.sources.schemas import DATE, LONG, build_schema
from velotally.storage import folders
from velotally.storage.scratch import materialize
from velotally.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Compare times as numbers, because min() on a string column makes Spark use a sort-based aggregate.
_TOTALS_INPUT_SCHEMA = build_schema(survey_date=DATE, start_time=LONG, count_value=LONG)


def import_object_lake(
    data: Dataset,
    warehouse: Warehouse,
    old_lake: str | None = None,
    programmes: Sequence[Programme] = PROGRAMMES,
) -> DataFrame:
    """Import the legacy loader's Parquet objects into the lake, keeping its other files, and return its counts.

    Objects are read from ``old_lake``, or by default from the ``lake_objects`` input. Each replaces the rows of its
    source file. An upload is imported only once, so reruns are idempotent and never overwrite a later delivery. The
    ``object_findings`` report lists the unreadable, superseded and ignored objects.
    """
    objects = (
        read_plain_files(data.spark, old_lake, "lake_objects")
        if old_lake
        else data.table("lake_objects")
    )
    lakes = [get_lake(warehouse, programme) for programme in programmes]
    classified, *_ = run_concurrently(
        data.spark,
        lambda: materialize(object_lake.classify_objects(objects), "judged_objects"),
        *(partial(seed_lake, data, lake) for lake in lakes),
    )
    is_selected = col("status") == object_lake.CHOSEN

    def load(programme: Programme) -> DataFrame:
        lake = get_lake(warehouse, programme)
        selected = classified.where(is_selected & (col("programme") == programme.name))
        new_uploads = materialize(lake.unseen_uploads(selected), "new_uploads")
        if not new_uploads.isEmpty():
            contents = objects.join(new_uploads, object_lake.UPLOAD_KEY).select(
                "source_file", "content"
            )
            lake.replace_files(new_uploads, object_lake.read_object_counts(contents))
        return lake.publish(warehouse)

    def report_findings() -> None:
        findings = warehouse.report("object_findings", classified.where(~is_selected))
        if not findings.where(col("status") == object_lake.UNREADABLE).isEmpty():
            logger.warning(
                "Some objects are unreadable; see %s.",
                warehouse.full_name("object_findings"),
            )

    *counts, _ = run_concurrently(
        data.spark,
        *(partial(load, programme) for programme in programmes),
        report_findings,
    )
    return union_by_programme(dict(zip(programmes, counts)))


def export_object_lake(
    data: Dataset, warehouse: Warehouse, old_lake: str | None = None
) -> DataFrame:
    """Export the counts as one Parquet object per count file, and return control totals read from the objects.

    Objects are written under ``old_lake`` (default ``exports/objects``) with the names, headers and types that the legacy
    warehouse's external tables expect. A rerun overwrites these objects and leaves any others unchanged.
    """
    location = folders.qualify_path(
        data.spark, old_lake or warehouse.path("exports/objects")
    )
    written_objects = object_lake.write_objects(data.counts(), location)
    return (
        object_lake.read_objects(written_objects, location, _TOTALS_INPUT_SCHEMA)
        .groupBy(*written_objects.columns)
        .agg(
            count("*").alias("n_rows"),
            try_sum("count_value").alias("total_count"),
            F.min("survey_date").alias("first_date"),
            F.max("survey_date").alias("last_date"),
            object_lake.format_time_of_day(F.min("start_time")).alias("first_time"),
            object_lake.format_time_of_day(F.max("start_time")).alias("last_time"),
        )
    )
