"""Queries that run each streaming job over all available input, writing to a new warehouse."""

from pyspark.sql import DataFrame, SparkSession

from velotally.jobs import live
from velotally.plans.shared import run_job
from velotally.sources.schemas import COUNT_COLUMNS


def stream_ingest_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all deliveries into the lake and return the rows from the latest version of each file."""
    ingested_df = run_job(live.watch_files, spark, data_dir)
    return ingested_df.select(
        "programme", "source_file", "delivery_id", "line_no", *COUNT_COLUMNS
    )


def stream_dedupe_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate strategic counts, regardless of how often or how late duplicates arrive."""
    return run_job(live.watch_copies, spark, data_dir)


def stream_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update both programmes' daily flows as counts arrive."""
    return run_job(live.watch_flows, spark, data_dir)


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, missing counts and late-arriving records by load date."""
    return run_job(live.watch_loads, spark, data_dir)


def stream_survey_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the reporting progress and completion time of each strategic survey day."""
    return run_job(live.watch_completion, spark, data_dir)
