"""Shared constants and helpers for the built-in queries."""

from collections.abc import Callable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from velotally.dataset import Dataset
from velotally.storage.warehouse import Warehouse

# Queries report on the last full year of counts unless they are given another date or year.
REPORT_YEAR = 2024
REPORT_DATE = date(REPORT_YEAR + 1, 6, 30)


def run_job(
    job: Callable[..., DataFrame], spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Run a job on ``data_dir``, writing to a new scratch warehouse in the cluster's shared directory."""
    return job(
        Dataset(spark, data_dir), Warehouse.scratch(spark, job.__name__), **options
    )
