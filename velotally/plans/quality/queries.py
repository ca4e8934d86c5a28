"""Queries that detect and handle invalid, missing and duplicate counts."""

from pyspark.sql import DataFrame, SparkSession

from velotally.dataset import Dataset
from velotally.jobs import upkeep
from velotally.operators import count_quality, day_slots, sites
from velotally.plans.shared import run_job
from velotally.programmes import STRATEGIC


def validate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate counts and report, per file, the number of valid rows and of quarantined rows by reason."""
    return run_job(upkeep.validate_counts, spark, data_dir)


def dedupe_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one count per observation, resolving repeated rows, recounts and redelivered files."""
    return count_quality.dedupe_counts(Dataset(spark, data_dir).counts())


def cleaned_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicates, negative counts and partial days distort each published strategic daily flow."""
    return count_quality.cleaned_flows(Dataset(spark, data_dir).staged(STRATEGIC)).drop(
        "programme"
    )


def site_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unregistered sites in the counts, with suggested fixes, and registered sites with no counts."""
    data = Dataset(spark, data_dir)
    return count_quality.site_reference_check(data.counts(), data.sites())


def count_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strategic counts that are outliers for their site and hour."""
    return count_quality.count_outliers(Dataset(spark, data_dir).counts(STRATEGIC))


def survey_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed and missing 15-minute intervals by survey day and direction."""
    return day_slots.compute_completeness(Dataset(spark, data_dir).counts())


def fill_count_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing 15-minute intervals across short gaps in the strategic counts."""
    return day_slots.interpolate_gaps(Dataset(spark, data_dir).staged(STRATEGIC))


def expand_partial_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return strategic weekday totals, scaling partial days up to 16 hours."""
    data = Dataset(spark, data_dir)
    return day_slots.expand_partial_days(data.staged(STRATEGIC), data.dimension())


def stratified_site_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a deterministic 10% sample of sites for audit recounts, stratified by area and road type."""
    return sites.sample_strata(Dataset(spark, data_dir).dimension())


def approx_survey_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sites and site-days surveyed, by programme and year and in total."""
    return run_job(upkeep.summarize_coverage, spark, data_dir)
