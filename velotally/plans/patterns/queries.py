"""Cycling patterns by time, travel mode and weather."""

from pyspark.sql import DataFrame, SparkSession

from velotally.dataset import Dataset
from velotally.operators import day_slots, patterns
from velotally.programmes import STRATEGIC
from velotally.storage.scratch import materialize


def peak_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest weekday 15-minute intervals in each area."""
    data = Dataset(spark, data_dir)
    return patterns.peak_periods(data.staged(STRATEGIC), data.dimension())


def weekday_weekend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekday and weekend hourly profiles by area and road type."""
    data = Dataset(spark, data_dir)
    return patterns.weekday_weekend_profile(data.staged(STRATEGIC), data.dimension())


def commute_tides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each strategic site's dominant peak flow direction and whether it has reversed since 2019."""
    return patterns.commute_tides(Dataset(spark, data_dir).staged(STRATEGIC))


def survey_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute window of each strategic survey weekday."""
    return day_slots.find_peak_hours(Dataset(spark, data_dir).staged(STRATEGIC))


def active_mode_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each non-motorised mode's share of the counts by programme, year and area."""
    data = Dataset(spark, data_dir)
    return patterns.active_mode_share(data.counts(), data.dimension())


def weather_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the reduction in cycling during wet weather for each area."""
    data = Dataset(spark, data_dir)
    return patterns.weather_effect(data.staged(STRATEGIC), data.dimension())


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of 15-minute weekday counts by area and road type."""
    data = Dataset(spark, data_dir)
    return patterns.estimate_count_quantiles(
        data.staged(STRATEGIC), materialize(data.dimension(), "dimension")
    )
