"""Daily flows and flow trends at the counting sites."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from velotally.dataset import Dataset
from velotally.jobs import build
from velotally.operators import places, trends
from velotally.operators.data_tests import build_null_report
from velotally.operators.flows import (
    DAILY_FLOW_COLUMNS,
    enrich_flows,
    with_previous_year,
)
from velotally.operators.sites import site_dimension
from velotally.plans.shared import REPORT_DATE, run_job
from velotally.programmes import CYCLEWAYS, STRATEGIC, Programme


def strategic_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the core metric: average weekday daily flow per strategic site, wave and direction."""
    return _build_daily_flow(Dataset(spark, data_dir), STRATEGIC)


def cycleway_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average weekday daily flow per cycleways site, wave and direction."""
    return _build_daily_flow(Dataset(spark, data_dir), CYCLEWAYS)


def combined_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both programmes' daily flows for each site's most frequently counted season."""
    return Dataset(spark, data_dir).combined_flows()


def flow_change(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compare each site's maximum flow with last year, 2019 and 2015. Fails on a null site or flow."""
    return build.build_validated_flow_change(combined_flow(spark, data_dir), as_of)


def not_null_checks(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count nulls in each ``flow_change`` column and report whether the required columns pass the not-null check."""
    return build_null_report(
        trends.flow_change(combined_flow(spark, data_dir), as_of),
        build.REQUIRED_CHANGE_COLUMNS,
    )


def growth_status(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Classify each site's most recent flow as above, equal to or below its 2019 flow."""
    return trends.growth_status(combined_flow(spark, data_dir), as_of)


def direction_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each direction's share of a site's annual flow, and the change in share since 2019."""
    return trends.direction_shift(combined_flow(spark, data_dir))


def seasonal_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's autumn flow with its spring flow in the same year."""
    return trends.seasonal_variation(Dataset(spark, data_dir).flows())


def site_year_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's annual two-way flow with the flow from its previous counted year."""
    return with_previous_year(Dataset(spark, data_dir).site_years())


def annual_flow_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's annual average two-way flow with 2019 and 2015, using the dashboard's definition of change."""
    return trends.compute_annual_change(Dataset(spark, data_dir).site_years())


def panel_flow_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a like-for-like, chain-linked flow index per area from the strategic panel sites."""
    data = Dataset(spark, data_dir)
    panel = site_dimension(data.sites().where(col("on_panel") == 1))
    areas = panel.select("site_id", "functional_area").dropna()
    return trends.compute_chained_index(
        data.site_years(STRATEGIC).join(areas, "site_id")
    )


def recovery_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borough's annual flow after 2019 as a percentage of the 2019 flow at the same sites."""
    data = Dataset(spark, data_dir)
    return trends.recovery_by_borough(data.site_years(), data.dimension())


def busiest_sites(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` sites by flow for each programme and wave."""
    data = Dataset(spark, data_dir)
    return places.busiest_sites(data.flows(), data.dimension(), limit)


def flow_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of counted sites and their mean flow per year, by area and by borough."""
    data = Dataset(spark, data_dir)
    return places.flow_by_geography(data.site_years(), data.dimension())


def site_scorecard(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Export each site's location, flow, growth and ranking to CSV for the dashboard, and read it back."""
    return run_job(build.export_scorecard, spark, data_dir, as_of=as_of)


def _build_daily_flow(data: Dataset, programme: Programme) -> DataFrame:
    return enrich_flows(data.flows(programme), data.dimension()).select(
        *DAILY_FLOW_COLUMNS
    )
