"""Model-based trends, imputation and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from velotally.dataset import Dataset
from velotally.functions.periods import BASE_YEAR
from velotally.jobs import estimates
from velotally.models import additive, bootstrap, clusters, link_flows, panel
from velotally.operators import trends
from velotally.plans.shared import REPORT_YEAR, run_job
from velotally.programmes import STRATEGIC
from velotally.spatial.overlay import snap_sites


def site_flow_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's long-term annual growth."""
    return trends.fit_site_trends(Dataset(spark, data_dir).site_years())


def growth_confidence_interval(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Estimate each area's growth from 2019 to ``year``, with a 95% bootstrap confidence interval."""
    data = Dataset(spark, data_dir)
    return bootstrap.bootstrap_growth_interval(
        data.site_years(STRATEGIC), data.dimension(), BASE_YEAR, year
    )


def fill_site_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each strategic site's flow for every year, imputing the years without counts."""
    return panel.fill_site_years(Dataset(spark, data_dir).site_years(STRATEGIC))


def expected_flow_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each strategic site's observed flow with the flow predicted from area, road type and year."""
    data = Dataset(spark, data_dir)
    return additive.estimate_expected_flows(
        data.site_years(STRATEGIC), data.dimension()
    )


def site_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the strategic sites into three clusters by weekday flow profile."""
    return clusters.cluster_profiles(
        clusters.build_weekday_profiles(Dataset(spark, data_dir).staged(STRATEGIC))
    )


def forecast_site_flow(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Forecast each strategic site's flow for ``year``. See the ``forecast_errors`` report for accuracy."""
    return run_job(estimates.forecast_flows, spark, data_dir, year=year)


def predict_interval_counts(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the strategic counts for ``year`` with predictions from a saved model trained on earlier years."""
    return run_job(estimates.train_interval_model, spark, data_dir, year=year)


def estimate_link_flows(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return observed or estimated weekday flow and cycle-kilometres for every road link in ``year``."""
    data = Dataset(spark, data_dir)
    links, dimension = data.links(), data.dimension()
    observed_flows = link_flows.compute_counted_link_flows(
        data.site_years(STRATEGIC), snap_sites(dimension, links), dimension, year
    )
    return link_flows.estimate_link_flows(
        link_flows.build_link_features(links, data.zones(), data.routes()),
        observed_flows,
    )
