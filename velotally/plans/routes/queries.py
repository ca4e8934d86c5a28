"""Before-and-after studies of new cycle routes."""

from pyspark.sql import DataFrame, SparkSession

from velotally.dataset import Dataset
from velotally.operators import route_impact
from velotally.programmes import CYCLEWAYS, STRATEGIC


def route_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare flow at each route's sites before and after the route opened."""
    data = Dataset(spark, data_dir)
    return route_impact.compare_before_after(
        data.site_years(CYCLEWAYS), data.table("route_openings")
    )


def route_impact_vs_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare growth at each route's sites with controls: the area's strategic sites that monitor no route."""
    return route_impact.compute_impact_vs_control(
        _load_years_with_controls(spark, data_dir)
    )


def route_effect_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of new routes by year relative to opening, including pre-opening years."""
    return route_impact.compute_effect_by_route_age(
        _load_years_with_controls(spark, data_dir)
    )


def route_traffic_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare motor traffic along each route before and after it opened."""
    data = Dataset(spark, data_dir)
    return route_impact.compute_traffic_impact(
        data.counts(CYCLEWAYS), data.table("route_openings")
    )


def _load_years_with_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return route_impact.with_control_levels(
        data.site_years(CYCLEWAYS),
        data.site_years(STRATEGIC),
        data.dimension(),
        data.table("route_openings"),
    )
