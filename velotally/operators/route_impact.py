"""Measure the impact of new cycle routes at their monitoring sites. Before/after periods exclude the opening year."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    least,
    try_divide,
    when,
)

from velotally.functions.measures import pct_change
from velotally.functions.periods import wave_year
from velotally.operators.staging import filter_daytime, filter_weekdays
from velotally.programmes import MOTOR_MODES, MOTOR_TOTAL


def compare_before_after(site_years: DataFrame, openings: DataFrame) -> DataFrame:
    """Compare each route-monitoring site's mean annual flow before and after its first route opened."""
    return (
        _first_openings(openings, "site_id")
        .join(site_years, "site_id", "left")
        .groupBy("site_id", "opening_year")
        .agg(
            count(_before("year")).alias("years_before"),
            count(_value_after_opening("year")).alias("years_after"),
            avg(_before("flow")).alias("flow_before"),
            avg(_value_after_opening("flow")).alias("flow_after"),
        )
        .withColumn("pct_change", pct_change(col("flow_after"), col("flow_before")))
    )


def with_control_levels(
    route_years: DataFrame,
    control_years: DataFrame,
    dimension: DataFrame,
    openings: DataFrame,
) -> DataFrame:
    """Add ``opening_year`` and ``control_level`` to the annual flows of route-monitoring sites.

    The control level is the mean flow of sites in the same area that do not monitor a route. Years
    without a control level are dropped.
    """
    areas = dimension.select("site_id", "functional_area").dropna()
    control_levels = (
        control_years.join(openings.select("site_id").distinct(), "site_id", "anti")
        .join(areas, "site_id")
        .groupBy("functional_area", "year")
        .agg(avg("flow").alias("control_level"))
    )
    # Safe to broadcast: the row count is bounded by four area labels and four-digit years.
    return (
        route_years.join(_first_openings(openings, "site_id"), "site_id")
        .join(areas, "site_id")
        .join(broadcast(control_levels), ["functional_area", "year"])
    )


def compute_impact_vs_control(flows_with_controls: DataFrame) -> DataFrame:
    """Divide each site's growth ratio across a route opening by that of its control level over the same years."""

    def compute_growth_ratio(column: str) -> Column:
        return try_divide(avg(_value_after_opening(column)), avg(_before(column)))

    return (
        flows_with_controls.groupBy("site_id", "functional_area", "opening_year")
        .agg(
            compute_growth_ratio("flow").alias("site_ratio"),
            compute_growth_ratio("control_level").alias("control_ratio"),
            least(count(_before("year")), count(_value_after_opening("year"))).alias(
                "years_each_side"
            ),
        )
        .where(col("years_each_side") > 0)
        .drop("years_each_side")
        .withColumn("effect_ratio", try_divide("site_ratio", "control_ratio"))
    )


def compute_effect_by_route_age(flows_with_controls: DataFrame) -> DataFrame:
    """Compare observed and expected flow by years since opening, aggregated over all routes.

    Expected flow assumes that a site keeps its pre-opening ratio to its control level. Effect ratios
    near 1 before opening indicate comparable controls; later ratios show how the effect develops.
    """
    site_window = Window.partitionBy("site_id")
    baseline_ratio = try_divide(
        avg(_before("flow")).over(site_window),
        avg(_before("control_level")).over(site_window),
    )
    return (
        flows_with_controls.withColumn(
            "expected", col("control_level") * baseline_ratio
        )
        .where(col("expected").isNotNull())
        .groupBy((col("year") - col("opening_year")).alias("years_since_opening"))
        .agg(
            count("*").alias("n_sites"),
            F.sum("flow").alias("flow"),
            F.sum("expected").alias("expected_flow"),
        )
        .withColumn("effect_ratio", try_divide("flow", "expected_flow"))
    )


def compute_traffic_impact(counts: DataFrame, openings: DataFrame) -> DataFrame:
    """Compare daily motor traffic along each route before and after it opened, using unfiltered counts.

    When a day has a motor total, its per-class counts are ignored to avoid double counting.
    """
    is_total = col("travel_mode") == MOTOR_TOTAL
    vehicles = col("count_value").cast("double")
    site_years = (
        filter_daytime(filter_weekdays(counts))
        .where(col("travel_mode").isin(*MOTOR_MODES) & col("count_value").isNotNull())
        .groupBy("site_id", "wave", "survey_round")
        .agg(
            coalesce(F.sum(when(is_total, vehicles)), F.sum(vehicles)).alias("vehicles")
        )
        .groupBy("site_id", wave_year(col("wave")).alias("year"))
        .agg(F.sum("vehicles").alias("vehicles"), count("*").alias("days"))
    )
    return (
        _first_openings(openings, "route_id", "site_id")
        .join(site_years, "site_id")
        .groupBy("route_id", "site_id")
        .agg(
            (F.sum(_before("vehicles")) / F.sum(_before("days"))).alias("before"),
            (
                F.sum(_value_after_opening("vehicles"))
                / F.sum(_value_after_opening("days"))
            ).alias("after"),
        )
        .dropna()
        .groupBy("route_id")
        .agg(
            count("*").alias("n_sites"),
            F.sum("before").alias("motor_before"),
            F.sum("after").alias("motor_after"),
        )
        .withColumn("motor_ratio", try_divide("motor_after", "motor_before"))
    )


def _first_openings(openings: DataFrame, *keys: str) -> DataFrame:
    valid_openings = openings.dropna(subset=[*keys, "opening_year"])
    return valid_openings.groupBy(*keys).agg(
        F.min("opening_year").alias("opening_year")
    )


def _before(column: str) -> Column:
    return when(col("year") < col("opening_year"), col(column))


def _value_after_opening(column: str) -> Column:
    return when(col("year") > col("opening_year"), col(column))
