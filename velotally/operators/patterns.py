"""Cycling patterns by time of day, travel mode and weather.

Each report aggregates counts per site before joining to the site dimension.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    lower,
    percentile_approx,
    struct,
    trim,
    try_divide,
    when,
)

from velotally.functions.measures import share_of_group
from velotally.functions.periods import (
    BASE_YEAR,
    WEEKDAY,
    WEEKEND,
    hour_of_day,
    is_daytime,
    is_quarter_hour,
    wave_year,
)
from velotally.functions.weather import is_dry, is_wet
from velotally.operators.flows import total_count
from velotally.operators.joins import join_lookup
from velotally.operators.ranking import top_per_key
from velotally.operators.sites import STRATUM, with_site_attributes
from velotally.operators.staging import filter_weekdays
from velotally.programmes import MOTOR_MODES

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
RUSH_HOURS = {"morning": ("07:00:00", "10:00:00"), "evening": ("16:00:00", "19:00:00")}


def peak_periods(staged: DataFrame, site_dim: DataFrame, limit: int = 5) -> DataFrame:
    """Return each area's top weekday 15-minute slots by mean count, breaking ties by earliest start."""
    slot_means = (
        filter_weekdays(staged)
        .where(is_quarter_hour(col("start_time")))
        .groupBy("site_id", "start_time")
        .agg(total_count().alias("total"), F.count("*").alias("n_rows"))
        .join(site_dim.select("site_id", "functional_area").dropna(), "site_id")
        .groupBy("functional_area", "start_time")
        .agg(
            (F.sum("total") / F.sum("n_rows")).alias("mean_count"),
            F.sum("n_rows").alias("n_rows"),
        )
    )
    peaks = top_per_key(
        slot_means,
        ["functional_area"],
        [desc("mean_count"), "start_time"],
        limit,
        "slot_rank",
    )
    return peaks.select(
        "functional_area", "slot_rank", "start_time", "mean_count", "n_rows"
    )


def weekday_weekend_profile(staged: DataFrame, site_dim: DataFrame) -> DataFrame:
    """Compute the mean weekday and weekend 15-minute counts per stratum and hour of day."""

    def compute_mean(day_type: str) -> Column:
        matches_day_type = col("day_type") == day_type
        return F.sum(when(matches_day_type, col("total"))) / F.sum(
            when(matches_day_type, col("n_rows"))
        )

    return (
        staged.where(
            col("start_time").isNotNull() & col("day_type").isin(WEEKDAY, WEEKEND)
        )
        .groupBy(
            "site_id", "day_type", hour_of_day(col("start_time")).alias("hour_of_day")
        )
        .agg(total_count().alias("total"), F.count("*").alias("n_rows"))
        .join(site_dim.select("site_id", *STRATUM).dropna(), "site_id")
        .groupBy(*STRATUM, "hour_of_day")
        .agg(
            compute_mean(WEEKDAY).alias("weekday_mean"),
            compute_mean(WEEKEND).alias("weekend_mean"),
        )
        .withColumn("weekend_ratio", try_divide("weekend_mean", "weekday_mean"))
    )


def commute_tides(staged: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Find the dominant direction and its share of riders in each weekday rush hour, per site and year.

    ``is_tidal`` means the morning and evening directions differ; ``has_turned`` means the morning direction
    differs from the base year's. Ties are broken alphabetically. The direction is null if there are no riders.
    """
    period_totals = [
        F.sum(
            when(is_daytime(col("start_time"), *bounds), col("count_value")).otherwise(
                0
            )
        ).alias(period)
        for period, bounds in RUSH_HOURS.items()
    ]
    direction_aggs = []
    for period in RUSH_HOURS:
        has_riders = F.sum(period) > 0
        dominant_direction = F.min(struct(-col(period), "direction"))["direction"]
        direction_aggs.append(
            when(has_riders, dominant_direction).alias(f"{period}_direction")
        )
        direction_aggs.append(
            when(has_riders, F.max(period) / F.sum(period)).alias(f"{period}_share")
        )
    morning = col("morning_direction")
    base_morning = F.max(when(col("year") == base_year, morning)).over(
        Window.partitionBy("site_id")
    )
    return (
        filter_weekdays(staged)
        .where(
            col("site_id").isNotNull()
            & col("direction").isNotNull()
            & (col("count_value") >= 0)
        )
        .withColumn("year", wave_year(col("wave")))
        .groupBy("site_id", "year", "direction")
        .agg(*period_totals)
        .groupBy("site_id", "year")
        .agg(*direction_aggs)
        .withColumns(
            {
                "is_tidal": morning != col("evening_direction"),
                "has_turned": morning != base_morning,
            }
        )
        .where(col("year").isNotNull())
    )


def active_mode_share(counts: DataFrame, site_dim: DataFrame) -> DataFrame:
    """Compute each non-motor mode's share per programme, year and area from the unfiltered counts.

    Mode names are trimmed and lowercased before grouping.
    """
    site_totals = (
        counts.where(col("count_value").isNotNull() & col("travel_mode").isNotNull())
        .groupBy("programme", "site_id", "wave", "travel_mode")
        .agg(F.sum("count_value").alias("total_count"))
        .withColumns(
            {"year": wave_year(col("wave")), "mode_name": lower(trim("travel_mode"))}
        )
        .where(
            col("year").isNotNull()
            & ~col("mode_name").isin(*(mode.lower() for mode in MOTOR_MODES))
        )
    )
    group_cols = ("programme", "year", "functional_area")
    return (
        with_site_attributes(site_totals, site_dim, "functional_area")
        .groupBy(*group_cols, "mode_name")
        .agg(F.sum("total_count").alias("total_count"))
        .withColumn("share", share_of_group("total_count", *group_cols))
    )


def weather_effect(staged: DataFrame, site_dim: DataFrame) -> DataFrame:
    """Compare weekday cycling in wet and dry weather per area.

    Only cells observed in both conditions are compared. A cell is one combination of site, wave,
    direction, path, mode and time of day, which controls for where and when it rained.
    """
    weather = col("weather")
    count = col("count_value")
    site_totals = (
        filter_weekdays(staged)
        .where(col("site_id").isNotNull())
        .groupBy(
            "site_id", "wave", "direction", "path_type", "travel_mode", "start_time"
        )
        .agg(
            avg(when(is_dry(weather), count)).alias("dry"),
            avg(when(is_wet(weather), count)).alias("wet"),
        )
        .dropna(subset=["dry", "wet"])
        .groupBy("site_id")
        .agg(
            F.count("*").alias("n_cells"),
            F.sum("dry").alias("dry_total"),
            F.sum("wet").alias("wet_total"),
        )
    )
    return (
        with_site_attributes(site_totals, site_dim, "functional_area")
        .groupBy("functional_area")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_cells", "dry_total", "wet_total"))
        )
        .withColumn("wet_to_dry", try_divide("wet_total", "dry_total"))
    )


def estimate_count_quantiles(
    staged: DataFrame, materialized_site_dim: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate weekday count quantiles per stratum, with a relative rank error of at most ``1 / accuracy``."""
    estimates = percentile_approx("count_value", list(QUANTILES.values()), accuracy)
    counts = filter_weekdays(staged).select("site_id", "count_value")
    return (
        join_lookup(
            counts, materialized_site_dim.select("site_id", *STRATUM), ["site_id"]
        )
        .groupBy(*STRATUM)
        .agg(
            F.count("*").alias("n_rows"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
