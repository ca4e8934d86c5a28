"""Aggregation of 15-minute counts into daily flows per site, wave and direction.

Counts are aggregated before any join. Map-side partial aggregation reduces a high-volume site to
a few rows, and site attributes are never shuffled with the raw counts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lag, lit, mode, when

from velotally.functions.periods import is_daytime, wave_season, wave_year
from velotally.operators.sites import with_site_attributes
from velotally.operators.staging import filter_daytime, filter_weekdays
from velotally.sources.schemas import DAILY_FLOW_SCHEMA

FLOW = "avg_weekday_daily_flow"
FLOW_KEY = ("programme", "site_id", "wave", "direction")
FLOW_SITE_ATTRIBUTES = (
    "road_type",
    "functional_area",
    "borough",
    "longitude",
    "latitude",
)
DAILY_FLOW_COLUMNS = tuple(DAILY_FLOW_SCHEMA.names)

# Sentinel for a null season when computing the mode; sorts after every real season.
_NO_SEASON = "~"


def total_count() -> Column:
    """Sum ``count_value`` as a double, which is exact for realistic counts and avoids overflow on outliers."""
    return F.sum(col("count_value").cast("double"))


def compute_round_totals(staged: DataFrame) -> DataFrame:
    """Sum weekday daytime counts per counting day, across dates, paths and modes.

    Partial days are not scaled up. Also supports streaming DataFrames.
    """
    daytime_counts = filter_daytime(filter_weekdays(staged))
    return daytime_counts.groupBy(*FLOW_KEY, "survey_round").agg(
        total_count().alias("round_total")
    )


def weekday_sums(staged: DataFrame) -> DataFrame:
    """Aggregate weekday counts per counting day for both flows and cycle-kilometres in a single pass.

    ``total`` and ``n_counts`` cover all hours. ``round_total`` is null for a day without daytime counts.
    """
    daytime_count = when(
        is_daytime(col("start_time")), col("count_value").cast("double")
    )
    return (
        filter_weekdays(staged)
        .groupBy(*FLOW_KEY, "survey_round")
        .agg(
            total_count().alias("total"),
            count("*").alias("n_counts"),
            F.sum(daytime_count).alias("round_total"),
        )
    )


def average_round_totals(round_totals: DataFrame) -> DataFrame:
    """Compute the mean round total and number of rounds per programme, site, wave and direction."""
    return (
        round_totals.groupBy(*FLOW_KEY)
        .agg(avg("round_total").alias(FLOW), count("*").alias("n_rounds"))
        .withColumn("year", wave_year(col("wave")))
    )


def compute_daily_flows(staged: DataFrame) -> DataFrame:
    """Compute the average weekday daily flow per programme, site, wave and direction."""
    return average_round_totals(compute_round_totals(staged))


def enrich_flows(flows: DataFrame, site_dim: DataFrame) -> DataFrame:
    """Add each site's stratum, borough and coordinates to the daily flows."""
    return with_site_attributes(flows, site_dim, *FLOW_SITE_ATTRIBUTES)


def keep_dominant_season(enriched_flows: DataFrame) -> DataFrame:
    """Filter flows to each site's most frequent season so that its years are comparable.

    The mode is taken over flow rows, so each site's window is bounded by its waves and directions.
    Ties are broken alphabetically. Sites with a null area are dropped, as are sites where a null
    season is more frequent than any named season.
    """
    season_mode = mode(coalesce("season", lit(_NO_SEASON)), deterministic=True)
    return (
        enriched_flows.where(col("functional_area").isNotNull())
        .withColumn("season", wave_season(col("wave")))
        .withColumn("dominant", season_mode.over(Window.partitionBy("site_id")))
        .where(col("season") == col("dominant"))
        .select(*DAILY_FLOW_COLUMNS, "season")
    )


def compute_wave_flows(flows: DataFrame) -> DataFrame:
    """Sum daily flows across directions into a two-way ``flow`` per programme, site and wave."""
    return flows.groupBy("programme", "site_id", "wave", "year").agg(
        F.sum(FLOW).alias("flow")
    )


def compute_site_year_flows(flows: DataFrame) -> DataFrame:
    """Compute the mean two-way ``flow`` and wave count ``n_waves`` per programme, site and year."""
    return (
        compute_wave_flows(repartition_dated_flows_by_site(flows))
        .groupBy("programme", "site_id", "year")
        .agg(avg("flow").alias("flow"), count("*").alias("n_waves"))
    )


def repartition_dated_flows_by_site(flows: DataFrame) -> DataFrame:
    """Drop flows with a null site or year, then repartition by site so later per-site steps share one shuffle."""
    return flows.where(
        col("site_id").isNotNull() & col("year").isNotNull()
    ).repartition("site_id")


def with_previous_year(site_years: DataFrame) -> DataFrame:
    """Add each site's previous observed year and that year's flow."""
    site_window = Window.partitionBy("programme", "site_id").orderBy("year")
    return site_years.withColumns(
        {
            "previous_year": lag("year").over(site_window),
            "previous_flow": lag("flow").over(site_window),
        }
    )
