"""Annual flow trends by site, direction, season and area."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    max_by,
    product,
    regr_slope,
    try_divide,
    when,
)

from velotally.functions.measures import pct_change, share_of_group
from velotally.functions.periods import BASE_YEAR, BASELINE_YEARS, wave_season
from velotally.operators.flows import (
    FLOW,
    repartition_dated_flows_by_site,
    compute_wave_flows,
    with_previous_year,
)


def flow_change(
    combined_flows: DataFrame,
    as_of: date,
    baseline_years: Sequence[int] = BASELINE_YEARS,
) -> DataFrame:
    """Compare each site's all-time maximum flow, as ``latest_flow``, with last year and the baseline years.

    Annual flow is the maximum across directions, waves and programmes. This is the dashboard's
    historical metric. It cannot show a decline; use ``growth_status`` for that.
    """
    return _compare_to_baselines(
        combined_flows, [F.max(FLOW).alias("latest_flow")], as_of, baseline_years
    )


def growth_status(
    combined_flows: DataFrame,
    as_of: date,
    baseline_years: Sequence[int] = BASELINE_YEARS,
) -> DataFrame:
    """Compare each site's most recent flow with last year and the baseline years.

    ``status`` is ``growing``, ``flat``, ``declining`` or ``no_baseline``, relative to the first baseline year.
    """
    annual_flows = (
        combined_flows.where(col("year").isNotNull())
        .groupBy("site_id", "year")
        .agg(F.max(FLOW).alias(FLOW))
    )
    latest_aggs = [
        F.max("year").alias("latest_year"),
        max_by(FLOW, "year").alias("latest_flow"),
    ]
    change = col(f"pct_change_since_{baseline_years[0]}")
    status = (
        when(change > 0, "growing")
        .when(change == 0, "flat")
        .when(change < 0, "declining")
    )
    comparison = _compare_to_baselines(annual_flows, latest_aggs, as_of, baseline_years)
    return comparison.withColumn("status", status.otherwise("no_baseline"))


def compute_annual_change(
    site_years: DataFrame, baseline_years: Sequence[int] = BASELINE_YEARS
) -> DataFrame:
    """Compare each site's annual two-way flow with its baseline years, and flag its latest year."""
    site_window = Window.partitionBy("programme", "site_id")
    year = col("year")
    base_flows = {
        base: F.max(when(year == base, col("flow"))).over(site_window)
        for base in baseline_years
    }
    return (
        site_years.select("programme", "site_id", year, "flow")
        .withColumns({f"flow_{base}": flow for base, flow in base_flows.items()})
        .withColumns(
            {
                f"pct_change_since_{base}": F.round(
                    pct_change(col("flow"), col(f"flow_{base}")), 2
                )
                for base in base_flows
            }
        )
        .withColumn("is_latest", year == F.max(year).over(site_window))
    )


def seasonal_variation(flows: DataFrame) -> DataFrame:
    """Compute mean two-way spring and autumn flows and their percentage difference per programme, site and year."""
    seasons = ("spring", "autumn")
    season = col("season")
    return (
        compute_wave_flows(repartition_dated_flows_by_site(flows))
        .withColumn("season", wave_season(col("wave")))
        .groupBy("programme", "site_id", "year")
        .agg(
            *(
                avg(when(season == name, col("flow"))).alias(f"{name}_flow")
                for name in seasons
            )
        )
        .dropna("all", subset=[f"{name}_flow" for name in seasons])
        .withColumn(
            "pct_difference", pct_change(col("autumn_flow"), col("spring_flow"))
        )
    )


def direction_shift(combined_flows: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Compute each direction's share of its site's annual flow, and the change in share since the base year."""
    base_year_share = when(col("year") == base_year, col("share"))
    return (
        combined_flows.dropna(subset=["year", "direction"])
        .groupBy("site_id", "year", "direction")
        .agg(avg(FLOW).alias("flow"))
        .withColumn("share", share_of_group("flow", "site_id", "year"))
        .withColumn(
            "base_share",
            F.max(base_year_share).over(Window.partitionBy("site_id", "direction")),
        )
        .withColumn("share_change", col("share") - col("base_share"))
    )


def recovery_by_borough(
    site_years: DataFrame, dimension: DataFrame, base_year: int = BASE_YEAR
) -> DataFrame:
    """Compute flow as a percentage of base-year flow per programme, borough and subsequent year.

    Each comparison uses only the registered sites that were counted in both years.
    """
    base_year_flow = when(col("year") == base_year, col("flow"))
    return (
        site_years.withColumn(
            "base_flow",
            F.max(base_year_flow).over(Window.partitionBy("programme", "site_id")),
        )
        .where((col("year") > base_year) & col("base_flow").isNotNull())
        .join(dimension.select("site_id", "borough"), "site_id")
        .groupBy("programme", "borough", "year")
        .agg(
            count("*").alias("n_sites"),
            F.sum("base_flow").alias("base_flow"),
            F.sum("flow").alias("flow"),
        )
        .withColumn("recovery_index", 100 * try_divide("flow", "base_flow"))
    )


def compute_chained_index(panel_years: DataFrame) -> DataFrame:
    """Compute a chain-linked index per area, starting at 100, from site years with ``functional_area``.

    Each year is linked to the area's previous year using only the sites counted in both, so sites
    entering or leaving the panel do not affect the index.
    """
    area_window = Window.partitionBy("functional_area").orderBy("year")
    area_previous_year = F.max("year").over(
        area_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_matched = col("matched")
    current_flow = col("now")
    previous_flow = col("then")
    return (
        with_previous_year(panel_years)
        .groupBy("functional_area", "year", "previous_year")
        .agg(
            count("*").alias("n_sites"),
            F.sum("flow").alias("now"),
            F.sum("previous_flow").alias("then"),
        )
        .withColumn("matched", col("previous_year") == area_previous_year)
        .groupBy("functional_area", "year")
        .agg(
            F.sum(when(is_matched, col("n_sites")).otherwise(0)).alias("n_matched"),
            F.max(
                when(
                    is_matched & (current_flow > 0) & (previous_flow > 0),
                    current_flow / previous_flow,
                )
            ).alias("link_ratio"),
        )
        .withColumn(
            "flow_index",
            100 * product(coalesce("link_ratio", lit(1.0))).over(area_window),
        )
    )


def fit_site_trends(site_years: DataFrame, min_years: int = 3) -> DataFrame:
    """Estimate each site's compound annual growth with a least-squares regression of log flow on year."""
    log_flow, slope = log("flow"), col("slope")
    return (
        site_years.where(col("flow") > 0)
        .groupBy("programme", "site_id")
        .agg(
            count("*").alias("n_years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            regr_slope(log_flow, "year").alias("slope"),
            avg(log_flow).alias("mean_log_flow"),
            avg("year").alias("mean_year"),
        )
        .where(col("n_years") >= min_years)
        .withColumn("annual_factor", exp(slope))
        .withColumn(
            "fitted_last_flow",
            exp(col("mean_log_flow") + slope * (col("last_year") - col("mean_year"))),
        )
        .drop("slope", "mean_log_flow", "mean_year")
    )


def _compare_to_baselines(
    flows: DataFrame, latest_aggs: list[Column], as_of: date, years: Sequence[int]
) -> DataFrame:
    baselines = {"last_year": as_of.year - 1} | {str(year): year for year in years}
    baseline_aggs = (
        F.max(when(col("year") == year, col(FLOW))).alias(f"flow_{name}")
        for name, year in baselines.items()
    )
    change_columns = {
        f"pct_change_since_{name}": F.round(
            pct_change(col("latest_flow"), col(f"flow_{name}")), 2
        )
        for name in baselines
    }
    return (
        flows.groupBy("site_id")
        .agg(*latest_aggs, *baseline_aggs)
        .withColumns(change_columns)
    )
