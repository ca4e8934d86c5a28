"""Each site's flow carried forward to a given year.

On a logarithmic scale, a flow is the level that all sites share in that year plus a straight line
of the site's own. The line trusts recent years more, and hardly trusts a year far from the site's
median, since that is mostly a shut road or a file loaded twice. Its slope is drawn towards that of
all sites of its area and road type, so that a short history does not run away.
"""

from statistics import median

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    max_by,
    percentile,
    try_divide,
    when,
)

from velotally.operators.flows import with_previous_year
from velotally.operators.joins import join_lookup
from velotally.operators.sites import STRATUM, with_site_attributes
from velotally.storage.scratch import materialize

# The weight that a year keeps for each year of age.
_YEARLY_DECAY = 0.8
# A flow this far from the site's median, in logarithms, keeps a quarter of its weight.
_OUTLIER_SCALE = 0.6
# Added to the weighted spread of a site's years, in years squared, before its slope is taken.
_SLOPE_SHRINKAGE = 6.0
# The same for the slope that the sites of a stratum share.
_STRATUM_SHRINKAGE = 60.0
# Further digits would only show the order of summation, and so differ between runs.
_DECIMALS = 4


def forecast_flows(
    site_years: DataFrame, full_days: DataFrame, dimension: DataFrame, year: int
) -> DataFrame:
    """Per site counted before ``year``: its last flow, its actual flow in ``year`` and a forecast of that.

    Part days make published flows jump about, so the forecast carries ``full_day_flows`` forward
    instead, and scales them by the share of those that was published overall. It sees only earlier
    years, and is 0 for a site that never had any traffic.
    """
    known = site_years.join(full_days, ["programme", "site_id", "year"], "left").where(
        col("year") <= year
    )
    flows = materialize(
        known.withColumn("full_day_flow", coalesce("full_day_flow", "flow")),
        "site_years",
    )
    is_history = col("year") < year
    history = flows.where(is_history)
    published_share = (
        history.select(try_divide(F.sum("flow"), F.sum("full_day_flow"))).first()[0]
        or 1.0
    )
    projected = project_flows(
        history.withColumn("flow", col("full_day_flow") * published_share),
        dimension,
        year,
    )
    return (
        flows.groupBy("site_id")
        .agg(
            max_by("flow", when(is_history, col("year"))).alias("last_flow"),
            F.max(when(~is_history, col("flow"))).alias("actual_flow"),
        )
        .where(col("last_flow").isNotNull())
        .join(
            projected.withColumnRenamed("projected_flow", "forecast_flow"),
            "site_id",
            "left",
        )
        .fillna({"forecast_flow": 0.0})
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """One row: the mean absolute error of the forecasts, beside that of repeating the last flow."""
    actual = col("actual_flow")
    return forecasts.agg(
        count(actual).alias("n_tested"),
        avg(F.abs(col("forecast_flow") - actual)).alias("forecast_error"),
        avg(F.abs(col("last_flow") - actual)).alias("last_flow_error"),
    )


def project_flows(history: DataFrame, dimension: DataFrame, year: int) -> DataFrame:
    """The ``projected_flow`` in ``year`` of each site with a positive flow, from stored site years."""
    positive = history.where(col("flow") > 0)
    site = Window.partitionBy("site_id")
    offset = col("offset")
    level = col("level")
    weight = col("weight")
    surprise = (level - F.median(level).over(site)) / _OUTLIER_SCALE
    recency = F.pow(lit(_YEARLY_DECAY), F.max("year").over(site) - col("year"))

    def mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    def spread_with_offset(value: Column) -> Column:
        return F.sum(weight) * (mean(offset * value) - mean(offset) * mean(value))

    lines = (
        positive.withColumns(
            {
                "offset": col("year") - year,
                "level": log("flow") + _estimate_common_log_growth(positive, year),
            }
        )
        .withColumn("weight", recency / F.pow(1 + surprise * surprise, 2))
        .groupBy("site_id")
        .agg(
            spread_with_offset(level).alias("rise"),
            spread_with_offset(offset).alias("run"),
            mean(level).alias("level"),
            mean(offset).alias("offset"),
            F.min(level).alias("lowest"),
            F.max(level).alias("highest"),
        )
    )
    lines = materialize(with_site_attributes(lines, dimension, *STRATUM), "site_lines")
    shared_slope = F.round(
        F.sum("rise") / (F.sum("run") + _STRATUM_SHRINKAGE), _DECIMALS
    )
    strata = materialize(
        lines.groupBy(*STRATUM).agg(shared_slope.alias("shared_slope")),
        "stratum_slopes",
    )
    slope = (col("rise") + _SLOPE_SHRINKAGE * col("shared_slope")) / (
        col("run") + _SLOPE_SHRINKAGE
    )
    # However old the history, the line may not leave its range by more than a factor of e.
    projected = greatest(
        least(level - slope * offset, col("highest") + 1), col("lowest") - 1
    )
    flow = F.round(exp(projected), _DECIMALS).alias("projected_flow")
    return join_lookup(lines, strata, STRATUM).select("site_id", flow)


def _estimate_common_log_growth(positive: DataFrame, target_year: int) -> Column:
    """The logarithmic growth of a typical site from each row's ``year`` to the target year.

    The step into a year is the median over the sites counted in it and in the year before. The
    step into the target year, if it was not counted, is the median of the other steps.
    """
    successive = with_previous_year(positive).where(
        col("previous_year") == col("year") - 1
    )
    # Counting steps per thousandth makes their median cheap, and independent of the order of rows.
    step = F.round(log(col("flow") / col("previous_flow")), 3).alias("step")
    histogram = successive.groupBy("year", step).count()
    steps = dict(
        sorted(
            histogram.groupBy("year")
            .agg(percentile("step", 0.5, col("count")))
            .collect()
        )
    )
    steps.setdefault(target_year, median(steps.values() or [0.0]))
    still_to_come = [
        when(
            col("year") < first_year,
            sum(size for year, size in steps.items() if year >= first_year),
        )
        for first_year in steps
    ]
    return coalesce(*still_to_come, lit(0.0))
