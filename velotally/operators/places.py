"""Site rankings and geographic summaries of cycling flows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, create_map, explode, lit

from velotally.operators.flows import compute_wave_flows
from velotally.operators.ranking import compute_cumulative_counts, top_per_key
from velotally.operators.sites import with_site_attributes
from velotally.storage.scratch import materialize

_SCORECARD_ATTRIBUTES = (
    "location_description",
    "borough",
    "functional_area",
    "latitude",
    "longitude",
)


def busiest_sites(flows: DataFrame, site_dim: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top sites by two-way flow per programme and wave, breaking ties by site ID."""
    valid_flows = flows.where(col("site_id").isNotNull() & col("wave").isNotNull())
    # Round so that floating-point summation order does not affect ties.
    order_by = [F.round("flow", 6).desc(), "site_id"]
    top_sites = top_per_key(
        compute_wave_flows(valid_flows),
        ["programme", "wave"],
        order_by,
        limit,
        "site_rank",
    )
    return with_site_attributes(
        top_sites, site_dim, "borough", "functional_area"
    ).select(
        "programme",
        "wave",
        "site_rank",
        "site_id",
        "borough",
        "functional_area",
        "flow",
    )


def flow_by_geography(site_years: DataFrame, site_dim: DataFrame) -> DataFrame:
    """Compute the count and mean flow of registered sites per programme and year, by area and by borough."""
    place_by_scope = create_map(
        lit("area"), "functional_area", lit("borough"), "borough"
    )
    return (
        site_years.join(site_dim, "site_id")
        .select(
            "programme", "year", "flow", explode(place_by_scope).alias("scope", "place")
        )
        .groupBy("programme", "year", "scope", "place")
        .agg(count("*").alias("n_sites"), avg("flow").alias("mean_flow"))
    )


def site_scorecard(growth: DataFrame, site_dim: DataFrame) -> DataFrame:
    """Add location attributes, borough rank and overall flow percentile to each site from ``growth_status``."""
    columns = [
        "site_id",
        *_SCORECARD_ATTRIBUTES,
        "latest_year",
        "latest_flow",
        "status",
    ]
    sites = materialize(
        with_site_attributes(growth, site_dim, *_SCORECARD_ATTRIBUTES).select(*columns),
        "sites",
    )
    cum_count = col("n_at_most")
    n_sites = col("n_in_group")
    ranks = compute_cumulative_counts(sites, ["borough"], ["latest_flow"]).withColumn(
        "borough_rank", n_sites - cum_count + 1
    )
    percentiles = compute_cumulative_counts(sites, [], ["latest_flow"]).withColumn(
        "flow_percentile", cum_count / n_sites
    )
    return (
        sites.join(ranks, ["borough", "latest_flow"], "left")
        .join(percentiles, "latest_flow", "left")
        .select(*columns, "borough_rank", "flow_percentile")
    )
