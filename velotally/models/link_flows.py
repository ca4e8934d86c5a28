"""Estimate weekday flow on every road link from the few links that have a counting site.

A link's flow is a baseline for its area, road type and route status, corrected by the
spatially smoothed residuals of nearby counted links.
"""

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    get,
    greatest,
    inline,
    lit,
    log,
    max_by,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from velotally.functions.arrays import array_sum
from velotally.functions.geometry import (
    is_fully_drawn,
    interpolate_point,
    segment_length,
    segments_of,
)
from velotally.functions.labels import AREA_CODES, ROAD_CODES
from velotally.functions.measures import metres_to_km
from velotally.models.additive import fit_effects
from velotally.models.forecast import project_flows
from velotally.operators.joins import join_lookup
from velotally.sources.routes import route_segments
from velotally.spatial.grid import (
    CELL_COLUMNS,
    join_nearby_segments,
    assign_point_cells,
)
from velotally.spatial.roads import explode_link_segments
from velotally.spatial.zones import ZoneIndex
from velotally.storage.scratch import materialize

_ON_ROUTE_TOLERANCE_M = 20.0
_NEIGHBOURHOOD_M = 500.0
_NEIGHBOURHOOD_RADIUS_CELLS = 2
# Prior weight, in counted links, that shrinks effects and local corrections towards zero.
_PRIOR_LINKS = 3.0


def compute_counted_link_flows(
    site_years: DataFrame, snapped: DataFrame, site_dim: DataFrame, year: int
) -> DataFrame:
    """Return each link's number of sites counted up to ``year`` and their mean flow in that year.

    Sites not counted in ``year`` use their projected flow. ``observed_flow`` is the mean of the sites' latest
    observed flows, and ``observed_year`` is the most recent year among them. Later waves are ignored.
    """
    history = materialize(site_years.where(col("year") <= year), "site_years")
    observed = col("observed_flow")
    target_year_flow = when(col("observed_year") == year, observed).otherwise(
        col("projected_flow")
    )
    return (
        history.groupBy("site_id")
        .agg(
            F.max("year").alias("observed_year"),
            max_by("flow", "year").alias("observed_flow"),
        )
        .join(project_flows(history, site_dim, year), "site_id", "left")
        .join(snapped.where(col("link_id").isNotNull()), "site_id")
        .groupBy("link_id")
        .agg(
            count("*").alias("n_sites"),
            avg(greatest(target_year_flow, lit(0.0))).alias("counted_flow"),
            avg(observed).alias("observed_flow"),
            F.max("observed_year").alias("observed_year"),
        )
    )


def build_link_features(
    links: DataFrame, zones: ZoneIndex, routes: DataFrame
) -> DataFrame:
    """Return each link's area, road type, length and midpoint, and whether it lies on an open route.

    If the surveyed length is missing or not positive, the geometry's length is used instead.
    """
    vertices = col("vertices")
    segments = col("segments")
    geometry_length_m = array_sum(transform(segments, segment_length), "double")
    length_m = when(col("length_m") > 0, col("length_m")).otherwise(geometry_length_m)
    midpoints = (
        links.withColumn(
            "segments", when(is_fully_drawn(vertices), segments_of(vertices))
        )
        .withColumns(
            interpolate_point(get(segments, (size(segments) / 2).cast("int")), 0.5)
        )
        .select(
            "link_id", "road_type", "x", "y", metres_to_km(length_m).alias("length_km")
        )
    )
    open_segments = route_segments(routes.where(col("status") == "Open"))
    on_route = (
        join_nearby_segments(midpoints, open_segments, _ON_ROUTE_TOLERANCE_M)
        .select("link_id")
        .distinct()
    )
    areas = zones.zones_of_lines(
        explode_link_segments(links), "link_id"
    ).withColumnRenamed("zone_name", "functional_area")
    return (
        midpoints.join(areas, "link_id", "left")
        .join(on_route.withColumn("on_cycle_route", lit(True)), "link_id", "left")
        .fillna({"on_cycle_route": False})
    )


def estimate_link_flows(
    link_features: DataFrame, counted_links: DataFrame
) -> DataFrame:
    """Return one row per link with its two-way weekday ``flow`` and ``weekday_cycle_km``.

    Links with sites keep their counted flow, and all others get the model estimate. The estimate
    is null if no link was counted.
    """
    area = col("functional_area")
    road_type = col("road_type")
    counted_flow = col("counted_flow")
    # Map labels have unbounded cardinality, so those not used in the site list share a single effect.
    known_labels = {
        "known_area": when(area.isin(*AREA_CODES.values()), area),
        "known_road_type": when(road_type.isin(*ROAD_CODES.values()), road_type),
    }
    gridded_links = assign_point_cells(link_features, _NEIGHBOURHOOD_M).withColumns(
        known_labels
    )
    links = materialize(gridded_links.join(counted_links, "link_id", "left"), "links")
    training = links.where(counted_flow > 0)
    log_baseline = fit_effects(
        training,
        [*known_labels, "on_cycle_route"],
        log(counted_flow),
        ridge=_PRIOR_LINKS,
    )
    corrections = _smooth_residuals(
        training.withColumn("residual", log(counted_flow) - log_baseline)
    )
    corrected = join_lookup(
        links, materialize(corrections, "corrections"), CELL_COLUMNS
    )
    modelled = corrected.withColumn(
        "modelled", exp(log_baseline + zeroifnull("correction"))
    )
    # A back-transformed log fit is biased low, so rescale it to match the counted links' total.
    scale = (
        modelled.where(counted_flow.isNotNull())
        .select(F.sum(counted_flow) / F.sum("modelled"))
        .first()[0]
    )
    flow = coalesce(counted_flow, col("modelled") * lit(scale))
    return modelled.select(
        "link_id",
        area,
        road_type,
        "on_cycle_route",
        "length_km",
        zeroifnull("n_sites").alias("n_sites"),
        counted_flow.isNull().alias("is_estimated"),
        "observed_year",
        "observed_flow",
        flow.alias("flow"),
        (flow * col("length_km")).alias("weekday_cycle_km"),
    )


def _smooth_residuals(training: DataFrame) -> DataFrame:
    """Return the mean residual over each grid cell's neighbourhood, weighted by a Gaussian kernel."""
    offsets = range(-_NEIGHBOURHOOD_RADIUS_CELLS, _NEIGHBOURHOOD_RADIUS_CELLS + 1)
    neighbours = (
        struct(
            (col("cell_x") + dx).alias("cell_x"),
            (col("cell_y") + dy).alias("cell_y"),
            lit(math.exp(-(dx**2 + dy**2) / 2)).alias("weight"),
        )
        for dx, dy in product(offsets, offsets)
    )
    weight = col("weight")
    correction = F.sum(weight * col("residual")) / (
        F.sum(weight * col("n_links")) + _PRIOR_LINKS
    )
    return (
        training.dropna(subset=CELL_COLUMNS)
        .groupBy(*CELL_COLUMNS)
        .agg(F.sum("residual").alias("residual"), count("*").alias("n_links"))
        .select("residual", "n_links", inline(array(*neighbours)))
        .groupBy(*CELL_COLUMNS)
        .agg(correction.alias("correction"))
    )
