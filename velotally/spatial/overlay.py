"""Spatial overlay reports for sites, roads, routes and zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from velotally.functions.geometry import interpolate_point, segment_length
from velotally.functions.labels import UNCLASSIFIED
from velotally.functions.measures import sum_or_zero
from velotally.sources.routes import route_segments
from velotally.spatial.grid import join_nearby_segments
from velotally.spatial.roads import (
    SNAP_RADIUS_M,
    explode_link_segments,
    with_nearest_link,
)
from velotally.spatial.zones import ZoneIndex


def get_site_points(site_dimension: DataFrame) -> DataFrame:
    """Return the sites that have coordinates, with easting as ``x`` and northing as ``y``."""
    return site_dimension.withColumnsRenamed({"easting": "x", "northing": "y"}).dropna(
        subset=["x", "y"]
    )


def check_site_zones(site_dimension: DataFrame, zones: ZoneIndex) -> DataFrame:
    """For each site with coordinates, compare its declared area to the zone that contains it."""
    points = get_site_points(site_dimension).select(
        "site_id", col("functional_area").alias("declared_area"), "x", "y"
    )
    mapped_area = col("zone_name")
    return zones.with_zone(points).select(
        "site_id",
        "declared_area",
        mapped_area.alias("mapped_area"),
        (mapped_area == col("declared_area")).alias("agrees"),
    )


def snap_sites(
    site_dimension: DataFrame, links: DataFrame, radius: float = SNAP_RADIUS_M
) -> DataFrame:
    """Snap sites with coordinates to the nearest link within ``radius``, returning mapped and declared road types."""
    points = get_site_points(site_dimension).select(
        "site_id", col("road_type").alias("declared_road_type"), "x", "y"
    )
    return with_nearest_link(points, ["site_id"], links, radius).select(
        "site_id",
        "link_id",
        "distance_m",
        col("road_type").alias("mapped_road_type"),
        "declared_road_type",
    )


def compute_road_lengths(links: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return the link count and surveyed metres per stratum. Each link is assigned in full to at most one zone."""
    return (
        links.join(
            zones.zones_of_lines(explode_link_segments(links), "link_id"),
            "link_id",
            "left",
        )
        .groupBy(col("zone_name").alias("functional_area"), "road_type")
        .agg(count("*").alias("n_links"), sum_or_zero("length_m").alias("length"))
    )


def route_lengths(routes: DataFrame, links: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return the segment count and length in metres of the parsed routes per stratum.

    Each segment is assigned to a stratum by its midpoint. If no road is nearby, its road type is unclassified.
    """
    segment_key = ["route_id", "line_no", "segment_no"]
    segment = col("segment")
    midpoints = (
        route_segments(routes)
        .withColumns(interpolate_point(segment, 0.5))
        .select(*segment_key, "x", "y", segment_length(segment).alias("length"))
        .where(col("length") > 0)
    )
    return (
        zones.with_zone(with_nearest_link(midpoints, segment_key, links))
        .fillna({"road_type": UNCLASSIFIED})
        .groupBy(col("zone_name").alias("functional_area"), "road_type")
        .agg(count("*").alias("n_segments"), F.sum("length").alias("length"))
    )


def find_corridor_sites(
    routes: DataFrame,
    site_dimension: DataFrame,
    openings: DataFrame,
    radius: float = SNAP_RADIUS_M,
) -> DataFrame:
    """Find the sites within ``radius`` of each parsed route, flagging pairs already recorded in ``openings``."""
    join_keys = ["route_id", "site_id"]
    recorded_pairs = (
        openings.select(*join_keys).distinct().withColumn("is_recorded", lit(True))
    )
    return (
        join_nearby_segments(
            get_site_points(site_dimension), route_segments(routes), radius
        )
        .groupBy(*join_keys)
        .agg(F.min("distance_m").alias("distance_m"))
        .join(recorded_pairs, join_keys, "left")
        .fillna({"is_recorded": False})
    )
