"""Road link geometry and nearest-link lookup for points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, when

from velotally.functions.geometry import TOLERANCE_M, is_fully_drawn, segments_of
from velotally.functions.labels import harmonize_road_class
from velotally.operators.ranking import first_per_key
from velotally.spatial.grid import join_nearby_segments

SNAP_RADIUS_M = 50.0


def deduplicate_links(road_links: DataFrame) -> DataFrame:
    """Deduplicate links repeated by overlapping map sheets, and map each road class to a ``road_type``."""
    return road_links.dropDuplicates(["link_id"]).withColumn(
        "road_type", harmonize_road_class(col("road_function"))
    )


def explode_link_segments(links: DataFrame, *columns: str) -> DataFrame:
    """Explode links with complete geometry into one row per ``segment``, keeping ``link_id`` and ``columns``."""
    vertices = col("vertices")
    segments = when(is_fully_drawn(vertices), segments_of(vertices))
    return links.select("link_id", *columns, explode(segments).alias("segment"))


def with_nearest_link(
    points: DataFrame,
    keys: Sequence[str],
    links: DataFrame,
    radius: float = SNAP_RADIUS_M,
) -> DataFrame:
    """Add the ``link_id``, ``road_type`` and ``distance_m`` of each point's nearest link.

    These columns are null if no link is within ``radius``. Ties are broken by the lowest link id.
    ``keys`` are the columns that identify a point.
    """
    candidates = join_nearby_segments(
        points, explode_link_segments(links, "road_type"), radius, "left"
    ).drop("segment")
    min_distance = F.min("distance_m").over(Window.partitionBy(*keys))
    ranked = candidates.withColumn(
        "is_farther", col("distance_m") > min_distance + TOLERANCE_M
    )
    return first_per_key(ranked, keys, ["is_farther", "link_id", "distance_m"]).drop(
        "is_farther"
    )
