"""Spatial joins that assign monitoring zones to points and lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    concat,
    exists,
    explode,
    flatten,
    forall,
    greatest,
    lit,
    percentile_approx,
    struct,
)

from velotally.functions.geometry import (
    is_fully_drawn,
    is_point_in_polygon,
    segments_intersect,
    segments_of,
)
from velotally.spatial.grid import (
    to_cell_index,
    join_on_cell,
    assign_point_cells,
    explode_segment_cells,
    explode_segment_rows,
    explode_cell_spans,
)

_MIN_CELL_SIZE_M = 100.0
_CELLS_ACROSS_TYPICAL_ZONE = 16
_MAX_CELLS_ACROSS_ZONE = 1024


class ZoneIndex:
    """Grid index over zones that limits each spatial test to a small subset of a zone's edges.

    Each cell stores the zone's edges in its grid row, for point-in-polygon tests, and the edges in
    the cell itself, for line intersection tests. Containment follows the even-odd rule over the
    zone's rings. Where zones overlap, the name that sorts first is used.
    """

    def __init__(self, zones: DataFrame, cell_size: float | None = None) -> None:
        valid_zones = zones.where(
            col("zone_name").isNotNull() & forall("rings", is_fully_drawn)
        )
        self._size = cell_size or _choose_cell_size(valid_zones)
        ring = col("ring")
        edges = (
            valid_zones.groupBy("rings")
            .agg(
                F.min("object_id").alias("shape_id"),
                F.min("zone_name").alias("zone_name"),
            )
            .select("shape_id", "zone_name", explode("rings").alias("ring"))
            .withColumn("ring", concat(ring, F.slice(ring, 1, 1)))
            .select(
                "shape_id", "zone_name", explode(segments_of(ring)).alias("segment")
            )
        )
        grid_rows = (
            explode_segment_rows(edges, self._size)
            .groupBy("shape_id", "zone_name", "cell_y")
            .agg(
                collect_list(struct("segment.*", "first_cell_x", "last_cell_x")).alias(
                    "row_edges"
                ),
                F.min("first_cell_x").alias("first_cell_x"),
                F.max("last_cell_x").alias("last_cell_x"),
            )
        )
        cell_edges = F.filter(
            "row_edges",
            lambda edge: col("cell_x").between(
                edge["first_cell_x"], edge["last_cell_x"]
            ),
        )
        self._cells = explode_cell_spans(grid_rows).withColumn("cell_edges", cell_edges)

    def with_zone(self, points: DataFrame) -> DataFrame:
        """Return the distinct rows with the ``zone_name`` containing their ``x`` and ``y``, or null if unmatched."""
        contains_point = is_point_in_polygon(col("x"), col("y"), col("row_edges"))
        matches = join_on_cell(
            assign_point_cells(points, self._size), self._cells, contains_point, "left"
        )
        return matches.groupBy(*points.columns).agg(
            F.min("zone_name").alias("zone_name")
        )

    def zones_of_lines(self, segments: DataFrame, key: str) -> DataFrame:
        """Return the ``zone_name`` for each ``key`` with a ``segment`` that intersects a zone.

        A segment intersects a zone if it starts inside the zone or intersects one of its edges.
        """
        segment = col("segment")
        starts_in_row = to_cell_index(segment["y1"], self._size) == col("cell_y")
        starts_inside = starts_in_row & is_point_in_polygon(
            segment["x1"], segment["y1"], col("row_edges")
        )
        intersects_edge = exists(
            "cell_edges", lambda edge: segments_intersect(segment, edge)
        )
        segment_cells = explode_segment_cells(segments, self._cells, self._size)
        matches = join_on_cell(
            segment_cells, self._cells, starts_inside | intersects_edge, "inner"
        )
        return matches.groupBy(key).agg(F.min("zone_name").alias("zone_name"))


def _choose_cell_size(zones: DataFrame) -> float:
    def get_extent(axis: str) -> Column:
        coordinates = flatten("rings")[axis]
        return array_max(coordinates) - array_min(coordinates)

    cell_size = greatest(
        percentile_approx("width", 0.5) / _CELLS_ACROSS_TYPICAL_ZONE,
        F.max("width") / _MAX_CELLS_ACROSS_ZONE,
        lit(_MIN_CELL_SIZE_M),
    )
    return (
        zones.select(greatest(get_extent("x"), get_extent("y")).alias("width"))
        .select(cell_size)
        .first()[0]
    )
