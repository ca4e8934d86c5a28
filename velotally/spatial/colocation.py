"""Cluster sites that share practically the same location.

Thousands of sites may share a location, so pairwise comparison is avoided. Grid cells are small enough
that all sites in a cell are neighbours, so it only remains to check whether two nearby cells contain
a pair of neighbours. A sample site from each cell can confirm this, and their bounding boxes can rule
it out. If both checks are inconclusive, the cells are subdivided into smaller boxes and checked again.
"""

import math
from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    greatest,
    hypot,
    inline,
    lit,
    shiftright,
    struct,
)

from velotally.graphs.components import connected_components
from velotally.operators.joins import join_lookup
from velotally.spatial.overlay import get_site_points
from velotally.storage.scratch import materialize

_BOX_COLUMNS = ("box_x", "box_y")
_SPLIT_BITS = 2
_FORWARD_NEIGHBOUR_OFFSETS = [
    offset for offset in product(range(-2, 3), repeat=2) if offset > (0, 0)
]


def group_colocated_sites(site_dimension: DataFrame, radius: float = 30.0) -> DataFrame:
    """Group sites that have coordinates and are transitively connected by distances of at most ``radius``.

    Distances are rounded to millimetres. ``group_id`` is the group's minimum site id. Sites at (0, 0) are
    excluded, because that is a placeholder for missing coordinates.
    """
    cell_size = radius / math.sqrt(2)
    valid_points = get_site_points(site_dimension).where(
        (col("x") != 0) | (col("y") != 0)
    )
    sites = materialize(valid_points.select("site_id", "x", "y"), "placed_sites")
    cells = materialize(_summarize_boxes(sites, cell_size, level=0), "cells")
    components = connected_components(
        _find_linked_cells(sites, cells, cell_size, radius)
    ).toDF("first_site", "component")
    component = coalesce("component", "first_site").alias("component")
    cell_components = materialize(
        cells.join(components, "first_site", "left").select(*_BOX_COLUMNS, component),
        "components",
    )
    members = join_lookup(
        _with_box(sites, cell_size, level=0), cell_components, _BOX_COLUMNS
    )
    groups = members.groupBy("component").agg(
        F.min("site_id").alias("group_id"), F.count("*").alias("group_size")
    )
    grouped = join_lookup(members, materialize(groups, "groups"), ["component"])
    return grouped.select("site_id", "group_id", "group_size")


def _find_linked_cells(
    sites: DataFrame, cells: DataFrame, cell_size: float, radius: float
) -> DataFrame:
    """Return the cell pairs that contain neighbouring sites, identifying each cell by its minimum site id."""
    edge_key = ["a", "b"]
    pairs = _compare_box_pairs(_pair_nearby_cells(cells), radius)
    edges = pairs.where("is_linked").select(*edge_key)
    for level in count(1):
        unresolved = pairs.where(~col("is_linked")).join(edges, edge_key, "anti")
        if unresolved.isEmpty():
            return edges
        boxes = _summarize_boxes(sites, cell_size, level)
        pairs = _compare_box_pairs(
            _split_box_pairs(
                _split_box_pairs(unresolved, "one", boxes), "other", boxes
            ),
            radius,
        )
        edges = edges.union(pairs.where("is_linked").select(*edge_key).distinct())


def _with_box(sites: DataFrame, cell_size: float, level: int) -> DataFrame:
    """Add each site's box indexes. Level 0 boxes are the grid cells; each further level splits a box 4x4."""
    scale = float(2 ** (_SPLIT_BITS * level))
    return sites.withColumns(
        {f"box_{axis}": floor(col(axis) / cell_size * scale) for axis in "xy"}
    )


def _summarize_boxes(sites: DataFrame, cell_size: float, level: int) -> DataFrame:
    """Return one row per occupied box, with the position of one ``sample`` site and the bounds of all its sites."""
    return (
        _with_box(sites, cell_size, level)
        .groupBy(*_BOX_COLUMNS)
        .agg(
            F.min("site_id").alias("first_site"),
            F.min(struct("x", "y")).alias("sample"),
            *(F.min(axis).alias(f"low_{axis}") for axis in "xy"),
            *(F.max(axis).alias(f"high_{axis}") for axis in "xy"),
        )
    )


def _pair_nearby_cells(cells: DataFrame) -> DataFrame:
    """Return the unique pairs of occupied cells at most two cells apart. Each cell generates at most twelve pairs."""
    neighbours = (
        struct((col("box_x") + dx).alias("box_x"), (col("box_y") + dy).alias("box_y"))
        for dx, dy in _FORWARD_NEIGHBOUR_OFFSETS
    )
    left = cells.select(
        col("first_site").alias("a"),
        struct("*").alias("one"),
        inline(array(*neighbours)),
    )
    right = cells.select(
        col("first_site").alias("b"), struct("*").alias("other"), *_BOX_COLUMNS
    )
    return left.join(right.hint("merge"), list(_BOX_COLUMNS)).drop(*_BOX_COLUMNS)


def _split_box_pairs(pairs: DataFrame, side: str, child_boxes: DataFrame) -> DataFrame:
    """Expand one side of each pair into one row per child box."""
    children = child_boxes.select(struct("*").alias("part"))
    join_conditions = [
        shiftright(col("part")[name], _SPLIT_BITS) == col(side)[name]
        for name in _BOX_COLUMNS
    ]
    return (
        pairs.join(children, join_conditions).drop(side).withColumnRenamed("part", side)
    )


def _compare_box_pairs(pairs: DataFrame, radius: float) -> DataFrame:
    """Drop box pairs more than ``radius`` apart, and flag those whose sample sites are neighbours as linked."""
    left, right = col("one"), col("other")

    def is_within_radius(dx: Column, dy: Column) -> Column:
        return F.round(hypot(dx, dy), 3) <= radius

    def compute_gap(axis: str) -> Column:
        low, high = f"low_{axis}", f"high_{axis}"
        return greatest(left[low] - right[high], right[low] - left[high], lit(0.0))

    is_linked = is_within_radius(
        *(left["sample"][axis] - right["sample"][axis] for axis in "xy")
    )
    return materialize(
        pairs.where(is_within_radius(compute_gap("x"), compute_gap("y"))).withColumn(
            "is_linked", is_linked
        ),
        "box_pairs",
    )
