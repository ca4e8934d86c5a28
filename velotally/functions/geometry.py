"""Planar geometry in grid metres. A line is an array of ``(x, y)``; a segment is ``(x1, y1, x2, y2)``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    forall,
    get,
    greatest,
    hypot,
    least,
    lit,
    signum,
    size,
    struct,
    transform,
    try_divide,
)

# Absolute tolerance for treating two distances as equal.
TOLERANCE_M = 1e-6


def is_fully_drawn(line: Column) -> Column:
    """Check that the line, its points and their coordinates are all non-null."""
    return line.isNotNull() & forall(
        line, lambda point: point["x"].isNotNull() & point["y"].isNotNull()
    )


def segments_of(line: Column) -> Column:
    """Return the segments between consecutive points, or an empty array if the line has fewer than two."""

    def build_segment(end: Column, index: Column) -> Column:
        start = get(line, index)
        return struct(
            start["x"].alias("x1"),
            start["y"].alias("y1"),
            end["x"].alias("x2"),
            end["y"].alias("y2"),
        )

    return transform(F.slice(line, 2, size(line)), build_segment)


def segment_endpoints(segment: Column) -> tuple[Column, Column, Column, Column]:
    """Unpack a segment into ``(x1, y1, x2, y2)``."""
    return segment["x1"], segment["y1"], segment["x2"], segment["y2"]


def segment_length(segment: Column) -> Column:
    """Return the Euclidean length of a segment."""
    x1, y1, x2, y2 = segment_endpoints(segment)
    return hypot(x2 - x1, y2 - y1)


def sine_between(seg_a: Column, seg_b: Column) -> Column:
    """Return the sine of the angle from ``seg_a`` to ``seg_b``, or null if either has zero length."""
    (x1, y1, x2, y2), (x3, y3, x4, y4) = segment_endpoints(seg_a), segment_endpoints(
        seg_b
    )
    return try_divide(
        (x2 - x1) * (y4 - y3) - (y2 - y1) * (x4 - x3),
        segment_length(seg_a) * segment_length(seg_b),
    )


def interpolate_point(segment: Column, fraction: Column | float) -> dict[str, Column]:
    """Interpolate ``x`` and ``y`` at the given fraction along a segment."""
    x1, y1, x2, y2 = segment_endpoints(segment)
    return {"x": x1 + (x2 - x1) * fraction, "y": y1 + (y2 - y1) * fraction}


def clamp_fraction(fraction: Column) -> Column:
    """Clamp a value to [0, 1], treating null as 0."""
    return least(greatest(fraction, lit(0.0)), lit(1.0))


def distance_to_segment(x: Column, y: Column, segment: Column) -> Column:
    """Return the shortest distance from a point to a segment. Zero-length segments are supported."""
    x1, y1, x2, y2 = segment_endpoints(segment)
    dx = x2 - x1
    dy = y2 - y1
    offset_x = x - x1
    offset_y = y - y1
    fraction = clamp_fraction(
        try_divide(offset_x * dx + offset_y * dy, dx * dx + dy * dy)
    )
    return hypot(offset_x - fraction * dx, offset_y - fraction * dy)


def is_point_in_polygon(x: Column, y: Column, edges: Column) -> Column:
    """Check whether a point is inside a polygon by casting a ray eastward (even-odd rule).

    ``edges`` must include every polygon edge whose y-range contains the point's ``y``.
    """

    def crosses_ray(edge: Column) -> Column:
        x1, y1, x2, y2 = segment_endpoints(edge)
        return ((y1 > y) != (y2 > y)) & (
            x - x1 < try_divide((y - y1) * (x2 - x1), y2 - y1)
        )

    return size(F.filter(edges, crosses_ray)) % 2 == 1


def segments_intersect(seg_a: Column, seg_b: Column) -> Column:
    """Check whether two segments cross, touch or overlap."""
    bboxes_overlap = _max_reaches_min(seg_a, seg_b, "x") & _max_reaches_min(
        seg_b, seg_a, "x"
    )
    bboxes_overlap &= _max_reaches_min(seg_a, seg_b, "y") & _max_reaches_min(
        seg_b, seg_a, "y"
    )
    return bboxes_overlap & _straddles(seg_a, seg_b) & _straddles(seg_b, seg_a)


def _max_reaches_min(seg_a: Column, seg_b: Column, axis: str) -> Column:
    return greatest(seg_a[f"{axis}1"], seg_a[f"{axis}2"]) >= least(
        seg_b[f"{axis}1"], seg_b[f"{axis}2"]
    )


def _straddles(segment: Column, line: Column) -> Column:
    x1, y1, x2, y2 = segment_endpoints(line)
    start_orientation, end_orientation = (
        signum(
            (x2 - x1) * (segment[f"y{end}"] - y1)
            - (y2 - y1) * (segment[f"x{end}"] - x1)
        )
        for end in (1, 2)
    )
    return start_orientation * end_orientation <= 0
