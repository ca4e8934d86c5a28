"""A square grid index that turns proximity joins into equi-joins.

Each point belongs to one cell. A segment is replicated only to the cells along it, so its row count scales
with its length rather than its bounding box area. Very long segments, such as those with an outlier
vertex, are indexed on a coarser grid first and replicated only to occupied cells.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    struct,
    when,
)

from velotally.functions.geometry import (
    TOLERANCE_M,
    clamp_fraction,
    distance_to_segment,
    segment_endpoints,
    interpolate_point,
    segment_length,
)

CELL_COLUMNS = ("cell_x", "cell_y")

_CELLS_PER_RADIUS = 4
# Maximum number of cells a segment spans on its grid, and the ratio of cell widths between grid levels.
_MAX_SPAN = 256
_COARSEST_LEVEL = 127


def to_cell_index(coordinate: Column, cell_size: float) -> Column:
    """Return the index of the grid row or column that contains a coordinate."""
    return floor(coordinate / cell_size)


def assign_point_cells(points: DataFrame, cell_size: float) -> DataFrame:
    """Add the grid cell that contains each row's ``x`` and ``y``."""
    return points.withColumns(
        {
            "cell_x": to_cell_index(col("x"), cell_size),
            "cell_y": to_cell_index(col("y"), cell_size),
        }
    )


def explode_segment_rows(
    segments: DataFrame, cell_size: float, margin: float = 0.0
) -> DataFrame:
    """Explode each ``segment`` into the grid rows within ``margin`` of it, with its column range in each row."""
    margin += TOLERANCE_M
    segment, row = col("segment"), col("cell_y")
    x1, y1, x2, y2 = segment_endpoints(segment)

    def interpolate_x(y: Column, x_if_horizontal: Column) -> Column:
        return when(y1 == y2, x_if_horizontal).otherwise(
            interpolate_point(segment, clamp_fraction((y - y1) / (y2 - y1)))["x"]
        )

    rows = sequence(
        to_cell_index(least(y1, y2) - margin, cell_size),
        to_cell_index(greatest(y1, y2) + margin, cell_size),
    )
    bottom_x = interpolate_x(row * cell_size - margin, x1)
    top_x = interpolate_x((row + 1) * cell_size + margin, x2)
    return segments.withColumn("cell_y", explode(rows)).withColumns(
        {
            "first_cell_x": to_cell_index(least(bottom_x, top_x) - margin, cell_size),
            "last_cell_x": to_cell_index(greatest(bottom_x, top_x) + margin, cell_size),
        }
    )


def explode_cell_spans(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per cell from ``first_cell_x`` to ``last_cell_x``, inclusive."""
    bounds = ("first_cell_x", "last_cell_x")
    return spans.withColumn("cell_x", explode(sequence(*bounds))).drop(*bounds)


def explode_segment_cells(
    segments: DataFrame, target_cells: DataFrame, cell_size: float, margin: float = 0.0
) -> DataFrame:
    """Explode each ``segment`` into the cells within ``margin`` of it, limiting long segments to ``target_cells``."""
    span = segment_length(col("segment")) / cell_size
    level = when(span > _MAX_SPAN, ceil(log(float(_MAX_SPAN), span)) - 1).otherwise(0)
    level = least(level, lit(_COARSEST_LEVEL))
    cells = explode_cell_spans(
        explode_segment_rows(segments.where(level == 0), cell_size, margin)
    )
    centres = {axis: (col(f"cell_{axis}") + 0.5) * cell_size for axis in "xy"}
    occupied = (
        target_cells.select(*CELL_COLUMNS)
        .distinct()
        .withColumns(centres)
        .withColumn("fine", struct(*CELL_COLUMNS, "x", "y"))
    )
    is_near = (
        distance_to_segment(col("fine.x"), col("fine.y"), col("segment"))
        <= cell_size + margin
    )
    for coarse_level in segments.where(level > 0).select(collect_set(level)).first()[0]:
        coarse_size = cell_size * _MAX_SPAN**coarse_level
        coarse_cells = explode_cell_spans(
            explode_segment_rows(
                segments.where(level == coarse_level), coarse_size, cell_size + margin
            )
        )
        matched = join_on_cell(
            assign_point_cells(occupied, coarse_size).drop("x", "y"),
            coarse_cells,
            is_near,
            "inner",
        )
        cells = cells.unionByName(
            matched.select(
                *segments.columns, *(f"fine.{name}" for name in CELL_COLUMNS)
            )
        )
    return cells


def join_on_cell(
    left: DataFrame, right: DataFrame, condition: Column, how: str
) -> DataFrame:
    """Join the rows that share a cell and satisfy ``condition``.

    The planner cannot estimate row counts after the explode, so a sort-merge hint prevents it from
    broadcasting either side. Adaptive query execution splits skewed cells across several tasks.
    """
    right_names = {name: f"right_{name}" for name in CELL_COLUMNS}
    same_cell = [
        col(name) == col(right_name) for name, right_name in right_names.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_names).hint("merge"),
        [*same_cell, condition],
        how,
    )
    return joined.drop(*CELL_COLUMNS, *right_names.values())


def join_nearby_segments(
    points: DataFrame, segments: DataFrame, radius: float, how: str = "inner"
) -> DataFrame:
    """Join each point to every ``segment`` within ``radius`` of it, and add their ``distance_m``."""
    cell_size = max(_CELLS_PER_RADIUS * radius, 1.0)
    distance = distance_to_segment(col("x"), col("y"), col("segment"))
    point_cells = assign_point_cells(points, cell_size)
    segment_cells = explode_segment_cells(segments, point_cells, cell_size, radius)
    return join_on_cell(point_cells, segment_cells, distance <= radius, how).withColumn(
        "distance_m", distance
    )
