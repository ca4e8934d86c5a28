"""Map matching: find the sequence of road links that a route's geometry follows.

Nearest-link matching is unreliable at junctions, where a side street is just as close. Instead, routes
are split into short pieces, a grid join finds candidate links for each piece, and the Viterbi algorithm
selects the minimum-cost connected path through the candidates. Long lines are matched in parallel
sections. Each section computes its minimum-cost path for every pair of entry and exit links, and
the minimum-cost sequence of those section paths is exactly the optimal path for the whole line.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import Any, NamedTuple, Self

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lag,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DecimalType

from velotally.functions.geometry import interpolate_point, segment_length, sine_between
from velotally.session import pickle_module_by_value
from velotally.sources.routes import route_segments
from velotally.sources.schemas import DOUBLE, LONG, build_schema
from velotally.spatial.grid import join_nearby_segments
from velotally.spatial.roads import explode_link_segments
from velotally.storage.scratch import materialize

pickle_module_by_value(__name__)

PIECE_LENGTH_M = 20.0
SEARCH_RADIUS_M = 35.0
SEGMENTS_PER_SECTION = 500

# Costs are areas between route and road. An off-road piece costs the same as one at this offset from a road.
_OFF_ROAD_OFFSET_M = 25.0
# Distance penalty for a link perpendicular to the route, so that cross streets are not matched.
_CROSSING_OFFSET_M = 40.0
# Transition penalties, so that the few metres around a junction do not become a separate stretch.
_ROAD_ENTRY_EXIT_COST = 300.0
_LINK_TRANSITION_COST = 100.0
# Costs are summed as integers whose low bits hold a hash of the step. This breaks ties deterministically, so the
# same path is selected regardless of how the line is split into sections.
_UNITS_PER_SQUARE_METRE = 1000
_TIE_BREAK_BITS = 64

_LINE_KEY = ("route_id", "line_no")
_SECTION_PATH_KEY_SCHEMA = build_schema(
    **dict.fromkeys((*_LINE_KEY, "section", "offer_no"), LONG)
)
_DIRECTED_LINK_SCHEMA = build_schema(link_id=LONG, from_node=LONG, to_node=LONG)
_RUN_SCHEMA = build_schema(_DIRECTED_LINK_SCHEMA, length_m=DOUBLE, area=DOUBLE)
_SECTION_PATH_SCHEMA = build_schema(
    _SECTION_PATH_KEY_SCHEMA,
    entry=_DIRECTED_LINK_SCHEMA,
    exit=_DIRECTED_LINK_SCHEMA,
    cost=DecimalType(38),
    runs=ArrayType(_RUN_SCHEMA),
)
_SECTION_PATH_ARROW_SCHEMA = to_arrow_schema(_SECTION_PATH_SCHEMA)


def match_routes(
    routes: DataFrame,
    links: DataFrame,
    segments_per_section: int = SEGMENTS_PER_SECTION,
) -> DataFrame:
    """Match parsed routes to road links, returning one row per stretch of each line in travel order.

    A stretch follows one link from ``from_node`` to ``to_node``, or is off-road and has no link.
    Consecutive on-road stretches share a junction, and a line's stretches sum to its length.
    ``line_no`` and ``step_no`` are one-based. ``segments_per_section`` does not affect the result.
    """
    misalignment = F.pow(sine_between(col("drawn"), col("segment")), 2)
    section_paths = (
        join_nearby_segments(
            _split_into_pieces(routes),
            explode_link_segments(links, "start_node", "end_node"),
            SEARCH_RADIUS_M,
            "left",
        )
        .withColumn(
            "misfit_m",
            col("distance_m") + _CROSSING_OFFSET_M * coalesce(misalignment, lit(1.0)),
        )
        .groupBy(
            *_LINE_KEY,
            "segment_no",
            "piece_no",
            "piece_m",
            "link_id",
            "start_node",
            "end_node"
        )
        .agg(F.min("distance_m").alias("offset_m"), F.min("misfit_m").alias("misfit_m"))
        .withColumn("section", floor(col("segment_no") / segments_per_section))
        .groupBy(*_LINE_KEY, "section")
        .applyInArrow(_find_section_paths, _SECTION_PATH_SCHEMA)
    )
    section_paths = materialize(section_paths, "section_offers")
    selected_keys = (
        section_paths.drop("runs")
        .groupBy(*_LINE_KEY)
        .applyInArrow(_select_section_paths, _SECTION_PATH_KEY_SCHEMA)
    )
    runs = section_paths.join(
        selected_keys, _SECTION_PATH_KEY_SCHEMA.names, "semi"
    ).select("*", posexplode("runs").alias("run_no", "run"))
    return _merge_runs(runs.select(*_LINE_KEY, "section", "run_no", "run.*"))


def _split_into_pieces(routes: DataFrame) -> DataFrame:
    """Split route segments into pieces, each with its midpoint, length and source segment (``drawn``)."""
    segment = col("segment")
    n_pieces = col("n_pieces")
    return (
        route_segments(routes)
        .withColumn("n_pieces", ceil(segment_length(segment) / PIECE_LENGTH_M))
        .where(n_pieces > 0)
        .withColumn("piece_no", explode(sequence(lit(1), n_pieces)))
        .withColumns(interpolate_point(segment, (col("piece_no") - 0.5) / n_pieces))
        .withColumn("piece_m", segment_length(segment) / n_pieces)
        .withColumnRenamed("segment", "drawn")
    )


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge runs that were split at section boundaries, and number them along their line."""
    order_columns = ("section", "run_no")
    line_window = Window.partitionBy(*_LINE_KEY).orderBy(*order_columns)
    directed_link = struct("link_id", "from_node", "to_node")
    cumulative_length = F.sum("length_m").over(
        Window.partitionBy(*_LINE_KEY).orderBy("step_no")
    )
    is_on_road = col("link_id").isNotNull()
    return (
        runs.withColumn(
            "is_new", ~directed_link.eqNullSafe(lag(directed_link).over(line_window))
        )
        .withColumn("step_no", count_if("is_new").over(line_window))
        .groupBy(*_LINE_KEY, "step_no", "link_id", "from_node", "to_node")
        .agg(F.sum("length_m").alias("length_m"), F.sum("area").alias("area"))
        .withColumn("start_m", cumulative_length - col("length_m"))
        .select(
            "route_id",
            (col("line_no") + 1).alias("line_no"),
            "step_no",
            "link_id",
            "from_node",
            "to_node",
            is_on_road.alias("is_on_road"),
            "start_m",
            "length_m",
            when(is_on_road, col("area") / col("length_m")).alias("mean_offset_m"),
        )
    )


class _Step(NamedTuple):
    """A candidate traversal of a piece or section. ``entry`` and ``exit`` are ``(link_id, from_node, to_node)``."""

    entry: tuple
    exit: tuple
    cost: int
    detail: Any


class _Path(NamedTuple):
    """The minimum-cost sequence of steps that ends with ``step``."""

    cost: int
    step: _Step
    previous: Self | None

    def steps(self) -> list[_Step]:
        """Return the path's steps in travel order."""
        steps, path = [], self
        while path:
            steps.append(path.step)
            path = path.previous
        return steps[::-1]


_OFF_ROAD = (None, None, None)


def _find_section_paths(key: tuple, candidates: pa.Table) -> pa.Table:
    """Return the cost and runs of the section's minimum-cost path for each pair of entry and exit links.

    A line may start on any link, so its first section keeps only one path per exit link.
    """
    *_, section = section_key = [scalar.as_py() for scalar in key]
    rows = sorted(
        candidates.to_pylist(), key=itemgetter("segment_no", "piece_no", "link_id")
    )
    first_layer, *later_layers = (
        _build_piece_steps(list(piece_rows))
        for _, piece_rows in groupby(rows, itemgetter("segment_no", "piece_no"))
    )
    section_paths = []
    for start_layer in [[step] for step in first_layer] if section else [first_layer]:
        for path in _find_min_cost_paths([start_layer, *later_layers]):
            steps = path.steps()
            runs = [
                (*directed_link, *map(sum, zip(*(step.detail for step in run_steps))))
                for directed_link, run_steps in groupby(steps, attrgetter("entry"))
            ]
            section_paths.append(
                (
                    *section_key,
                    len(section_paths),
                    steps[0].entry,
                    path.step.exit,
                    path.cost,
                    runs,
                )
            )
    return pa.Table.from_pylist(
        [dict(zip(_SECTION_PATH_ARROW_SCHEMA.names, row)) for row in section_paths],
        _SECTION_PATH_ARROW_SCHEMA,
    )


def _select_section_paths(offers: pa.Table) -> pa.Table:
    """Return the keys of the section paths that make up the line's minimum-cost path."""

    def build_step(row: dict) -> _Step:
        return _Step(
            tuple(row["entry"].values()),
            tuple(row["exit"].values()),
            int(row["cost"]),
            row,
        )

    sections = groupby(offers.sort_by("section").to_pylist(), itemgetter("section"))
    best_path = min(
        _find_min_cost_paths(list(map(build_step, rows)) for _, rows in sections),
        key=attrgetter("cost"),
    )
    return pa.Table.from_pylist(
        [step.detail for step in best_path.steps()],
        offers.select(_SECTION_PATH_KEY_SCHEMA.names).schema,
    )


def _build_piece_steps(candidates: list[dict]) -> list[_Step]:
    """Build a piece's steps with their length and area: one off-road, and one per candidate link and direction."""
    candidates_by_link = {
        _OFF_ROAD: candidates[0] | {"offset_m": 0.0, "misfit_m": _OFF_ROAD_OFFSET_M}
    }
    for piece in candidates:
        if piece["link_id"] is not None:
            candidates_by_link[
                piece["link_id"], piece["start_node"], piece["end_node"]
            ] = piece
            candidates_by_link[
                piece["link_id"], piece["end_node"], piece["start_node"]
            ] = piece

    def build_step(directed_link: tuple, piece: dict) -> _Step:
        tie_breaker = hashlib.blake2b(
            repr((piece["segment_no"], piece["piece_no"], directed_link)).encode(),
            digest_size=5,
        ).digest()
        cost = _to_cost_units(piece["piece_m"] * piece["misfit_m"]) + int.from_bytes(
            tie_breaker
        )
        return _Step(
            directed_link,
            directed_link,
            cost,
            (piece["piece_m"], piece["piece_m"] * piece["offset_m"]),
        )

    return [
        build_step(directed_link, piece)
        for directed_link, piece in candidates_by_link.items()
    ]


def _find_min_cost_paths(layers: Iterable[list[_Step]]) -> list[_Path]:
    """Return the minimum-cost path to each reachable exit link of the last layer, taking one step per layer."""
    paths: list[_Path] | None = None
    for steps in layers:
        best_by_exit: dict[tuple, _Path] = {}
        for step in steps:
            for cost, previous in (
                [(0, None)] if paths is None else _iter_transitions(paths, step.entry)
            ):
                if (
                    step.exit not in best_by_exit
                    or cost + step.cost < best_by_exit[step.exit].cost
                ):
                    best_by_exit[step.exit] = _Path(cost + step.cost, step, previous)
        paths = list(best_by_exit.values())
    return paths


def _iter_transitions(
    paths: list[_Path], directed_link: tuple
) -> Iterator[tuple[int, _Path]]:
    """Yield each path that can continue onto ``directed_link``, with its cost including the transition."""
    link_id, entry_node, _ = directed_link
    for path in paths:
        previous_link_id, _, exit_node = path.step.exit
        if path.step.exit == directed_link:
            yield path.cost, path
        elif link_id is None or previous_link_id is None:
            yield path.cost + _to_cost_units(_ROAD_ENTRY_EXIT_COST), path
        elif exit_node == entry_node and previous_link_id != link_id:
            yield path.cost + _to_cost_units(_LINK_TRANSITION_COST), path


def _to_cost_units(area: float) -> int:
    return round(area * _UNITS_PER_SQUARE_METRE) << _TIE_BREAK_BITS
