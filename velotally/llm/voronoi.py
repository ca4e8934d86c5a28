"""An exact set similarity join under the Jaccard distance, using recursive Voronoi partitioning.

A *region* is a subproblem: find all links (similar pairs) between its *home* sets and its *candidate* sets. It is
partitioned around pivots (Sarma, He and Chaudhuri, "ClusterJoin", 2014): each home set is assigned to the cell of its
nearest pivot, or to an outer cell if no pivot is close. By the triangle inequality, only candidates in a window around
a cell's boundary can link with its home sets, so only those are replicated to it. The sets within a small radius of a
pivot form its *core*, and are linked without pairwise comparison.

Regions too large for one task are split across Spark tasks; the rest are split within a task. Regions that pivots
cannot shrink are compared in tiles. Every (home, candidate) pair belongs to one final region, and the pairs themselves
are never emitted.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    col,
    count_if,
    explode,
    flatten,
    floor,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from velotally.llm.ragged import (
    Ragged,
    slice_by_weight,
    sizes_to_offsets,
    run_start_mask,
)
from velotally.llm.tables import store
from velotally.operators.joins import join_lookup
from velotally.operators.ranking import top_per_key
from velotally.session import pickle_module_by_value

pickle_module_by_value(__name__)

# A set's weight is its size plus a fixed overhead, which bounds both the elements and the sets per task.
TASK_WEIGHT = 2_000_000
SET_WEIGHT = 500

_MEMBER_COLUMNS = [
    "region",
    "doc_id",
    "n_copies",
    "is_home",
    "is_candidate",
    "shingles",
]
_LINKS_SCHEMA = "doc_id bigint, partner bigint, n_links bigint"
_PIVOT_SAMPLE_SIZE = 32
_BRUTE_FORCE_THRESHOLD = 16
# A cell is split further only if it has at most this fraction of its parent's pairs.
_SPLIT_PROGRESS_RATIO = 0.75
_BLOCK_WEIGHT = 300_000
_MAX_MATRIX_CELLS = 1 << 22
# Floating-point tolerance: rounding may widen a window or shrink a core, but never the reverse.
_EPSILON = 1e-9


class Cell(NamedTuple):
    """One cell of a partitioned region, stored as indices into the region's sets."""

    homes: np.ndarray
    candidates: np.ndarray
    is_core: bool = False

    @property
    def n_pairs(self) -> int:
        """The number of (home, candidate) pairs in the cell."""
        return len(self.homes) * len(self.candidates)


class JaccardMetric(NamedTuple):
    """Links two sets if their Jaccard similarity is at least ``threshold``.

    When counting links, a core must be small enough that all its sets link with each other. Otherwise they only need
    to link with the pivot, so the cost of a group of near-duplicates is linear in its size.
    """

    threshold: Fraction
    count_links: bool

    def linked(self, left: Ragged, right: Ragged) -> np.ndarray:
        """Return a boolean matrix of the left and right sets that link, using exact integer arithmetic."""
        intersection = intersection_sizes(left, right)
        union = left.sizes[:, None] + right.sizes - intersection
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def pivots(self, sample: Ragged) -> Ragged:
        """Select pivots from the sample that lie outside each other's windows, so a dense cluster gets one pivot.

        When counting links, a pivot need not be an input set, so it is replaced by the majority elements of the sets
        near it. Near-duplicates are half as far from that centre as from each other, so far more fall in the core.
        """
        is_distant = jaccard_distances(sample, sample) > 2 * float(1 - self.threshold)
        pivot_indices: list[int] = []
        for index in range(len(is_distant)):
            if is_distant[index, pivot_indices].all():
                pivot_indices.append(index)
        if not self.count_links:
            return sample.take(np.array(pivot_indices))
        centres = [
            _majority_elements(sample.take(np.flatnonzero(~is_distant[index])))
            for index in pivot_indices
        ]
        return Ragged(
            np.concatenate(centres),
            sizes_to_offsets(np.array([len(centre) for centre in centres])),
        )

    def split(self, sets: Ragged, region: Cell, pivots: Ragged) -> Iterator[Cell]:
        """Yield the outer cell, then three cells per pivot. A set's assignment depends only on it and the pivots."""
        radius = float(1 - self.threshold) + _EPSILON
        core_radius = radius / (2 if self.count_links else 1) - 2 * _EPSILON
        cell_radius = 0.75 * float(self.threshold)
        members = np.union1d(region.homes, region.candidates)
        distances = jaccard_distances(sets.take(members), pivots)
        min_distance = distances.min(axis=1)
        nearest_pivot = distances.argmin(axis=1)
        is_home = np.isin(members, region.homes)
        is_candidate = np.isin(members, region.candidates)
        yield Cell(
            members[is_home & (min_distance > cell_radius)],
            members[is_candidate & (min_distance > cell_radius - radius)],
        )
        for pivot_index, distance in enumerate(distances.T):
            is_assigned = (
                is_home & (nearest_pivot == pivot_index) & (distance <= cell_radius)
            )
            in_window = is_candidate & (
                distance <= np.minimum(min_distance + 2 * radius, cell_radius + radius)
            )
            in_core = distance <= core_radius
            yield Cell(
                members[is_assigned & in_core],
                members[in_window & in_core],
                is_core=True,
            )
            yield Cell(
                members[is_assigned & in_core],
                members[in_window & ~in_core & (distance <= core_radius + radius)],
            )
            yield Cell(members[is_assigned & ~in_core], members[in_window])


def metric_join(
    members: DataFrame, metric: JaccardMetric, task_weight: int = TASK_WEIGHT
) -> DataFrame:
    """Run a similarity join within each region of ``members``.

    Expects materialized rows of ``region``, ``doc_id``, ``n_copies``, ``is_home``, ``is_candidate`` and ``shingles``.
    Returns rows of ``doc_id``, ``partner`` and ``n_links``: edges with the same connected components as the links.
    If the metric counts links, a home set's ``n_links`` sum to the total ``n_copies`` of the candidates it links with.
    """
    members = members.withColumns(
        {"is_core": lit(False), "parent_pairs": lit(math.inf)}
    )
    links = []
    while True:
        plans = store(_plan_regions(members, task_weight), "region_plans")
        strategies = {row.way for row in plans.select("way").distinct().collect()}
        planned = join_lookup(
            members.select(_MEMBER_COLUMNS), plans, ["region"], "inner"
        )
        links.append(_join_in_tasks(planned.where(col("way") == "tasks"), metric))
        if "core" in strategies:
            n_links = (
                when(col("is_home"), col("n_candidate_copies"))
                .otherwise(0)
                .alias("n_links")
            )
            links.append(
                planned.where(col("way") == "core").select("doc_id", "partner", n_links)
            )
        if "split" not in strategies:
            return reduce(DataFrame.unionByName, links)
        members = store(
            _split_across_tasks(planned.where(col("way") == "split"), metric),
            "region_members",
        )


def intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute the pairwise intersection sizes of the left and right sets, as a product of incidence matrices."""
    common_elements = np.intersect1d(
        *(
            values[run_start_mask(values)]
            for values in map(np.sort, (left.values, right.values))
        ),
        True,
    )
    counts = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    chunk_size = max(_MAX_MATRIX_CELLS // max(*counts.shape, 1), 1)
    for start in range(0, len(common_elements), chunk_size):
        left_matrix, right_matrix = (
            _build_incidence_matrix(sets, common_elements[start : start + chunk_size])
            for sets in (left, right)
        )
        counts += (left_matrix @ right_matrix.T).astype(np.int64)
    return counts


def jaccard_distances(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute the pairwise Jaccard distances between the left and right sets. Left sets must be non-empty."""
    intersection = intersection_sizes(left, right)
    return 1 - intersection / (left.sizes[:, None] + right.sizes - intersection)


def _majority_elements(sets: Ragged) -> np.ndarray:
    elements, counts = np.unique(sets.values, return_counts=True)
    return elements[2 * counts >= len(sets.sizes)]


def _build_incidence_matrix(sets: Ragged, elements: np.ndarray) -> np.ndarray:
    sets = sets.where((sets.values >= elements[0]) & (sets.values <= elements[-1]))
    column_indices = np.searchsorted(elements, sets.values)
    is_match = elements[column_indices] == sets.values
    matrix = np.zeros((len(sets.sizes), len(elements)), np.float32)
    matrix[sets.owners[is_match], column_indices[is_match]] = 1
    return matrix


def _plan_regions(members: DataFrame, task_weight: int) -> DataFrame:
    """Choose the join strategy (``way``) and the number of tiles per side for each region that has pairs."""

    def count_tiles(role_column: str) -> Column:
        return ceil(
            F.sum(when(col(role_column), size("shingles") + SET_WEIGHT)) / task_weight
        )

    is_large = col("n_home_tiles") * col("n_candidate_tiles") > 1
    has_shrunk = col("n_pairs") <= _SPLIT_PROGRESS_RATIO * col("parent_pairs")
    return (
        members.groupBy("region", "is_core", "parent_pairs")
        .agg(
            (count_if("is_home").cast("double") * count_if("is_candidate")).alias(
                "n_pairs"
            ),
            count_tiles("is_home").alias("n_home_tiles"),
            count_tiles("is_candidate").alias("n_candidate_tiles"),
            F.sum(when(col("is_candidate"), col("n_copies"))).alias(
                "n_candidate_copies"
            ),
            F.min("doc_id").alias("partner"),
        )
        .where(col("n_pairs") > 0)
        .withColumn(
            "way",
            when(col("is_core"), "core")
            .when(is_large & has_shrunk, "split")
            .otherwise("tasks"),
        )
        .drop("is_core", "parent_pairs")
    )


def _split_across_tasks(members: DataFrame, metric: JaccardMetric) -> DataFrame:
    """Assign members to cells, one tile at a time. A region's pivot sample is replicated to all of its tiles."""

    def split_tile(tile: pa.Table) -> pa.Table:
        sample = tile.filter(tile["rank"].is_valid()).sort_by("rank")
        rows = tile.filter(tile["rank"].is_null())
        cells = list(
            metric.split(
                _get_shingle_sets(rows),
                _build_root_cell(rows),
                metric.pivots(_get_shingle_sets(sample)),
            )
        )
        cell_tables = []
        for cell_id, cell in enumerate(cells):
            indices = np.union1d(cell.homes, cell.candidates)
            role_columns = {
                "is_home": np.isin(indices, cell.homes),
                "is_candidate": np.isin(indices, cell.candidates),
            }
            cell_columns = {
                "cell": np.full(len(indices), cell_id),
                "is_core": np.full(len(indices), cell.is_core),
            }
            cell_tables.append(
                pa.table(
                    {name: rows[name].take(indices) for name in member_schema.names}
                    | role_columns
                    | cell_columns
                )
            )
        return pa.concat_tables(cell_tables)

    member_schema = members.select(*_MEMBER_COLUMNS, "n_pairs").schema
    n_tiles = col("n_home_tiles") + col("n_candidate_tiles")
    member_hash = xxhash64("region", "doc_id")
    sample = top_per_key(
        members.where("is_home"), ["region"], [member_hash], _PIVOT_SAMPLE_SIZE, "rank"
    )
    return (
        members.withColumn("tile", pmod(member_hash, n_tiles))
        .unionByName(
            sample.withColumn("tile", explode(sequence(lit(0), n_tiles - 1))),
            allowMissingColumns=True,
        )
        .groupBy("region", "tile")
        .applyInArrow(
            split_tile,
            f"{member_schema.toNullable().toDDL()}, cell bigint, is_core boolean",
        )
        .withColumns(
            {"region": xxhash64("region", "cell"), "parent_pairs": col("n_pairs")}
        )
        .drop("cell", "n_pairs")
    )


def _join_in_tasks(members: DataFrame, metric: JaccardMetric) -> DataFrame:
    """Join each pair of home and candidate tiles within a task. Nearly every region fits in a single tile."""

    def join_tile(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        roots, n_links = _join_recursively(
            _get_shingle_sets(tile),
            tile["n_copies"].to_numpy(),
            _build_root_cell(tile),
            metric,
        )
        edges = pa.table({"doc_id": ids, "partner": ids[roots], "n_links": n_links})
        return edges.filter((n_links > 0) | (ids != ids[roots]))

    def tile_indices(count_column: str) -> Column:
        return sequence(lit(0), col(count_column) - 1)

    n_columns = col("n_candidate_tiles")
    tile_row, tile_column = (
        pmod(xxhash64("doc_id"), count_column)
        for count_column in ("n_home_tiles", "n_candidate_tiles")
    )
    home_tiles = transform(
        tile_indices("n_candidate_tiles"), lambda index: tile_row * n_columns + index
    )
    candidate_tiles = transform(
        tile_indices("n_home_tiles"), lambda index: index * n_columns + tile_column
    )
    tiles = array_compact(
        array(
            when(col("is_home"), home_tiles), when(col("is_candidate"), candidate_tiles)
        )
    )
    return (
        members.withColumn("tile", explode(array_distinct(flatten(tiles))))
        .withColumn(
            "is_home", col("is_home") & (floor(col("tile") / n_columns) == tile_row)
        )
        .withColumn(
            "is_candidate",
            col("is_candidate") & (col("tile") % n_columns == tile_column),
        )
        .select(*_MEMBER_COLUMNS, "tile")
        .groupBy("region", "tile")
        .applyInArrow(join_tile, _LINKS_SCHEMA)
    )


def _get_shingle_sets(rows: pa.Table) -> Ragged:
    return Ragged.from_arrow(rows["shingles"].combine_chunks())


def _build_root_cell(rows: pa.Table) -> Cell:
    return Cell(
        np.flatnonzero(rows["is_home"].to_numpy()),
        np.flatnonzero(rows["is_candidate"].to_numpy()),
    )


def _join_recursively(
    sets: Ragged, n_copies: np.ndarray, region: Cell, metric: JaccardMetric
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's component root (the lowest index) and the candidate copies it links with as a home set."""
    roots = np.arange(len(n_copies))
    n_links = np.zeros(len(n_copies), np.int64)
    weights = sets.sizes + SET_WEIGHT
    stack = [(region, math.inf)]
    while stack:
        cell, parent_pairs = stack.pop()
        if cell.is_core:
            members = np.concatenate([cell.homes, cell.candidates])
            roots = _merge_components(roots, members, np.full_like(members, members[0]))
            n_links[cell.homes] += n_copies[cell.candidates].sum()
        elif (
            _BRUTE_FORCE_THRESHOLD
            < cell.n_pairs
            <= _SPLIT_PROGRESS_RATIO * parent_pairs
        ):
            pivots = metric.pivots(
                sets.take(
                    cell.homes[:: math.ceil(len(cell.homes) / _PIVOT_SAMPLE_SIZE)]
                )
            )
            stack += [
                (child, cell.n_pairs)
                for child in metric.split(sets, cell, pivots)
                if child.n_pairs
            ]
        else:
            for homes in (
                cell.homes[block]
                for block in slice_by_weight(weights[cell.homes], _BLOCK_WEIGHT)
            ):
                for block in slice_by_weight(weights[cell.candidates], _BLOCK_WEIGHT):
                    candidates = cell.candidates[block]
                    is_linked = metric.linked(sets.take(homes), sets.take(candidates))
                    n_links[homes] += is_linked @ n_copies[candidates]
                    left, right = is_linked.nonzero()
                    roots = _merge_components(roots, homes[left], candidates[right])
    return roots, n_links


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each pair with a vectorized union-find, and return the updated ``roots``."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
