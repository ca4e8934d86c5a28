"""Find the nearest counting site to each junction by road distance.

The network is partitioned into size-limited blocks of nearby links. In each iteration, every block with
an updated junction label runs Dijkstra's algorithm on its own links, and the results are merged per
junction. The iteration count therefore scales with the number of blocks a path crosses, not its number of
links. If paths keep crossing block boundaries, neighbouring blocks are merged, up to the size limit.
"""

import heapq
import math
from collections import defaultdict
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    explode,
    first,
    get,
    lit,
    shiftright,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema

from velotally.functions.geometry import TOLERANCE_M
from velotally.operators.joins import join_lookup
from velotally.session import run_concurrently, pickle_module_by_value
from velotally.sources.schemas import DOUBLE, STRING, LONG, build_schema
from velotally.spatial.grid import to_cell_index
from velotally.storage.scratch import materialize

pickle_module_by_value(__name__)

MIN_BLOCK_LINKS = 5_000
MAX_BLOCK_LINKS = 250_000

_PASSES_BEFORE_COMPACTION = 6
_TYPICAL_LINK_M = 100.0
_NO_BLOCK = -1
# A label records a site's distance to a junction. It is an update for every block except its source, ``news_from``.
_LABEL_SCHEMA = build_schema(
    node_id=LONG, site_id=STRING, distance_m=DOUBLE, news_from=LONG
)
_LABEL_ARROW_SCHEMA = to_arrow_schema(_LABEL_SCHEMA)


def site_catchments(
    snapped_sites: DataFrame, links: DataFrame, block_links: int | None = None
) -> DataFrame:
    """Return the nearest ``site_id`` and its ``distance_m`` per junction. Both are null if no site is reachable.

    A snapped site is at distance 0 from both endpoints of its link. Links with a null or negative
    length are not traversable. Ties are broken by the lowest site id.
    """
    (blocks, block_links), labels = run_concurrently(
        links.sparkSession,
        lambda: _partition_links(links.where(col("length_m") >= 0), block_links),
        lambda: _initial_labels(snapped_sites, links),
    )
    nearest_sites = (
        _propagate_labels(labels, blocks, block_links)
        .groupBy("node_id")
        .agg(F.min("site_id").alias("site_id"), F.min("distance_m").alias("distance_m"))
    )
    return (
        links.select(_explode_endpoints())
        .distinct()
        .join(nearest_sites, "node_id", "left")
    )


def _propagate_labels(
    updates: DataFrame, blocks: DataFrame, block_links: float
) -> DataFrame:
    """Propagate labels between blocks until convergence.

    Each iteration shuffles only blocks with pending updates and materializes only their new labels. Dominated
    labels are kept until the end; this is safe because they prune nothing that the newer label would not.
    """
    junctions = materialize(
        blocks.select(_explode_endpoints(), "block").distinct(), "block_junctions"
    )
    block, labels = col("block"), updates
    for iteration in count(1):
        messages = updates.join(junctions, "node_id").where(col("news_from") != block)
        active_blocks = materialize(messages.select(block).distinct(), "active_blocks")
        if active_blocks.isEmpty():
            return _best_labels(labels)
        known_labels = labels.join(
            junctions.join(active_blocks, "block", "semi"), "node_id"
        )
        cogrouped = (
            blocks.join(active_blocks, "block", "semi")
            .groupBy(block)
            .cogroup(known_labels.groupBy(block))
        )
        updates = materialize(
            _best_labels(cogrouped.applyInArrow(_search_block, _LABEL_SCHEMA)),
            "new_labels",
        )
        if (
            iteration >= _PASSES_BEFORE_COMPACTION
            and 2 * block_links <= MAX_BLOCK_LINKS
        ):
            block_links *= 2
            blocks, junctions = (
                df.withColumn("block", shiftright(block, 1))
                for df in (blocks, junctions)
            )
            updates = updates.withColumn("news_from", lit(_NO_BLOCK))
        labels = labels.withColumn("news_from", lit(None)).union(updates)


def _explode_endpoints(name: str = "node_id") -> Column:
    return explode(array("start_node", "end_node")).alias(name)


def _initial_labels(snapped_sites: DataFrame, links: DataFrame) -> DataFrame:
    min_site_id = F.min("site_id").alias("site_id")
    labels = (
        snapped_sites.groupBy("link_id")
        .agg(min_site_id)
        .join(links, "link_id")
        .select(_explode_endpoints(), "site_id")
        .groupBy("node_id")
        .agg(
            min_site_id, lit(0.0).alias("distance_m"), lit(_NO_BLOCK).alias("news_from")
        )
    )
    return materialize(labels, "labels")


def _partition_links(
    links: DataFrame, block_links: float | None
) -> tuple[DataFrame, float]:
    """Range-partition links along north-south strips into evenly sized, roughly square blocks.

    Links are located by their start junction, so links with missing geometry stay with their neighbours.
    Returns the links with a ``block`` column, and the target number of links per block.
    """
    columns = ["link_id", "start_node", "end_node", "length_m"]
    links = materialize(
        links.select(*columns, get("vertices", 0).alias("point")), "rideable_links"
    )
    n_links = links.count()
    links_per_core = n_links / links.sparkSession.sparkContext.defaultParallelism
    block_links = block_links or min(
        max(links_per_core, MIN_BLOCK_LINKS), MAX_BLOCK_LINKS
    )
    strip = to_cell_index(F.min("point.x"), _TYPICAL_LINK_M * math.sqrt(block_links))
    locations = links.select(_explode_endpoints("start_node"), "point").groupBy(
        "start_node"
    )
    locations = materialize(
        locations.agg(strip.alias("strip"), F.min("point.y").alias("y")),
        "junction_places",
    )
    partitioned_links = (
        join_lookup(links, locations, ["start_node"])
        .repartitionByRange(
            max(math.ceil(n_links / block_links), 1),
            "strip",
            "y",
            "start_node",
            "link_id",
        )
        .select(*columns, spark_partition_id().alias("block"))
    )
    return materialize(partitioned_links, "link_blocks"), block_links


def _best_labels(labels: DataFrame) -> DataFrame:
    """Keep each junction's nearest site, plus sites with a lower id that tie within the distance tolerance."""
    distance_window = Window.partitionBy("node_id").orderBy(
        "distance_m", "site_id", asc_nulls_first("news_from")
    )
    min_preceding_id = F.min("site_id").over(
        distance_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_tolerance = (
        col("distance_m") <= first("distance_m").over(distance_window) + TOLERANCE_M
    )
    is_candidate = is_within_tolerance & coalesce(
        col("site_id") < min_preceding_id, lit(True)
    )
    return (
        labels.withColumn("could_win", is_candidate)
        .where("could_win")
        .drop("could_win")
    )


def _search_block(key: tuple, links: pa.Table, known: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm within a block, seeded by the updates in ``known``, and return the new labels."""
    block = key[0].as_py()
    adjacency = defaultdict(list)
    labels_by_node = defaultdict(list)
    queue = []
    new_labels = []
    for start, end, length in zip(
        *links.select(["start_node", "end_node", "length_m"]).to_pydict().values()
    ):
        adjacency[start].append((end, length))
        adjacency[end].append((start, length))

    def is_dominated(distance: float, site: str, node: int) -> bool:
        for other_distance, other_site in labels_by_node[node]:
            if other_distance + TOLERANCE_M < distance or (
                other_distance <= distance and other_site <= site
            ):
                return True
        return False

    def relax_edges(distance: float, site: str, node: int) -> None:
        for neighbour, length in adjacency[node]:
            if not is_dominated(distance + length, site, neighbour):
                heapq.heappush(queue, (distance + length, site, neighbour))

    for node, site, distance, source_block in zip(
        *known.select(_LABEL_ARROW_SCHEMA.names).to_pydict().values()
    ):
        labels_by_node[node].append((distance, site))
        if source_block not in (None, block):
            relax_edges(distance, site, node)
    while queue:
        distance, site, node = heapq.heappop(queue)
        if not is_dominated(distance, site, node):
            labels_by_node[node].append((distance, site))
            new_labels.append(
                {
                    "node_id": node,
                    "site_id": site,
                    "distance_m": distance,
                    "news_from": block,
                }
            )
            relax_edges(distance, site, node)
    return pa.Table.from_pylist(new_labels, _LABEL_ARROW_SCHEMA)
