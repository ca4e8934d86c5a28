"""Connected components by iterative graph contraction.

In each iteration, tasks compute local components over bounded chunks of edges. Each node is then
merged into its local root with the lowest random priority value across all tasks, and the remaining
edges form a smaller graph for the next iteration. Random priorities shrink any graph by a constant
factor per iteration (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020);
sorting the edges shrinks it much faster when nearby nodes have similar ids. No task needs to hold
an entire component or all edges of a single node.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from velotally.operators.joins import join_lookup
from velotally.session import pickle_module_by_value
from velotally.storage.scratch import materialize

pickle_module_by_value(__name__)

_BATCHES_PER_RUN = 100
# Tasks with few edges merge very few nodes, so use fewer tasks as the graph shrinks.
_MIN_EDGES_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` in the ``(a, b)`` edge list, with a representative node as its ``component``."""
    mappings = []
    edges = materialize(edges.select("a", "b"), "edges")
    while (n_edges := edges.count()) or not mappings:
        mapping, edges = _contract_graph(
            edges, n_tasks=n_edges // _MIN_EDGES_PER_TASK + 1, seed=len(mappings)
        )
        mappings.append(mapping)
    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = join_lookup(
            mapping, components.toDF("component", "later"), ["component"]
        )
        components = materialize(
            joined.select("node", coalesce("later", "component").alias("component")),
            "nodes",
        )
    return components


def _contract_graph(
    edges: DataFrame, n_tasks: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Run one contraction step and return the node-to-component mapping and the edges between components."""

    def priority(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    roots = materialize(
        edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
        .sort("a", "b")
        .coalesce(n_tasks)
        .withColumns({"a_priority": priority("a"), "b_priority": priority("b")})
        .mapInPandas(
            _find_local_roots,
            edges.select(col("a").alias("node"), col("b").alias("root")).schema,
        ),
        "local_roots",
    )
    best_root = F.min(struct(priority("root"), "root"))["root"]
    mapping = materialize(
        roots.groupBy("node").agg(best_root.alias("component")), "merged_nodes"
    )
    remaining_edges = (
        join_lookup(roots, mapping.toDF("root", "b"), ["root"], "inner")
        .join(mapping.toDF("node", "a"), "node")
        .where(col("a") != col("b"))
        .select("a", "b")
        .distinct()
    )
    return mapping, materialize(remaining_edges, "remaining_edges")


def _find_local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each chunk of edges, map every node to the node with the lowest priority value in its local component."""
    while chunk := list(islice(batches, _BATCHES_PER_RUN)):
        edges = pd.concat(chunk)
        endpoints = np.concatenate([edges["a"], edges["b"]])
        priorities = np.concatenate([edges["a_priority"], edges["b_priority"]])
        nodes = pd.Index(pd.unique(endpoints[np.argsort(priorities)]))
        a, b = nodes.get_indexer(endpoints).reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pd.DataFrame({"node": nodes, "root": nodes[root]})
