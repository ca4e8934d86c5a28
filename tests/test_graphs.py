"""Compare iterative graph jobs with in-memory reference results on inputs that need several iterations."""

import math
from collections import Counter
from itertools import combinations, pairwise
from random import Random

from tests.support.building import make_df, make_link, collect_sorted_rows, table
from velotally.graphs import components
from velotally.graphs.catchments import site_catchments
from velotally.graphs.lineage import site_lineage
from velotally.spatial.colocation import group_colocated_sites


def brute_force_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    members = {node: {node} for node in nodes}
    for src, dst in edges:
        if members[src] is not members[dst]:
            smaller, larger = sorted((members[src], members[dst]), key=len)
            larger |= smaller
            members |= dict.fromkeys(smaller, larger)
    return {node: min(component) for node, component in members.items()}


def test_connected_components_handles_long_chain_hub_and_self_loops(spark, monkeypatch):
    monkeypatch.setattr(components, "_BATCHES_PER_RUN", 1)
    rng = Random(1)
    nodes = rng.sample(range(-2000, 2000), 3000)
    edges = [
        *pairwise(nodes[:1500]),
        *((nodes[1500], node) for node in nodes[1501:2500]),
    ]
    edges += [(node, node) for node in nodes[2500:]] + [
        tuple(rng.choices(nodes[2500:], k=2)) for _ in range(200)
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 200)
    try:
        actual = dict(
            collect_sorted_rows(
                components.connected_components(
                    make_df(spark, **dict(zip("ab", zip(*edges))))
                )
            )
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

    expected = brute_force_components(nodes, edges)
    assert {
        node: expected[component_id] for node, component_id in actual.items()
    } == expected
    assert len(set(actual.values())) == len(set(expected.values()))


def test_catchments_cross_blocks_and_break_ties_by_site_id(spark):
    rng, grid_size = Random(2), 12
    edges = [
        (node, node + step)
        for node in range(grid_size * grid_size)
        for step in (1, grid_size)
        if rng.random() < 0.8
    ]
    lengths = [rng.choice([0.0, 0.1, 0.2, 0.3, 0.3, 0.5, -1.0, None]) for _ in edges]
    links = [
        make_link(
            link_id,
            *edge,
            [(edge[0] % grid_size, edge[0] // grid_size)],
            length_m=length,
        )
        for link_id, (edge, length) in enumerate(zip(edges, lengths))
    ]
    link_id_by_site = {"S3": 5, "S1": 5, "S2": 60, "S0": 75, "off the map": None}
    expected_labels = {
        node: (0, site)
        for site in ("S3", "S2", "S1", "S0")
        for node in edges[link_id_by_site[site]]
    }
    for _ in edges:
        for endpoints, length in zip(edges, lengths):
            for src, dst in (endpoints, endpoints[::-1]):
                if src in expected_labels and length is not None and length >= 0:
                    candidate = (
                        expected_labels[src][0] + round(10 * length),
                        expected_labels[src][1],
                    )
                    expected_labels[dst] = min(
                        expected_labels.get(dst, candidate), candidate
                    )

    catchments_df = site_catchments(
        make_df(spark, site_id=link_id_by_site, link_id=link_id_by_site.values()),
        table(spark, "road_links", links),
        block_links=80,
    )

    actual_labels = {
        node: site and (round(10 * distance_m), site)
        for node, site, distance_m in collect_sorted_rows(catchments_df)
    }
    assert actual_labels == {
        node: expected_labels.get(node) for edge in edges for node in edge
    }


def test_catchments_cover_long_path_with_frequent_block_crossings(spark):
    nodes = Random(3).sample(range(2001), 2001)
    links_df = table(
        spark,
        "road_links",
        [make_link(link_id, *edge) for link_id, edge in enumerate(pairwise(nodes))],
    )

    catchments_df = site_catchments(
        make_df(spark, site_id=["S"], link_id=[0]), links_df, block_links=500
    )

    assert collect_sorted_rows(catchments_df) == sorted(
        (node, "S", 100.0 * max(hops - 1, 0)) for hops, node in enumerate(nodes)
    )


def test_lineage_resolves_long_chain_and_flags_sites_that_reach_a_cycle(spark):
    old_ids = {f"chain {i}": f"chain {i - 1}" for i in range(1, 101)}
    old_ids |= {
        "own": "own",
        "first": None,
        "fork": "chain 3",
        "x": "y",
        "y": "z",
        "z": "x",
        "tail": "x",
    }

    lineage_df = site_lineage(
        make_df(spark, site_id=old_ids, old_site_id=old_ids.values())
    )

    expected = [(f"chain {i}", "chain 0", i, False) for i in range(1, 101)]
    expected += [
        ("own", "own", 0, False),
        ("first", "first", 0, False),
        ("fork", "chain 0", 4, False),
    ]
    expected += [(site_id, None, None, True) for site_id in ("x", "y", "z", "tail")]
    assert collect_sorted_rows(lineage_df) == sorted(expected)


def test_colocated_groups_match_brute_force(spark):
    rng = Random(4)
    points = [(rng.uniform(-400, 400), rng.uniform(-400, 400)) for _ in range(500)]
    points += [
        (rng.gauss(centre, 3), rng.gauss(1000, 3))
        for centre in (0, 45, 100)
        for _ in range(100)
    ]
    points += [(2000.0, 0.0)] * 50 + [(2030.0004, 0.0), (2060.0011, 0.0)]
    site_coords = {
        f"S{i:04d}": point for i, point in enumerate(rng.sample(points, len(points)))
    }
    nearby_pairs = [
        pair
        for pair in combinations(site_coords, 2)
        if round(math.dist(*map(site_coords.get, pair)), 3) <= 30
    ]
    groups = brute_force_components(site_coords, nearby_pairs)
    group_sizes = Counter(groups.values())
    eastings, northings = zip(*site_coords.values(), (0.0, 0.0), (None, 1.0))

    groups_df = group_colocated_sites(
        make_df(
            spark,
            site_id=[*site_coords, "zero", "unplaced"],
            easting=eastings,
            northing=northings,
        )
    )

    assert collect_sorted_rows(groups_df) == [
        (site_id, group, group_sizes[group]) for site_id, group in groups.items()
    ]
