"""Test grid joins against brute-force results and map matching against ground-truth routes."""

import math
from itertools import groupby, pairwise
from random import Random

import pytest

from tests.support.building import (
    make_df,
    make_link,
    make_route,
    collect_sorted_rows,
    make_square,
    table,
    make_zone,
)
from tests.support.comparing import run_sql
from velotally.dataset import Dataset
from velotally.plans.expected import build_expected_sql
from velotally.sources.routes import parse_routes
from velotally.spatial.grid import join_nearby_segments
from velotally.spatial.matching import match_routes
from velotally.spatial.roads import (
    deduplicate_links,
    explode_link_segments,
    with_nearest_link,
)
from velotally.spatial.zones import ZoneIndex

GRID_SIZE = 12

# Sample routes run from junction to junction, so a segment's endpoints identify its link.
EXPECTED_LINKS_SQL = f"""
    SELECT route_id, link_id
    FROM ({build_expected_sql("route_segments")})
    JOIN (
        SELECT link_id, unnest([vertices[1], vertices[-1]]) AS a, unnest([vertices[-1], vertices[1]]) AS b
        FROM road_links
    ) ON greatest(abs(x1 - a.x), abs(y1 - a.y), abs(x2 - b.x), abs(y2 - b.y)) < 10
    WHERE length > 0
"""


def make_links_df(spark, rows):
    return deduplicate_links(table(spark, "road_links", rows))


def distance(point, start, end) -> float:
    offset = complex(*point) - complex(*start)
    direction = complex(*end) - complex(*start)
    fraction = min(max((offset / direction).real, 0), 1) if direction else 0
    return abs(offset - fraction * direction)


def test_grid_join_returns_exactly_the_pairs_within_radius(spark):
    rng = Random(3)

    def random_point():
        return rng.uniform(-900, 900), rng.uniform(-900, 900)

    points = [random_point() for _ in range(300)]
    lines = [(random_point(), random_point()) for _ in range(30)]
    lines += [
        ((0, -700), (0, 700)),
        ((-700, 200), (700, 200)),
        ((5, 5), (5, 5)),
        ((0, 0), (400_000, 300_000)),
    ]
    expected = [
        (point_no, link_id)
        for point_no, point in enumerate(points)
        for link_id, endpoints in enumerate(lines)
        if distance(point, *endpoints) <= 50
    ]
    xs, ys = zip(*points)
    segments = explode_link_segments(
        make_links_df(
            spark,
            [
                make_link(link_id, 0, 0, endpoints)
                for link_id, endpoints in enumerate(lines)
            ],
        )
    )

    actual_df = join_nearby_segments(
        make_df(spark, point_no=range(len(points)), x=xs, y=ys), segments, 50
    )

    assert collect_sorted_rows(actual_df, "point_no", "link_id") == expected


def test_nearest_link_breaks_ties_by_lowest_id(spark):
    links = [
        make_link(7, 0, 0, [(-9, 10), (9, 10)]),
        make_link(5, 0, 0, [(-9, -10.0000005), (9, -10.0000005)]),
        make_link(3, 0, 0, [(-9, 10.001), (9, 10.001)]),
    ]
    points = make_df(spark, name=["between", "far"], x=[0.0, 0.0], y=[0.0, 61.0])
    assert collect_sorted_rows(
        with_nearest_link(points, ["name"], make_links_df(spark, links)),
        "name",
        "link_id",
    ) == [
        ("between", 5),
        ("far", None),
    ]


@pytest.mark.parametrize("cell_size", [7.0, None])
def test_zone_lookup_excludes_holes_and_non_intersecting_lines(spark, cell_size):
    polygons = [
        make_zone(1, "Ring", make_square(0, 100), make_square(40, 60)),
        make_zone(2, "Corner", make_square(90, 120)),
    ]
    zones = ZoneIndex(table(spark, "monitoring_zones", polygons), cell_size)
    coords = [10.0, 50.0, 95.0, 130.0]
    assert collect_sorted_rows(
        zones.with_zone(make_df(spark, x=coords, y=coords)), "x", "zone_name"
    ) == [
        (10, "Ring"),
        (50, None),
        (95, "Corner"),
        (130, None),
    ]
    lines = {
        1: [(-50, 20), (150, 20)],
        2: [(45, 45), (55, 55)],
        3: [(10, 10), (20, 20)],
        4: [(-50, 20), (20, -50)],
        5: [(50, 50), (200, 200)],
    }
    segments = explode_link_segments(
        make_links_df(
            spark,
            [make_link(link_id, 0, 0, points) for link_id, points in lines.items()],
        )
    )
    assert collect_sorted_rows(zones.zones_of_lines(segments, "link_id")) == [
        (1, "Ring"),
        (3, "Ring"),
        (5, "Corner"),
    ]


def place_of(node: int) -> tuple[float, float]:
    return 100.0 * (node % GRID_SIZE), 100.0 * (node // GRID_SIZE)


def street_id(node_a: int, node_b: int) -> int:
    return 1000 * min(node_a, node_b) + max(node_a, node_b)


@pytest.fixture(scope="module")
def streets(spark):
    """Build a square grid of 100-metre links whose from/to nodes do not always follow vertex order."""
    edges = [
        (node, node + 1)
        for node in range(GRID_SIZE * GRID_SIZE)
        if node % GRID_SIZE < GRID_SIZE - 1
    ]
    edges += [(node + GRID_SIZE, node) for node in range(GRID_SIZE * (GRID_SIZE - 1))]
    return make_links_df(
        spark,
        [
            make_link(
                street_id(*edge), *edge, [place_of(node) for node in sorted(edge)]
            )
            for edge in edges
        ],
    )


@pytest.mark.parametrize("section_segments", [7, 500])
def test_noisy_route_matches_ground_truth_links(spark, streets, section_segments):
    rng, nodes = Random(5), [0]
    for step in rng.sample([1, GRID_SIZE] * (GRID_SIZE - 1), 2 * (GRID_SIZE - 1)):
        nodes.append(nodes[-1] + step)
    vertices = [
        [
            start + (end - start) * quarter / 4 + rng.uniform(-6, 6)
            for start, end in zip(*map(place_of, edge))
        ]
        for edge in pairwise(nodes)
        for quarter in range(4)
    ]
    routes = parse_routes(table(spark, "cycle_routes", [make_route(1, vertices)]))

    matched_df = match_routes(routes, streets, section_segments)

    assert collect_sorted_rows(
        matched_df, "step_no", "link_id", "from_node", "to_node"
    ) == [
        (step_no, street_id(*edge), *edge)
        for step_no, edge in enumerate(pairwise(nodes), start=1)
    ]


def test_matching_is_independent_of_section_size_with_tied_or_disconnected_links(spark):
    south = [(0, 0), (2000, 0)]
    north = [(0, 20), (2000, 20)]
    links = make_links_df(
        spark,
        [
            make_link(1, 1, 2, south),
            make_link(2, 3, 4, north),
            make_link(3, 3, 4, north),
        ],
    )
    vertices = [(2 * i, 9 if i <= 500 else 11) for i in range(1001)]
    routes = parse_routes(table(spark, "cycle_routes", [make_route(1, vertices)]))

    unsplit_result, *split_results = (
        collect_sorted_rows(match_routes(routes, links, size))
        for size in (100_000, 500, 7)
    )

    assert [
        (link_id and min(link_id, 2)) for _, _, _, link_id, *_ in unsplit_result
    ] == [1, None, 2]
    assert split_results == [[pytest.approx(row) for row in unsplit_result]] * 2


@pytest.mark.parametrize("far", [1e6, 1e12, 1e150])
def test_spatial_lookups_find_link_with_outlier_vertex(spark, far):
    links = make_links_df(
        spark,
        [
            make_link(1, 1, 2, [(500, 0), (500, far)]),
            make_link(2, 3, 4, [(0, 0), (100, 0)]),
        ],
    )
    points = make_df(
        spark,
        name=["beside far", "beside near", "nowhere"],
        x=[530.0, 50.0, 900.0],
        y=[9e5, 10.0, 9e5],
    )
    north = make_zone(1, "North", [(0, 8e5), (900, 8e5), (900, 8.01e5), (0, 8.01e5)])
    zones = ZoneIndex(table(spark, "monitoring_zones", [north]))

    nearest = collect_sorted_rows(
        with_nearest_link(points, ["name"], links), "name", "link_id", "distance_m"
    )

    assert nearest == [
        ("beside far", 1, pytest.approx(30)),
        ("beside near", 2, 10),
        ("nowhere", None, None),
    ]
    assert collect_sorted_rows(
        zones.zones_of_lines(explode_link_segments(links), "link_id")
    ) == [(1, "North")]


def test_shortcut_across_streets_is_marked_off_road(spark, streets):
    vertices = [(0, 2), (200, 2), (250, 50), (250, 350), (300, 398), (500, 398)]
    routes = parse_routes(
        table(
            spark,
            "cycle_routes",
            [make_route(1, vertices, [(5000, 0)], [(5000, 0), (5030, 40)])],
        )
    )

    matched_rows = collect_sorted_rows(
        match_routes(routes, streets), "line_no", "step_no", "link_id", "length_m"
    )

    assert [(line_no, link_id) for line_no, _, link_id, _ in matched_rows] == [
        (1, street_id(0, 1)),
        (1, street_id(1, 2)),
        (1, None),
        (1, street_id(51, 52)),
        (1, street_id(52, 53)),
        (3, None),
    ]
    assert sum(row[-1] for row in matched_rows) == pytest.approx(
        sum(math.dist(*pair) for pair in pairwise(vertices)) + 50
    )


def test_sample_routes_match_ground_truth_links_as_connected_paths(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    data = Dataset(spark, data_dir)
    expected_lengths = dict(
        collect_sorted_rows(data.routes().where("length_m > 0"), "route_id", "length_m")
    )
    expected_links = set(
        zip(*run_sql(data_dir, EXPECTED_LINKS_SQL).to_pydict().values())
    )

    matched_rows = sorted(match_routes(data.routes(), data.links()).collect())

    matched_lengths = {
        key: sum(row.length_m for row in rows)
        for key, rows in groupby(matched_rows, lambda row: row.route_id)
    }
    assert matched_lengths == pytest.approx(expected_lengths)
    matched_links = {
        (row.route_id, row.link_id) for row in matched_rows if row.is_on_road
    }
    assert len(matched_links & expected_links) >= 0.95 * len(
        matched_links | expected_links
    )
    for previous, current in pairwise(matched_rows):
        if current.step_no > 1:
            assert current.start_m == pytest.approx(
                previous.start_m + previous.length_m
            )
            assert (
                previous.to_node == current.from_node
                or previous.is_on_road != current.is_on_road
            )
