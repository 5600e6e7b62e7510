"""Test connected components, proximity links and fuzzy matching against brute-force references.

Thresholds are set low so that a few hundred rows exercise the code paths for dense or skewed data.
"""

import math
from itertools import combinations
from random import Random

import pytest

from pendopo.operators.components import EDGES_PER_TASK, connected_components
from pendopo.operators.fuzzy import MAX_BUCKET_CANDIDATES, nearest_candidate
from pendopo.operators.proximity import EARTH_RADIUS_KM, links_within
from tests.support import make_df, group_by_key


def reference_components(edges) -> set[frozenset]:
    components = {}
    for src, dst in edges:
        merged = components.get(src, frozenset([src])) | components.get(
            dst, frozenset([dst])
        )
        components |= dict.fromkeys(merged, merged)
    return set(components.values())


@pytest.mark.parametrize("edges_per_task", [120, EDGES_PER_TASK])
def test_connected_components_on_chain_star_and_random_edges(spark, edges_per_task):
    rng = Random(3)
    chain = rng.sample(range(400), 400)
    edges = [*zip(chain, chain[1:]), *[(1000, 1000 + spoke) for spoke in range(300)]]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    edges += [(-1, -1), *edges[:10]]
    rng.shuffle(edges)

    labels_df = connected_components(
        make_df(spark, "src bigint, dst bigint", edges), edges_per_task
    )

    members = group_by_key((component, node) for node, component in labels_df.collect())
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, reference_components(edges))
    )
    assert all(component in nodes for component, nodes in members.items())


def great_circle_km(point1, point2) -> float:
    lon1, lat1, lon2, lat2 = map(math.radians, (*point1, *point2))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    half_chord = math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + lon_term)
    return 2 * EARTH_RADIUS_KM * math.asin(min(half_chord, 1))


def test_sparse_links_give_same_components_as_all_pairs_within_radius(spark):
    rng = Random(5)

    def sample_coords(lon, lat, spread, count):
        offsets = [
            (rng.uniform(0, spread), rng.uniform(0, spread)) for _ in range(count)
        ]
        return [
            (lon + lon_offset, lat + lat_offset) for lon_offset, lat_offset in offsets
        ]

    # Three dense clusters. Only the borders of the first two are within the radius of each other.
    coords = [
        coord
        for lon in (10, 10.104, 10.216)
        for coord in sample_coords(lon, 0, 0.02, 70)
    ]
    coords += sample_coords(114, -8, 0.9, 90) + [(50.0, 50.0)] * 150
    coords += [(179.97, 0.0), (-179.97, 0.0), (0.0, 89.97), (180.0, 89.97)]
    points = [
        (node, node % 2, *coord) for node, coord in enumerate(coords + coords[:0:-1])
    ]
    close_pairs = [
        (left[0], right[0])
        for left, right in combinations(points, 2)
        if left[1] == right[1] and great_circle_km(left[2:], right[2:]) <= 10
    ]
    null_points = [(-1, 0, None, 50.0), (-2, 0, 50.0, None)]
    df = make_df(
        spark,
        "node int, day int, longitude double, latitude double",
        points + null_points,
    )

    links = [(a, b) for a, b in links_within(df, "day", 10).collect() if a != b]

    assert reference_components(links) == reference_components(close_pairs)
    assert len(links) < 2 * len(points) < len(close_pairs) / 10


def test_only_points_in_unresolved_cells_are_compared(spark, monkeypatch):
    # The first two points share a grid cell, and only the second is within the radius of the third.
    coords = [(0.001, 0.0), (0.04, 0.0), (0.125, 0.0)]
    coords += [(float(lon), 40.0) for lon in range(100)]
    points = [(node, 0, *coord) for node, coord in enumerate(coords)]
    df = make_df(spark, "node int, day int, longitude double, latitude double", points)
    original_join = type(df).join
    right_row_counts = []

    def spy_join(left, right, on, how=None):
        if on == "cell":
            right_row_counts.append(right.count())
        return original_join(left, right, on, how)

    monkeypatch.setattr(type(df), "join", spy_join)
    links = [(a, b) for a, b in links_within(df, "day", 10).collect() if a != b]

    assert reference_components(links) == {frozenset([0, 1, 2])}
    assert right_row_counts == [3, 3]


def edit_distance(source: str, target: str) -> int:
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        current_row = [i]
        for j, target_char in enumerate(target):
            substitution_cost = previous_row[j] + (source_char != target_char)
            current_row.append(
                min(substitution_cost, previous_row[j + 1] + 1, current_row[-1] + 1)
            )
        previous_row = current_row
    return previous_row[-1]


@pytest.mark.parametrize("few", [12, MAX_BUCKET_CANDIDATES])
def test_nearest_candidate_matches_brute_force(spark, few):
    rng = Random(7)

    def generate_rows(count):
        names = [
            rng.choice(["", "siti "])
            + "".join(rng.choices("abé🙏", k=rng.randrange(9)))
            for _ in range(count)
        ]
        blocks = rng.choices([1, 1, 1, 2, None], k=count + 1)
        return list(zip(range(count + 1), blocks, [*names, None]))

    def find_nearest(block, name):
        if block is None or name is None:
            return None
        distances = [
            (edit_distance(name, candidate_name), candidate_id)
            for candidate_id, candidate_block, candidate_name in candidates
            if candidate_block == block and candidate_name is not None
        ]
        return min((match for match in distances if match[0] <= 2), default=None)

    probes = generate_rows(150)
    candidates = generate_rows(300)
    dfs = [
        make_df(spark, "id int, block int, name string", rows)
        for rows in (probes, candidates)
    ]

    matched_df = nearest_candidate(
        *dfs, ["block"], "name", ["id"], max_distance=2, few=few
    )

    expected = [
        (probe_id, find_nearest(block, name)) for probe_id, block, name in probes
    ]
    assert sorted(matched_df.select("id", "match").collect()) == expected
