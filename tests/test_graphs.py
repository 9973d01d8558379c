"""Tests for graph operators and jobs against pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from parcelloom.operators.communities import modularity_communities
from parcelloom.operators.graphs import (
    connected_components,
    find_roots,
    find_roots_and_descendant_counts,
)
from parcelloom.plans.customers.networks import sender_influence_rank
from parcelloom.plans.deliveries.catchments import point_catchment_areas
from tests.support import assert_same_rows, make_delivery, collect_sorted_rows, sql_rows


def reference_connected_components(edges):
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_ancestors(node, parents):
    ancestors = []
    while node in parents:
        node = parents[node]
        ancestors.append(node)
    return ancestors


def modularity(edges, community):
    total_weight = sum(weight for *_, weight in edges)
    volumes = Counter()
    for a, _, weight in edges:
        volumes[community[a]] += weight
    internal_weight = sum(
        weight for a, b, weight in edges if community[a] == community[b]
    )
    return internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = list(pairwise(rng.sample(range(300), 300)))
    edges += [(999, leaf) for leaf in range(500, 700)]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    links = [(node, edge_id) for edge_id, edge in enumerate(edges) for node in edge]
    links += [(0, None), (999, None)]
    components_df = connected_components(
        spark.createDataFrame(links, "node int, via int"), "node", "via"
    )
    expected = reference_connected_components(edges).items()
    assert_same_rows(
        components_df,
        [(node, min_node) for node, min_node in expected if node != min_node],
    )


def test_find_roots_resolves_deep_chains_and_excludes_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 70)]
    cycles = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 101), (105, 104)]
    roots_df = find_roots(spark.createDataFrame(chain + cycles, "node int, parent int"))
    assert collect_sorted_rows(roots_df) == [(node, 0, node) for node in range(1, 70)]


def test_roots_and_descendant_counts_in_deep_forest(spark):
    rng = random.Random(1)
    parents = {
        n: rng.randrange(max(n - 6, n // 100 * 100), n) for n in range(300) if n % 100
    }
    edges_df = spark.createDataFrame(list(parents.items()), "node int, parent int")
    roots_df, descendants_df = find_roots_and_descendant_counts(edges_df)
    paths = {node: get_ancestors(node, parents) for node in parents}
    assert_same_rows(
        roots_df, [(node, path[-1], len(path)) for node, path in paths.items()]
    )
    assert_same_rows(
        descendants_df,
        Counter(ancestor for path in paths.values() for ancestor in path).items(),
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir", "empty_dir"])
def test_influence_rank_matches_reference_pagerank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    edges = sql_rows(data_dir, "supply_edges")
    nodes = {node for edge in edges for node in edge[:2]}
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    ranks = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20):
        dangling_mass = sum(
            rank for node, rank in ranks.items() if not out_weights[node]
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for source, target, weight in edges:
            contributions[target] += ranks[source] * weight / out_weights[source]
        ranks = {node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes}
    in_degrees = Counter(target for _, target, _ in edges)
    assert_same_rows(
        sender_influence_rank(spark, data_dir),
        [(node, in_degrees[node], rank) for node, rank in ranks.items()],
    )


def test_detects_communities_in_ring_of_cliques(spark):
    cliques = [range(start, start + 6) for start in range(0, 30, 6)]
    pairs = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges = [(*pair, 3) for pair in pairs] + [
        (c[-1], (c[-1] + 1) % 30, 1) for c in cliques
    ]
    edges += [(b, a, weight) for a, b, weight in edges]
    members = defaultdict(list)
    df = spark.createDataFrame(edges, "a int, b int, weight long")
    for node, community in collect_sorted_rows(modularity_communities(df)):
        members[community].append(node)
    assert sorted(members.values()) == [list(clique) for clique in cliques]


def test_catchment_area_modularity_meets_department_baseline(spark, large_dir):
    edges = sql_rows(large_dir, "point_links")
    departments = sql_rows(large_dir, "point_departments")
    rows = point_catchment_areas(spark, large_dir).collect()

    weights, members = Counter(), defaultdict(list)
    for point, _, weight in edges:
        weights[point] += weight
    for row in rows:
        members[row.area].append(row.point_code)
    component = reference_connected_components(edge[:2] for edge in edges)
    assert sorted((row.point_code, row.link_weight) for row in rows) == sorted(
        weights.items()
    )
    for row in rows:
        assert (row.area, row.area_size) == (
            min(members[row.area]),
            len(members[row.area]),
        )
        assert component[row.point_code] == component[row.area]
    areas = {row.point_code: row.area for row in rows}
    assert modularity(edges, areas) >= modularity(edges, dict(departments))


def test_catchment_areas_are_empty_without_deliveries(spark, empty_dir):
    assert point_catchment_areas(spark, empty_dir).collect() == []


def test_detects_dense_departments_despite_low_initial_modularity_gain(spark, data):
    rng = random.Random(0)
    events = [
        make_delivery(
            recipient_email=f"{customer}@x",
            delivery_point_code=f"{customer % 4}-{point:03d}",
        )
        for customer in range(12_000)
        for point in rng.sample(range(500), 20)
    ]
    areas_df = point_catchment_areas(spark, data(parcel_events=events))
    assert {
        (row.point_code[0], row.area, row.area_size) for row in areas_df.collect()
    } == {(department, f"{department}-000", 500) for department in "0123"}
