"""Check the graph algorithms against dense-matrix reference implementations."""

from collections import defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from lakestar.analytics.network import (
    zone_communities,
    zone_pagerank,
    zone_travel_times,
)
from lakestar.operators.communities import find_communities
from lakestar.operators.graphs import connected_components, pagerank, shortest_paths
from lakestar.specs import ROUTE
from tests.compare import expected_sql_frame

WEIGHTED_EDGE_SCHEMA = "src int, dst int, weight int"


def build_adjacency_matrix(edges, nodes, missing=0.0):
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.full((len(nodes), len(nodes)), missing)
    for (src, dst), weight in edges.items():
        weights[node_index[src], node_index[dst]] = weight
    return weights


def solve_pagerank(edges):
    nodes = sorted({node for edge in edges for node in edge})
    weights = build_adjacency_matrix(edges, nodes)
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    teleport_vector = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transition_matrix.T, teleport_vector
            ),
        )
    )


def load_interzone_trips(data_dir):
    trips = expected_sql_frame(data_dir, "trips")
    zone_ids = expected_sql_frame(data_dir, "zones").location_id
    return trips[
        trips[list(ROUTE)].isin(set(zone_ids)).all(axis=1)
        & (trips.pu_location_id != trips.do_location_id)
    ]


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = Random(0).sample(range(150), 150)
    edges = [
        *pairwise(chain),
        *((900, leaf) for leaf in range(200, 230)),
        (900, 200),
        (1000, 1000),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "src int, dst int")).collect()
    )
    assert roots == {
        **dict.fromkeys(range(1, 150), 0),
        **dict.fromkeys([*range(201, 230), 900], 200),
    }


def test_pagerank_handles_dangling_node_self_loop_and_source_node(spark):
    edges = {(1, 2): 3, (1, 1): 1, (2, 1): 1, (2, -3): 2, (4, 2): 1}
    scores = pagerank(
        spark.createDataFrame(
            [(*edge, weight) for edge, weight in edges.items()], WEIGHTED_EDGE_SCHEMA
        )
    )
    assert dict(scores.collect()) == pytest.approx(solve_pagerank(edges), rel=1e-7)


def test_zone_pagerank_matches_exact_solution(spark, odd_city):
    trips = expected_sql_frame(odd_city, "trips")
    ranks = zone_pagerank(spark, odd_city).toPandas().set_index("location_id")
    assert ranks.score.to_dict() == pytest.approx(
        solve_pagerank(trips.value_counts(list(ROUTE)).to_dict()), rel=1e-7
    )
    assert (
        ranks.trips_out[ranks.trips_out > 0].to_dict()
        == trips.pu_location_id.value_counts().to_dict()
    )
    assert (
        ranks.trips_in[ranks.trips_in > 0].to_dict()
        == trips.do_location_id.value_counts().to_dict()
    )


def test_shortest_paths_can_span_many_hops(spark):
    edges = [(node, node + 1, 1) for node in range(20)] + [(0, 20, 99), (5, 5, 1)]
    paths = shortest_paths(
        spark.createDataFrame(edges, "src int, dst int, cost int")
    ).collect()
    assert sorted(paths) == [
        (src, dst, dst - src) for src, dst in combinations(range(21), 2)
    ]


def test_zone_travel_times_match_floyd_warshall(spark, odd_city):
    trips = load_interzone_trips(odd_city)
    route_durations = (
        trips[trips.trip_duration.between(1, 180)].groupby(list(ROUTE)).trip_duration
    )
    edges = route_durations.median()[route_durations.size() >= 3].to_dict()
    nodes = sorted({node for edge in edges for node in edge})
    costs = build_adjacency_matrix(edges, nodes, missing=np.inf)
    for via in range(len(nodes)):
        costs = np.minimum(costs, costs[:, [via]] + costs[[via], :])
    expected = {
        (nodes[src], nodes[dst]): costs[src, dst]
        for src, dst in np.argwhere(np.isfinite(costs))
        if src != dst
    }
    actual = zone_travel_times(spark, odd_city).collect()
    assert {row[:2]: row.best_minutes for row in actual} == pytest.approx(expected)
    assert {
        row[:2]: row.direct_minutes for row in actual if row.direct_minutes
    } == pytest.approx(edges)


def test_ring_of_cliques_yields_one_community_per_clique(spark):
    cliques = [range(start, start + 5) for start in range(0, 20, 5)]
    edges = [(*pair, 1) for clique in cliques for pair in combinations(clique, 2)]
    edges += [(clique[0], (clique[0] + 6) % 20, 1) for clique in cliques] + [(3, 3, 50)]
    members = defaultdict(set)
    for row in find_communities(
        spark.createDataFrame(edges, WEIGHTED_EDGE_SCHEMA)
    ).collect():
        members[row.community].add(row.node)
    assert members == {clique[0]: set(clique) for clique in cliques}


def test_zone_communities_have_locally_optimal_modularity(spark, odd_city):
    communities = zone_communities(spark, odd_city).toPandas().set_index("location_id")
    weights = build_adjacency_matrix(
        load_interzone_trips(odd_city).value_counts(list(ROUTE)).to_dict(),
        communities.index,
    )
    weights = weights + weights.T
    strength = weights.sum(axis=1)
    total_weight = weights.sum()
    modularity_matrix = (
        weights - np.outer(strength, strength) / total_weight
    ) / total_weight

    def modularity(labels):
        return modularity_matrix[labels[:, None] == labels[None, :]].sum()

    labels = communities.community_id.to_numpy()
    moves = [
        np.where(communities.index == zone, label, labels)
        for zone in communities.index
        for label in {*labels, 10**6}
    ]
    merges = [
        np.where(labels == source, target, labels)
        for source, target in combinations(set(labels), 2)
    ]
    boroughs = (
        expected_sql_frame(odd_city, "zones")
        .set_index("location_id")
        .borough[communities.index]
        .to_numpy()
    )
    assert list(communities.strength) == list(strength)
    assert all(
        label == zones.min()
        for label, zones in communities.groupby("community_id").groups.items()
    )
    assert list(communities.modularity.unique()) == pytest.approx([modularity(labels)])
    assert max(map(modularity, moves + merges)) <= modularity(labels) + 0.001
    assert modularity(labels) >= modularity(boroughs) - 0.01
