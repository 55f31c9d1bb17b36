"""Tests for connected components and the dense core (k-core) against brute-force implementations."""

import random
from collections import Counter

from reelgraph.operators.structure import connected_components, dense_core
from reelgraph.plans.graph import dense_core_filter, graph_components
from tests import brute_force, tiny_data
from tests.support import assert_tables_equal

EDGE_CASE_PAIRS = brute_force.complete_pairs(
    tiny_data.make_edge_case_tables()["ratings"]
)


def components(pairs) -> list[tuple]:
    node_sets = []
    for user, item in pairs:
        endpoints = {("user", user), ("item", item)}
        overlapping = [component for component in node_sets if component & endpoints]
        node_sets = [
            component for component in node_sets if not component & endpoints
        ] + [endpoints.union(*overlapping)]
    labelled_nodes = []
    for component in node_sets:
        users = [node_id for kind, node_id in component if kind == "user"]
        labelled_nodes += [
            (*node, min(users), len(users), len(component) - len(users))
            for node in component
        ]
    return labelled_nodes


def brute_force_core(pairs, min_user_degree: int, min_item_degree: int) -> list[tuple]:
    edges = set(pairs)
    while True:
        user_degrees, item_degrees = Counter(user for user, _ in edges), Counter(
            item for _, item in edges
        )
        remaining_edges = {
            edge
            for edge in edges
            if user_degrees[edge[0]] >= min_user_degree
            and item_degrees[edge[1]] >= min_item_degree
        }
        if remaining_edges == edges:
            return [
                (user, item, user_degrees[user], item_degrees[item])
                for user, item in edges
            ]
        edges = remaining_edges


def make_edges_df(spark, pairs):
    return spark.createDataFrame(sorted(set(pairs)), "user_id bigint, item_id bigint")


def test_long_path_forms_single_component(spark):
    items = random.Random(2).sample(range(300), 300)
    pairs = [
        (user, items[user + offset]) for user in range(299) for offset in (0, 1)
    ] + [(-1, -1), (1000, 1000)]
    assert_tables_equal(
        connected_components(make_edges_df(spark, pairs)), components(pairs)
    )


def test_dense_core_prunes_entire_dangling_path(spark):
    cycle = [(user, (user + offset) % 4) for user in range(4) for offset in (0, 1)]
    dangling_path = [
        (user, user - 1 + offset) for user in range(4, 10) for offset in (0, 1)
    ]
    assert_tables_equal(
        dense_core(make_edges_df(spark, cycle + dangling_path), 2, 2),
        brute_force_core(cycle, 2, 2),
    )


def test_empty_graph_returns_no_rows(spark, empty_dir):
    assert graph_components(spark, empty_dir).isEmpty()
    assert dense_core_filter(spark, empty_dir).isEmpty()
