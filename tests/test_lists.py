"""Tests for top-k recommendations and ranking metrics, using hand-computed cases."""

import math
import tracemalloc

import numpy as np
import pytest

from reelgraph.functions.bands import BandPair
from reelgraph.functions.pairs import Pairs
from reelgraph.functions.tiles import Tile
from reelgraph.operators import grid, walks
from reelgraph.operators.blocks import roles_to_terms, build_term_table
from reelgraph.operators.evaluation import evaluate_vectors
from reelgraph.operators.metrics import user_metrics
from tests.support import assert_tables_equal, rows


def dcg(*ranks: int) -> float:
    return sum(1 / math.log(1 + rank) for rank in ranks)


def test_ranking_metrics_at_k_match_hand_computed_values(spark):
    # Every user ranks items 1 to 6 in ID order, except user 5, who has already seen the first three.
    vectors = [("user", user, [1.0]) for user in range(1, 7)] + [
        ("item", item, [1 / item]) for item in range(1, 7)
    ]
    held_out = {
        1: [1, 3, 6],
        2: [1, 1, 3],
        3: [5],
        4: [1, 2, 3, 4, 5, 6],
        5: [1, 99],
        6: [99],
        7: [1],
    }
    split_rows = [(user, item, "test") for user in held_out for item in held_out[user]]
    split_rows += [(5, item, "train") for item in (1, 2, 3)]
    evaluated_df = evaluate_vectors(
        spark.createDataFrame(
            vectors, "kind string, id bigint, embedding array<double>"
        ),
        spark.createDataFrame(
            split_rows, "user_id bigint, item_id bigint, side string"
        ),
        k=4,
    )
    two_hit_metrics = (3, 2, 2 / 3, 0.5, dcg(1, 3) / dcg(1, 2, 3), (1 + 2 / 3) / 3)
    expected = [
        (1, *two_hit_metrics),
        (2, *two_hit_metrics),
        (3, 1, 0, 0.0, 0.0, 0.0, 0.0),
        (4, 6, 4, 4 / 6, 1.0, 1.0, 4 / 6),
        (5, 1, 1, 1.0, 0.25, dcg(4) / dcg(1), 0.25),
    ]
    assert_tables_equal(user_metrics(evaluated_df, k=4), expected)


def test_path_scoring_peak_memory_is_under_twice_the_score_matrix():
    num_users, num_items = 12_000, 256
    users = np.repeat(np.arange(num_users), 2)
    pairs = Pairs(
        users, (users + np.arange(len(users)) % 2) % num_items, np.ones_like(users)
    )
    edges = Tile.of_pairs(pairs, pairs.where(slice(0)))
    band_pair = BandPair(0, num_items)
    weight_sums = band_pair.shared_weights(
        edges.users, edges.item_ids[edges.items], edges.weights
    )
    cells = build_term_table(roles_to_terms(band_pair.weights_alone(weight_sums)))

    tracemalloc.start()
    try:
        scores = np.concatenate(
            [
                batch["score"]
                for batch in walks._top_items_for_users(edges, cells, 0, num_items, 10)
            ]
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * num_users * num_items * scores.itemsize

    adjacency = np.zeros((num_users, num_items))
    adjacency[edges.users, edges.items] = edges.weights
    path_scores = np.where(adjacency > 0, 0, adjacency @ (adjacency.T @ adjacency))
    np.testing.assert_allclose(
        scores.reshape(num_users, 2), -np.sort(-path_scores)[:, :2]
    )
