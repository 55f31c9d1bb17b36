"""The numpy helpers that run inside tasks, against dense matrices and full sorts."""

import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from reelgraph.functions.matrices import Vectors
from reelgraph.functions.pairs import Pairs
from reelgraph.functions.selection import (
    RankedLists,
    best,
    count_higher_ranked,
    nearly_best,
)
from reelgraph.functions.tiles import Tile

hypothesis_settings = settings(deadline=None, database=None, max_examples=150)
edge_sets = st.sets(st.tuples(st.integers(0, 7), st.integers(0, 30)), max_size=120)
seeds = st.integers(0, 2**32)


def make_integer_vectors(count: int, seed: int) -> Vectors:
    """Vectors of small whole numbers, whose scores are exact and often tie."""
    return Vectors(
        np.arange(count),
        np.random.default_rng(seed).integers(-2, 3, (count, 3)).astype(float),
    )


def make_pairs(edges) -> Pairs:
    """Takes pairs, or a mapping from pairs to their row counts."""
    counted = sorted((*pair, rows) for pair, rows in Counter(edges).items())
    return Pairs(*np.array(counted, np.int64).reshape(-1, 3).T)


def make_tile(row_counts: dict[tuple[int, int], int]) -> Tile:
    shuffled = make_pairs(row_counts).where(
        np.random.default_rng(0).permutation(len(row_counts))
    )
    return Tile.of_row(Tile.of_pairs(shuffled, held_out=make_pairs([])).as_row())


def make_index_vectors(users) -> Vectors:
    return Vectors(
        np.array(sorted(users), np.int64), np.arange(len(users), dtype=float)[:, None]
    )


def flatten_ranked_lists(lists: RankedLists) -> list[tuple]:
    return [
        (owner, rank, *entry)
        for owner, *row in zip(*lists)
        for rank, entry in enumerate(zip(*row), 1)
    ]


@hypothesis_settings
@given(edge_sets.filter(bool), seeds)
def test_a_tile_multiplies_like_a_dense_matrix(edges, seed):
    dense = np.zeros((8, 31))
    for user, item in edges:
        dense[user, item] = 1
    dense /= np.sqrt(np.outer(dense.sum(axis=1) + 1e-9, dense.sum(axis=0) + 1e-9))
    tile = make_tile(dict.fromkeys(edges, 1))
    users = make_integer_vectors(8, seed)
    items = make_integer_vectors(31, seed)
    np.testing.assert_allclose(
        tile.to_users(items).at(users.ids), dense @ items.values, rtol=0, atol=1e-14
    )
    np.testing.assert_allclose(
        tile.to_items(users).at(items.ids), dense.T @ users.values, rtol=0, atol=1e-14
    )


@hypothesis_settings
@given(edge_sets, st.integers(0, 30), st.integers(1, 31))
def test_path_weights_are_the_upper_half_of_two_dense_layers(edges, first, width):
    dense = np.zeros((8, 31))
    band = slice(first, min(31, first + width))
    for user, item in edges:
        dense[user, item] = 1
    dense /= np.sqrt(np.outer(dense.sum(axis=1) + 1e-9, dense.sum(axis=0) + 1e-9))
    weights = make_tile(dict.fromkeys(edges, 1)).path_weights(np.arange(31), band)
    np.testing.assert_allclose(
        weights.values, np.triu(dense.T @ dense)[band], rtol=0, atol=1e-14
    )


@pytest.mark.parametrize(
    "number",
    [sign * 2**bits + by for bits in (7, 15, 31) for sign in (1, -1) for by in (-1, 0)],
)
def test_a_narrowed_tile_is_smaller_and_loses_nothing(number):
    tile = make_tile({(number, 1): 1, (2, number): abs(number)})
    assert tile.narrowed().widened().as_row() == tile.as_row()
    assert [each.dtype for each in tile.narrowed().widened()] == [
        each.dtype for each in tile
    ]
    assert sum(each.nbytes for each in tile.narrowed()) < sum(
        each.nbytes for each in tile
    )


@hypothesis_settings
@given(edge_sets, st.integers(1, 35), seeds)
def test_the_best_equal_a_full_sort(seen, k, seed):
    users = make_integer_vectors(8, seed)
    items = make_integer_vectors(31, seed + 1)
    expected = []
    for user, scores in enumerate(users.values @ items.values.T):
        order = sorted(
            ((user, item) in seen, -score, item) for item, score in enumerate(scores)
        )
        expected += [
            (user, rank, item, -score, was)
            for rank, (was, score, item) in enumerate(order[:k], 1)
        ]
    assert flatten_ranked_lists(best(users, items, make_pairs(seen), k)) == expected


@pytest.mark.parametrize("size", [1e-60, 1.0, 1e60])
def test_scores_that_only_doubles_tell_apart_are_ranked_rightly(size):
    random = np.random.default_rng(4)
    users = Vectors(np.arange(20), size * random.normal(size=(20, 64)))
    items = Vectors(
        np.arange(500),
        size * (random.normal(size=64) + 1e-9 * random.normal(size=(500, 64))),
    )
    order = np.argsort(-users.values @ items.values.T, axis=1)
    lists = best(users, items, make_pairs([]), 10)
    assert np.array_equal(lists.candidates, order[:, :10])

    tenth = make_pairs(zip(users.ids, order[:, 9]))
    assert set(
        count_higher_ranked(users, items, make_pairs([]), tenth, lists.scores[:, 9])[0]
    ) == {9}


@hypothesis_settings
@given(edge_sets, edge_sets, seeds)
def test_counted_rivals_equal_a_full_sort(seen, wanted, seed):
    users = make_integer_vectors(8, seed)
    items = make_integer_vectors(31, seed + 1)
    probes = make_pairs(wanted - seen)
    scores = users.values @ items.values.T
    ahead, unseen = count_higher_ranked(
        users, items, make_pairs(seen), probes, scores[probes.owners, probes.candidates]
    )
    for user, item, rivals, candidates in zip(
        probes.owners, probes.candidates, ahead, unseen
    ):
        order = [
            each
            for _, each in sorted(zip(-scores[user], range(31)))
            if (user, each) not in seen
        ]
        assert (rivals, candidates) == (order.index(item), len(order))


@pytest.mark.parametrize(
    "tastes", [1, 12, 2000], ids=["one taste", "a few tastes", "no structure"]
)
def test_shortlists_find_nearly_the_best(tastes):
    random = np.random.default_rng(tastes)
    centres = random.normal(size=(tastes, 16))
    users = Vectors(
        np.arange(2000),
        centres[random.integers(tastes, size=2000)] + random.normal(0, 0.4, (2000, 16)),
    )
    items = Vectors(np.arange(800), random.normal(size=(800, 16)))
    seen = make_pairs(
        {(0, item) for item in range(797)}
        | {(user, user % 800) for user in range(2000)}
    )
    exact = best(users, items, seen, 10)
    found = nearly_best(users, items, seen, 10, recall=0.96, seed=1)
    assert np.array_equal(found.owners, exact.owners) and np.array_equal(
        found.seen, exact.seen
    )
    assert (
        sum(
            len(set(one) & set(other))
            for one, other in zip(found.candidates, exact.candidates)
        )
        > 0.92 * 20_000
    )
