"""Tests for the approximate profiling jobs against exact results."""

from collections import Counter

import numpy as np
import pytest

from reelgraph.plans import profiling
from reelgraph.plans.shared_sql import MESSAGES
from tests import brute_force, tiny_data
from tests.support import query_duckdb, rows

TABLES = tiny_data.make_edge_case_tables()
STORED = brute_force.stored_vectors(TABLES)
PAIRS = brute_force.complete_pairs(TABLES["ratings"])

EXACT_GROWTH = f"""
WITH {MESSAGES},
pairs AS (
    SELECT -1 AS since, user_id, item_id FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    UNION ALL SELECT batch_no, user_id, item_id FROM usable)
SELECT batch_no, count(*), count(DISTINCT user_id), count(DISTINCT item_id), count(DISTINCT (user_id, item_id))
FROM (SELECT DISTINCT batch_no FROM rating_messages) JOIN pairs ON since <= batch_no GROUP BY batch_no
"""


@pytest.fixture(params=["tiny_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_growth_estimates_are_within_tolerance(spark, folder):
    estimated = rows(profiling.approx_dataset_growth(spark, folder))
    exact = rows(query_duckdb(folder, EXACT_GROWTH))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    np.testing.assert_allclose(estimated, exact, rtol=0.02)


def test_degree_quantiles_are_observed_values_within_rank_tolerance(spark, tiny_dir):
    users, items = zip(*set(PAIRS))
    degrees = {
        "user": np.array(list(Counter(users).values())),
        "item": np.array(list(Counter(items).values())),
    }
    quantiles = rows(profiling.approx_degree_quantiles(spark, tiny_dir))
    assert [row[:2] for row in quantiles] == [
        (kind, p) for kind in ("item", "user") for p in profiling.PERCENTILES
    ]
    for kind, percentile, n_nodes, max_degree, degree in quantiles:
        assert (n_nodes, max_degree) == (
            len(degrees[kind]),
            degrees[kind].max(),
        ) and degree in degrees[kind]
        assert (
            (degrees[kind] < degree).sum() - 1
            <= percentile / 100 * n_nodes
            <= (degrees[kind] <= degree).sum() + 1
        )
