"""Tests for random sampling: eligibility, distribution and seeded reproducibility."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelgraph.operators.graph import degrees
from reelgraph.operators.nodes import of_kind
from reelgraph.operators.splits import random_split_label
from reelgraph.plans import sampling, splitting
from reelgraph.sources.tables import read_table
from tests import brute_force, tiny_data
from tests.support import assert_tables_equal, assert_within_sampling_error, rows

TABLES = tiny_data.make_edge_case_tables()
PAIRS = brute_force.complete_pairs(TABLES["ratings"])
ITEMS = {item for _, item in PAIRS}

RATED = defaultdict(list)
for user_id, item_id in PAIRS:
    RATED[user_id].append(item_id)


def test_users_who_rated_every_item_are_never_sampled(spark, tmp_path):
    ratings = [
        (1, 1, 10, 3, 0),
        (2, 1, 11, 3, 0),
        (3, 2, 10, 3, 0),
        (4, None, 12, 3, 0),
    ]
    triples = rows(
        sampling.sample_epoch_triples(spark, tiny_data.write(tmp_path, ratings=ratings))
    )
    assert triples == [(1, slot, 2, 10, 11) for slot in range(1024)]
    assert sampling.sample_epoch_triples(
        spark, tiny_data.write(tmp_path, ratings=ratings[:2])
    ).isEmpty()


def test_random_split_preserves_rows_and_is_independent_of_partitioning(
    spark, tiny_dir
):
    split_df = splitting.split_random(spark, tiny_dir)
    assert_tables_equal(split_df.drop("side"), TABLES["ratings"])
    assert_tables_equal(
        split_df,
        split_df.drop("side")
        .repartition(7)
        .withColumn("side", random_split_label("line_no")),
    )


@pytest.mark.parametrize("stride", [1, 5, 2**32])
def test_random_split_is_80_20_regardless_of_row_ids(spark, stride):
    counts_df = (
        spark.range(0, 50_000 * stride, stride)
        .groupBy(random_split_label("id"))
        .count()
    )
    assert_within_sampling_error(
        Counter(dict(counts_df.collect())), {"train": 40_000, "test": 10_000}
    )
