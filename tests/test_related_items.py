"""Tests for item co-occurrence weights and the shuffles needed to compute them."""

import pytest

from reelgraph.operators import grid
from reelgraph.operators.cooccurrence import (
    build_banded_edges,
    compute_cell_sums,
    index_items,
)
from tests import tiny_data


def write_ratings(data_dir, pairs: list[tuple]) -> str:
    return tiny_data.write(
        data_dir, ratings=[(line_no, *pair, 3, 0) for line_no, pair in enumerate(pairs)]
    )


def test_adjacency_lists_and_degrees_share_one_shuffle_and_sort(spark, capsys):
    edges_df = spark.range(40).selectExpr("id % 5 AS user_id", "id % 8 AS item_id")
    compute_cell_sums(build_banded_edges(edges_df, index_items(edges_df), 3)).explain()
    assert capsys.readouterr().out.count("Sort [task") == 1
