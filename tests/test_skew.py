"""Tests for operators that bound task size under data skew, where one hot key holds a third of the rows."""

import pytest
from pyspark.sql import functions as F

from reelgraph.operators import grid
from reelgraph.operators.grid import Grid
from reelgraph.operators.positions import order_statistics
from reelgraph.plans import splitting
from tests.support import rows

ROWS = 6000


@pytest.fixture
def skewed(spark):
    return spark.range(ROWS).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 > 0 THEN id % 997 END AS key"
    )


def largest_partition_fraction(df) -> float:
    return (
        max(count for _, count in rows(df.groupBy(F.spark_partition_id()).count()))
        / ROWS
    )


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_order_statistics_match_full_sort(spark):
    values = sorted([-(2**63), 2**63 - 1, *range(-5000, 5000, 7), *[3] * 50])
    df = spark.createDataFrame([(value,) for value in [None, *values]], "value bigint")
    actual = order_statistics(
        df, "value", lambda count: [0, 1, count // 2, count - 1, count]
    )
    assert actual == [values[0], values[1], values[len(values) // 2], values[-1]]


@pytest.mark.parametrize(
    ("users", "items", "pairs"),
    [(10**10, 3000, 10**12), (10**8, 10**7, 10**10), (0, 0, 0)],
)
def test_grid_respects_block_and_tile_size_limits(spark, users, items, pairs):
    sized_grid = Grid.sized_for(spark, users, items, pairs)
    assert (
        max(users / sized_grid.user_blocks, items / sized_grid.item_blocks)
        <= grid.BLOCK_NODES
    )
    assert pairs / sized_grid.tiles <= grid.TILE_PAIRS


@pytest.mark.parametrize(
    ("users", "pairs"), [(6 * 10**5, 4 * 10**7), (10**7, 10**7), (10**5, 10**8)]
)
def test_tiles_stay_small_with_a_small_catalogue(spark, users, pairs):
    sized_grid = Grid.sized_for(spark, users, 3000, pairs)
    assert sized_grid.keeps_users_whole
    assert (
        users / sized_grid.user_blocks <= 8000 and pairs / sized_grid.tiles <= 500_000
    )


@pytest.mark.parametrize("job", [splitting.split_random, splitting.split_by_pair_hash])
def test_split_jobs_do_not_shuffle(spark, tiny_dir, capsys, job):
    assert "Exchange" not in get_query_plan(job(spark, tiny_dir), capsys)
