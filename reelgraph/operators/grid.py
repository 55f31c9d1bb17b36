"""2D block partitioning of the user-item graph.

Joining a vector to every edge would shuffle 512 bytes per edge and skew a hot node's edges into one
task. Instead, users and items are hash-partitioned into blocks of bounded size, and the pairs between
one user block and one item block form a *tile*. A block is shuffled once per tile, not once per edge,
and a node's edge count within a tile is bounded by the size of the opposite block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from reelgraph.operators.joins import partition_count
from reelgraph.operators.nodes import ITEM, USER

# Upper bounds on the data per task: a block is 25 MB at 64 dimensions.
BLOCK_NODES = 50_000
TILE_PAIRS = 4_000_000

# Every tile gets a copy of an item block, so only large item blocks justify tiles that large.
# With a small catalogue, tiles shrink proportionally, down to these sizes.
SMALL_BLOCK_USERS = 8_000
SMALL_TILE_PAIRS = 500_000

# Maximum copies of a row, or partial results merged, per task; anything larger takes multiple shuffles.
TREE_FANOUT = 64

# Minimum work that justifies the overhead of a separate task.
_MIN_TASK_PAIRS = 200_000
_MIN_TASK_SCORES = 10_000_000


@dataclass(frozen=True)
class Grid:
    """The number of user blocks and item blocks. Item block ids follow the user block ids."""

    user_blocks: int
    item_blocks: int

    @classmethod
    def sized_for(
        cls,
        spark: SparkSession,
        num_users: int,
        num_items: int,
        num_pairs: int = 0,
        repeated: bool = False,
    ) -> Grid:
        """Choose the coarsest grid that bounds task size and uses as many cores as the workload justifies.

        Tiles that stay cached for ``repeated`` passes have less overhead per task, so they may be smaller.
        """
        item_blocks = max(1, math.ceil(num_items / BLOCK_NODES))
        max_useful_tasks = max(
            num_pairs / _MIN_TASK_PAIRS * (2 if repeated else 1),
            num_users * num_items / _MIN_TASK_SCORES,
        )
        users_per_block = min(BLOCK_NODES, max(SMALL_BLOCK_USERS, num_items))
        pairs_per_tile = min(
            TILE_PAIRS, max(SMALL_TILE_PAIRS, TILE_PAIRS * num_items / BLOCK_NODES)
        )
        target_tiles = max(
            num_pairs / pairs_per_tile,
            min(max_useful_tasks, spark.sparkContext.defaultParallelism),
        )
        return cls(
            max(
                2,
                math.ceil(num_users / users_per_block),
                math.ceil(target_tiles / item_blocks),
            ),
            item_blocks,
        )

    @classmethod
    def covering(cls, nodes: DataFrame, ratings: DataFrame) -> Grid:
        """Size a grid for ``nodes`` and the pairs of ``ratings``, counting both in one job."""
        kinds = nodes.select("kind").union(ratings.selectExpr("'pair'"))
        counts = kinds.selectExpr(
            *(f"count_if(kind = '{kind}')" for kind in (USER, ITEM, "pair"))
        )
        return cls.sized_for(nodes.sparkSession, *counts.first())

    @property
    def tiles(self) -> int:
        return self.user_blocks * self.item_blocks

    @property
    def keeps_users_whole(self) -> bool:
        """Whether the catalogue fits one block, so that a tile holds all the edges of its users."""
        return self.item_blocks == 1

    @property
    def is_narrow(self) -> bool:
        """Whether a single task can replicate a block to all its tiles."""
        return max(self.user_blocks, self.item_blocks) <= TREE_FANOUT

    def blocks(self, kind: str) -> int:
        return self.user_blocks if kind == USER else self.item_blocks

    def tiles_per_block(self, kind: str) -> int:
        return self.tiles // self.blocks(kind)

    def kind_of(self, block: int) -> str:
        return USER if block < self.user_blocks else ITEM

    def blocks_of(self, tile: int) -> tuple[int, int]:
        """Return the user block id and item block id of ``tile``."""
        return tile // self.item_blocks, self.user_blocks + tile % self.item_blocks

    def bucket_sql(self, kind: str, id_col: str) -> str:
        """Return SQL for an id's hash bucket: its zero-based index among the blocks of ``kind``."""
        return f"int(pmod(xxhash64(bigint({id_col})), {self.blocks(kind)}))"

    def block_sql(self, kind: str, id_col: str) -> str:
        """Return SQL that maps a node id to its block id."""
        return f"{0 if kind == USER else self.user_blocks} + {self.bucket_sql(kind, id_col)}"

    def is_kind_sql(self, kind: str) -> str:
        """Return a SQL predicate for whether the ``block`` column refers to a block of ``kind``."""
        return f"block {'<' if kind == USER else '>='} {self.user_blocks}"

    def first_tile_sql(self) -> str:
        """Return SQL that maps the ``block`` column to the first tile that uses it."""
        return f"if({self.is_kind_sql(USER)}, block * {self.item_blocks}, block - {self.user_blocks})"

    def tile_block_sql(self, kind: str) -> str:
        """Return SQL that maps the ``tile`` column to its block of ``kind``."""
        if kind == USER:
            return f"int(tile DIV {self.item_blocks})"
        return f"{self.user_blocks} + tile % {self.item_blocks}"

    def with_tile(self, pairs: DataFrame) -> DataFrame:
        """Add the ``tile`` of each ``(user_id, item_id)`` row."""
        tile_sql = f"{self.bucket_sql(USER, 'user_id')} * {self.item_blocks} + {self.bucket_sql(ITEM, 'item_id')}"
        return pairs.selectExpr("*", f"{tile_sql} AS tile")

    def to_tiles(self, df: DataFrame, kind: str | None = None) -> DataFrame:
        """Replicate rows to every ``tile`` that uses their ``block``. Mixed kinds require a narrow grid."""
        user_blocks = self.user_blocks
        item_blocks = self.item_blocks
        if kind == USER:
            return replicate(df, "tile", item_blocks, first=f"block * {item_blocks}")
        if kind == ITEM:
            return replicate(
                df,
                "tile",
                user_blocks,
                first=f"block - {user_blocks}",
                step=item_blocks,
            )
        user_tiles_sql = f"sequence(block * {item_blocks}, block * {item_blocks} + {item_blocks - 1})"
        item_tiles_sql = (
            f"sequence(block - {user_blocks}, {self.tiles - 1}, {item_blocks})"
        )
        return df.selectExpr(
            "*",
            f"explode(if({self.is_kind_sql(USER)}, {user_tiles_sql}, {item_tiles_sql})) AS tile",
        )

    def by_tile(self, df: DataFrame) -> GroupedData:
        return group_round_robin(df, "tile", self.tiles)


def group_round_robin(df: DataFrame, key_col: str, num_groups: int) -> GroupedData:
    """Group by a dense integer key, partitioned round-robin to avoid hash collisions when there are few groups."""
    num_partitions = min(num_groups, partition_count(df.sparkSession))
    return df.repartitionById(num_partitions, key_col).groupBy(key_col)


def replicate(
    df: DataFrame, output_col: str, num_copies: int, first: str = "0", step: int = 1
) -> DataFrame:
    """Replicate each row of a ``block``, numbering the copies in ``output_col``.

    Numbering starts at the SQL expression ``first`` and increases by ``step``. Large fan-outs use
    tree replication: a few widely spaced copies are created and repartitioned, then each one
    generates the numbers up to the next.
    """
    last = f"{first} + {(num_copies - 1) * step}"
    stride = step
    while stride * TREE_FANOUT < num_copies * step:
        stride *= TREE_FANOUT
    while True:
        copy_ids_sql = f"explode(sequence({first}, least({first} + {stride * TREE_FANOUT - step}, {last}), {stride}))"
        df = df.withColumn(output_col, F.expr(copy_ids_sql))
        if stride == step:
            return df
        df = df.repartition("block", output_col)
        stride = stride // TREE_FANOUT
        first = output_col


def triangular_index_sql(left: str, right: str) -> str:
    """Return SQL for the zero-based, row-major index of an unordered pair in a lower triangular matrix."""
    high = f"greatest({left}, {right})"
    low = f"least({left}, {right})"
    return f"({high} * ({high} + 1) DIV 2 + {low})"


def merge_levels(num_parts: int) -> list[int]:
    """Return the number of partial results left after each level of a tree aggregation over ``num_parts`` inputs."""
    level_sizes = []
    while num_parts > 1:
        num_parts = math.ceil(num_parts / TREE_FANOUT)
        level_sizes.append(num_parts)
    return level_sizes
