"""Iterative algorithms on the rating graph: connected components and k-core filtering.

Both scan ``edges`` several times, so pass a materialized table of distinct pairs.
"""

from collections.abc import Callable
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.operators.graph import degrees, with_degrees
from reelgraph.operators.joins import skew_aware_join
from reelgraph.operators.nodes import ITEM, NODE_KEY, USER, union_as_nodes, of_kind
from reelgraph.scratch import RollingScratch, materialize, materialize_if_large


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with its component's minimum user id and size.

    Each user is first contracted into their item with the lowest id, which leaves a much smaller
    item-only graph to iterate on.
    """
    user_min_items = materialize(
        edges.groupBy("user_id").agg(F.min("item_id").alias("low"))
    )
    links = (
        skew_aware_join(edges, user_min_items, "user_id")
        .selectExpr("item_id AS high", "low")
        .where("high > low")
        .distinct()
    )
    stars = contract_to_stars(links).toDF("item_id", "root")

    items = edges.select("item_id").distinct().join(stars, "item_id", "left")
    item_roots = materialize(
        items.selectExpr("item_id", "coalesce(root, item_id) AS root")
    )
    user_roots = skew_aware_join(
        user_min_items.toDF("user_id", "item_id"), item_roots, "item_id"
    ).drop("item_id")
    nodes = materialize_if_large(union_as_nodes(user_roots, item_roots))
    components = nodes.groupBy("root").agg(
        F.expr(f"min(id) FILTER (WHERE kind = '{USER}') AS component"),
        F.expr(f"count_if(kind = '{USER}') AS component_users"),
        F.expr(f"count_if(kind = '{ITEM}') AS component_items"),
    )
    return skew_aware_join(nodes, materialize_if_large(components), "root").drop("root")


def dense_core(
    edges: DataFrame, min_user_degree: int, min_item_degree: int
) -> DataFrame:
    """Return the edges and degrees of the largest subgraph in which every node meets its minimum degree.

    Each pass rewrites only the degree table, pruning low-degree nodes and decrementing their neighbours' degrees.
    """
    below_min_degree = (
        f"degree < if(kind = '{USER}', {min_user_degree}, {min_item_degree})"
    )

    def prune_nodes(active_nodes: DataFrame) -> DataFrame:
        low_degree_nodes = materialize_if_large(active_nodes.where(below_min_degree))
        users = skew_aware_join(
            edges, of_kind(low_degree_nodes, ITEM), "item_id", "left_semi"
        ).select("user_id")
        items = skew_aware_join(
            edges, of_kind(low_degree_nodes, USER), "user_id", "left_semi"
        ).select("item_id")
        removed_edge_counts = union_as_nodes(users, items).groupBy(NODE_KEY).count()
        remaining = active_nodes.where(f"NOT {below_min_degree}").join(
            removed_edge_counts, NODE_KEY, "left"
        )
        return remaining.selectExpr(*NODE_KEY, "degree - coalesce(count, 0) AS degree")

    state = _IterationState(degrees(edges), below_min_degree)
    while state.pending:
        state.advance(prune_nodes)
    return with_degrees(edges, state.table)


class _IterationState:
    """Tracks a table that is rewritten on each pass and the number of its rows that require another pass."""

    def __init__(self, start: DataFrame, pending_condition: str):
        self._scratch = RollingScratch(start.sparkSession)
        self._is_pending = F.expr(pending_condition)
        self.table, self.pending = self._scratch.current.counted_table(
            start, self._is_pending
        )

    def advance(self, step_fn: Callable[[DataFrame], DataFrame]) -> None:
        with self._scratch.next_pass() as scratch:
            self.table, self.pending = scratch.counted_table(
                step_fn(self.table), self._is_pending
            )


def contract_to_stars(links: DataFrame) -> DataFrame:
    """Rewire ``(high, low)`` links until every node points to the minimum node of its component.

    This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). It converges in O(log^2 n) passes, regardless of path length.
    """
    state = _IterationState(links.withColumn("moved", F.lit(False)), "moved")
    unchanged_passes = 0
    for step_fn in cycle((_small_star, _large_star)):
        state.advance(step_fn)
        unchanged_passes = 0 if state.pending else unchanged_passes + 1
        if unchanged_passes == 2:
            return state.table.drop("moved")


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its other lower-id neighbours to its minimum neighbour."""
    joined = skew_aware_join(
        links, _min_neighbor_links(links).toDF("high", "lowest"), "high"
    )
    return _deduplicate_links(
        joined, "if(low = lowest, high, low)", "lowest", moved="low != lowest"
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's lower endpoint with that endpoint's minimum lower-id neighbour, if it has one."""
    joined = skew_aware_join(
        links, _min_neighbor_links(links).toDF("low", "lowest"), "low", "left"
    )
    return _deduplicate_links(
        joined, "high", "coalesce(lowest, low)", moved="lowest IS NOT NULL"
    )


def _min_neighbor_links(links: DataFrame) -> DataFrame:
    return materialize_if_large(links.groupBy("high").agg(F.min("low")))


def _deduplicate_links(df: DataFrame, high: str, low: str, moved: str) -> DataFrame:
    rewired = df.selectExpr(high, low, moved).toDF("high", "low", "moved")
    return rewired.groupBy("high", "low").agg(F.max("moved").alias("moved"))
