"""The user-item graph as tables of edges and degrees."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.defaults import DEGREE_EPSILON
from reelgraph.operators.indexing import with_index
from reelgraph.operators.joins import with_node_columns
from reelgraph.operators.nodes import (
    NODE_KEY,
    PAIR_KEY,
    USER,
    explode_endpoints,
    drop_null_ids,
)
from reelgraph.operators.splits import TEST
from reelgraph.scratch import Scratch, materialize


def distinct_edges(ratings: DataFrame) -> DataFrame:
    """Deduplicate ratings to one edge per user-item pair, ignoring rating values and dropping null ids."""
    return drop_null_ids(ratings).select(PAIR_KEY).distinct()


def count_pairs(ratings: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each user-item pair, dropping null ids."""
    return drop_null_ids(ratings).groupBy(PAIR_KEY).agg(F.count("*").alias("row_count"))


def split_pair_counts(split: DataFrame) -> DataFrame:
    """Count each user-item pair's ratings by ``side``: ``row_count`` for train and ``test_rows`` for test."""
    return (
        drop_null_ids(split)
        .groupBy(PAIR_KEY)
        .agg(
            F.expr(f"count_if(side != '{TEST}') AS row_count"),
            F.expr(f"count_if(side = '{TEST}') AS test_rows"),
        )
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Return ``kind``, ``id`` and ``degree`` for each node with at least one edge."""
    return explode_endpoints(edges).groupBy(NODE_KEY).agg(F.count("*").alias("degree"))


def inverse_sqrt_degree(degree: Column | np.ndarray) -> Column | np.ndarray:
    """Return a node's normalisation factor. The epsilon keeps it finite for isolated nodes."""
    sqrt = F.sqrt if isinstance(degree, Column) else np.sqrt
    return 1 / sqrt(degree + DEGREE_EPSILON)


def edge_weight(arrays: dict[str, np.ndarray] | None = None) -> Column | np.ndarray:
    """Return the product of the normalisation factors for the ``user_degree`` and ``item_degree`` columns.

    Inside a task, pass these columns as ``arrays``.
    """
    get_column = F.col if arrays is None else arrays.get
    return inverse_sqrt_degree(get_column("user_degree")) * inverse_sqrt_degree(
        get_column("item_degree")
    )


def with_degrees(edges: DataFrame, node_degrees: DataFrame) -> DataFrame:
    """Add ``user_degree`` and ``item_degree``, dropping edges with an endpoint missing from ``node_degrees``."""
    return with_node_columns(edges, node_degrees, "degree")


def symmetric_adjacency(ratings: DataFrame) -> DataFrame:
    """Return ``(src, dst, weight)`` for both directions of every edge. Item indices follow the user indices."""
    pairs = materialize(count_pairs(ratings))
    aggregations = [F.sum("row_count").alias("row_count"), F.count("*").alias("degree")]
    nodes, num_users = Scratch(ratings.sparkSession).counted_table(
        with_index(
            explode_endpoints(pairs, "row_count").groupBy(NODE_KEY).agg(*aggregations)
        ),
        where=F.col("kind") == USER,
    )
    edges = with_node_columns(pairs.select(PAIR_KEY), nodes, "idx", "degree")
    user_idx = F.col("user_idx")
    item_idx = F.col("item_idx") + num_users
    directed_edges = (
        F.struct(src.alias("src"), dst.alias("dst"))
        for src, dst in ((user_idx, item_idx), (item_idx, user_idx))
    )
    return edges.select(
        F.inline(F.array(*directed_edges)), edge_weight().alias("weight")
    )
