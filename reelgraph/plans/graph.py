"""Jobs that analyse the structure of the user-item graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.defaults import MIN_ITEMS_PER_USER
from reelgraph.operators.cooccurrence import related_items
from reelgraph.operators.graph import (
    distinct_edges,
    inverse_sqrt_degree,
    count_pairs,
    symmetric_adjacency,
)
from reelgraph.operators.nodes import (
    NODE_KEY,
    PAIR_KEY,
    union_as_nodes,
    explode_endpoints,
)
from reelgraph.operators.structure import connected_components, dense_core
from reelgraph.scratch import materialize, resolve_output_folder
from reelgraph.sources.tables import read_table, write_table

# An item in the dense core must be rated by at least 1% of users, with a minimum of five.
_USERS_PER_CORE_RATER = 100
_MIN_CORE_RATERS = 5


def user_item_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's row of the interaction matrix: the rated items and their rating counts.

    Duplicate pairs are aggregated first, so list length is bounded by the catalogue size.
    """
    user_rows = (
        count_pairs(read_table(spark, data_dir, "ratings"))
        .groupBy("user_id")
        .agg(
            F.expr("sort_array(collect_list(struct(item_id, row_count))) AS cells"),
            F.expr("sum(row_count) AS row_count"),
        )
    )
    return user_rows.selectExpr(
        "user_id",
        "cells.item_id AS item_ids",
        "cells.row_count AS item_counts",
        "row_count",
    )


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree and normalisation factor of every known user and item, including isolated nodes."""
    pairs = read_table(spark, data_dir, "ratings").select(PAIR_KEY).distinct()
    endpoints = explode_endpoints(
        pairs, F.expr("bigint(user_id IS NOT NULL AND item_id IS NOT NULL) AS edges")
    )
    profiles = read_table(spark, data_dir, "user_profiles")
    films = read_table(spark, data_dir, "films")
    known_nodes = union_as_nodes(profiles.select("user_id"), films.select("item_id"))
    degrees = (
        endpoints.union(known_nodes.selectExpr("*", "0L"))
        .groupBy(NODE_KEY)
        .agg(F.sum("edges").alias("degree"))
    )
    return degrees.withColumn("inv_sqrt_degree", inverse_sqrt_degree(F.col("degree")))


def normalized_adjacency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the symmetric, degree-normalised adjacency matrix using dense node indices."""
    adjacency = symmetric_adjacency(read_table(spark, data_dir, "ratings"))
    return write_table(adjacency, f"{resolve_output_folder(spark, output)}/adjacency")


def two_hop_related_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top ten related items, ranked by two-hop weight through shared users."""
    return related_items(_edges(spark, data_dir))


def dense_core_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply k-core filtering: iteratively drop users and items until all meet their minimum degree."""
    edges = _edges(spark, data_dir)
    user_count = edges.select("user_id").distinct().count()
    return dense_core(
        edges,
        MIN_ITEMS_PER_USER,
        max(_MIN_CORE_RATERS, user_count // _USERS_PER_CORE_RATER),
    )


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the graph's connected components. No signal propagates between them at any layer depth."""
    return connected_components(_edges(spark, data_dir))


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(distinct_edges(read_table(spark, data_dir, "ratings")))
