"""Evaluation of a model's recommendations against held-out ratings.

A *split* is a table of ratings with a ``side`` column, which is 'test' for held-out rows. The result
is one ranked list per test user with its ``hit_ranks``, as expected by the functions in ``metrics``.
"""

from pyspark.sql import DataFrame

from reelgraph.defaults import LIST_LENGTH
from reelgraph.operators.blocks import VectorBlocks
from reelgraph.operators.graph import degrees, split_pair_counts
from reelgraph.operators.metrics import with_hit_ranks
from reelgraph.operators.nodes import EMBEDDING, ITEM, NODE_KEY
from reelgraph.operators.propagation import layer_mean
from reelgraph.operators.ranking import item_lists, pack_vectors_for_ratings
from reelgraph.operators.tiled_graph import TiledGraph, build_graph_with_vectors
from reelgraph.scratch import materialize


def evaluate_blocks(
    vector_blocks: VectorBlocks, pairs: DataFrame | TiledGraph, k: int = LIST_LENGTH
) -> DataFrame:
    """Evaluate packed vectors on a split's pair counts, given as a DataFrame or a tiled graph."""
    return with_hit_ranks(item_lists(vector_blocks, pairs, k))


def evaluate_vectors(
    vectors: DataFrame, split: DataFrame, layers: int = 0, k: int = LIST_LENGTH
) -> DataFrame:
    """Evaluate ``vectors`` after ``layers`` propagation steps over the training graph.

    Ratings that lack a user or item vector are ignored.
    """
    if not layers:
        return evaluate_blocks(
            pack_vectors_for_ratings(vectors, split), split_pair_counts(split), k
        )
    graph, initial_vectors = build_graph_with_vectors(vectors, split, split_pair_counts)
    return evaluate_blocks(layer_mean(graph, initial_vectors, layers), graph, k)


def evaluate_popularity(split: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Evaluate a popularity baseline that ranks items by their number of training users.

    The baseline is a one-dimensional model in which every user's embedding is 1.
    """
    pairs = materialize(split_pair_counts(split))
    node_degrees = materialize(degrees(pairs.where("row_count > 0")))
    vectors = node_degrees.selectExpr(
        *NODE_KEY, f"array(double(if(kind = '{ITEM}', degree, 1))) AS {EMBEDDING}"
    )
    return evaluate_blocks(pack_vectors_for_ratings(vectors, pairs), pairs, k)
