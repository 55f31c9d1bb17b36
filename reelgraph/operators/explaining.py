"""Recommendation explanations that attribute an item's score to each of the user's edges.

A user's final vector is the user's layer 0 plus, for each rated item, the edge weight times the sum of
that item's layers except the last, all divided by the number of layers including layer 0. A score
therefore decomposes into one contribution per edge. Contributions exist only within a tile's task.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelgraph.defaults import LAYERS, LIST_LENGTH
from reelgraph.functions.matrices import Vectors, arrow_to_matrix, row_dots
from reelgraph.functions.pairs import Pairs
from reelgraph.functions.selection import RankedLists, best
from reelgraph.functions.tiles import Tile
from reelgraph.operators.blocks import VectorBlocks
from reelgraph.operators.joins import skew_aware_join
from reelgraph.operators.nodes import EMBEDDING, ITEM, USER, of_kind
from reelgraph.operators.propagation import layer_mean
from reelgraph.operators.ranking import (
    RankedListBuilder,
    build_ranked_lists,
    explode_unseen_entries,
)
from reelgraph.operators.tiled_graph import TiledGraph, TileTask
from reelgraph.scratch import materialize

TIE_DECIMALS = 12

_SUMMED_LAYERS_ROLE = "summed layers"
_MAX_TERMS_PER_BATCH = 1_000_000
_ENTRY_SCHEMA = pa.schema(
    {
        "user_id": pa.int64(),
        "rank": pa.int32(),
        "item_id": pa.int64(),
        "score": pa.float64(),
    }
)
_EXPLANATION_SCHEMA = pa.schema(
    {
        "because_item_id": pa.int64(),
        "contribution": pa.float64(),
        "rated_total": pa.float64(),
    }
)
_EXPLAINED_ENTRY_SCHEMA = pa.unify_schemas([_ENTRY_SCHEMA, _EXPLANATION_SCHEMA])


def recommend_with_explanations(
    graph: TiledGraph,
    initial_vectors: VectorBlocks,
    layers: int = LAYERS,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend the top ``k`` unseen items per user with edges, each with the rated item that contributes most.

    Returns ``user_id``, ``rank``, ``item_id``, ``score``, ``because_item_id``, its ``contribution``,
    and ``rated_total`` over all the user's edges. Ties at twelve decimal places go to the lower id.
    """
    if layers < 1:
        raise ValueError("without a layer, edges add nothing to a score")
    grid = graph.grid
    final_vectors = layer_mean(graph, initial_vectors, layers).saved()
    item_vectors = (
        layer_mean(graph, initial_vectors, layers - 1)
        .of_kind(ITEM)
        .scaled(layers / (layers + 1))
        .as_role(_SUMMED_LAYERS_ROLE)
    )
    ranked_lists = build_ranked_lists(
        final_vectors,
        graph,
        RankedListBuilder(k, choose=_top_k_with_exact_scores, decimals=TIE_DECIMALS),
    )
    recs_df = explode_unseen_entries(ranked_lists.where("seen_count > 0"))
    if grid.keeps_users_whole:
        item_vectors += final_vectors.of_kind(ITEM)
    else:
        # A recommended item may be in a different block from the rated item, so join its vector onto the row.
        recs_df = skew_aware_join(
            materialize(recs_df),
            of_kind(final_vectors.of_kind(ITEM).unpack(), ITEM, vector=EMBEDDING),
            "item_id",
        )

    def explain_tile(recs: pa.Table, tile_rows: pa.Table) -> pa.Table:
        return (
            _explain_recommendations(TileTask(grid, tile_rows.to_pylist()), recs)
            if len(tile_rows)
            else _EXPLAINED_ENTRY_SCHEMA.empty_table()
        )

    tiled_recs = grid.to_tiles(
        recs_df.withColumn("block", F.expr(grid.block_sql(USER, "user_id"))), USER
    )
    tile_inputs = graph.tiles.unionByName(
        item_vectors.to_tiles(), allowMissingColumns=True
    )
    explanations = (
        grid.by_tile(tiled_recs)
        .cogroup(grid.by_tile(tile_inputs))
        .applyInArrow(explain_tile, from_arrow_schema(_EXPLAINED_ENTRY_SCHEMA))
    )
    if grid.keeps_users_whole:
        return explanations
    max_by_contribution = partial(
        F.min_by,
        ord=F.struct(-F.round("contribution", TIE_DECIMALS), "because_item_id"),
    )
    return explanations.groupBy(_ENTRY_SCHEMA.names).agg(
        *(
            max_by_contribution(name).alias(name)
            for name in _EXPLANATION_SCHEMA.names[:2]
        ),
        F.sum("rated_total").alias("rated_total"),
    )


def _top_k_with_exact_scores(
    users: Vectors, items: Vectors, seen: Pairs, k: int
) -> RankedLists:
    top_k = best(users, items, seen, k, TIE_DECIMALS)
    user_indices = np.repeat(np.arange(len(users.ids)), top_k.candidates.shape[1])
    scores = row_dots(
        users.values,
        user_indices,
        items.values,
        np.searchsorted(items.ids, top_k.candidates.ravel()),
    )
    return top_k._replace(scores=scores.reshape(top_k.candidates.shape))


def _explain_recommendations(task: TileTask, recs: pa.Table) -> pa.Table:
    tile = task.edges
    recs = recs.filter(np.isin(recs["user_id"].to_numpy(), tile.user_ids))
    if not len(recs):
        return _EXPLAINED_ENTRY_SCHEMA.empty_table()
    item_ids, first_indices, item_indices = np.unique(
        recs["item_id"].to_numpy(), return_index=True, return_inverse=True
    )
    vectors = (
        arrow_to_matrix(recs["vector"].take(first_indices))
        if "vector" in recs.column_names
        else task.sides().items.at(item_ids)
    )
    user_indices = np.searchsorted(tile.user_ids, recs["user_id"].to_numpy())
    layer_sums = task.sides(_SUMMED_LAYERS_ROLE).items
    batch_boundaries = (
        np.flatnonzero(
            np.diff(np.cumsum(tile.sizes[user_indices]) // _MAX_TERMS_PER_BATCH)
        )
        + 1
    )
    explain_batch = partial(
        _find_top_contributors,
        tile,
        tile.weights,
        layer_sums.at(tile.item_ids),
        vectors,
    )
    batch_results = map(
        explain_batch,
        np.split(user_indices, batch_boundaries),
        np.split(item_indices, batch_boundaries),
    )
    return pa.table(
        [
            *recs.select(_ENTRY_SCHEMA.names).columns,
            *map(np.concatenate, zip(*batch_results)),
        ],
        schema=_EXPLAINED_ENTRY_SCHEMA,
    )


def _find_top_contributors(
    tile: Tile,
    weights: np.ndarray,
    summed: np.ndarray,
    vectors: np.ndarray,
    users: np.ndarray,
    suggested: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return each recommendation's top contributing item, its contribution, and the sum of all contributions.

    ``users`` and ``suggested`` are parallel arrays of indices into the tile's users and the rows of ``vectors``.
    """
    edge_counts = tile.sizes[users]
    offsets = np.cumsum(edge_counts) - edge_counts
    edge_indices = np.arange(edge_counts.sum()) + np.repeat(
        (np.cumsum(tile.sizes) - tile.sizes)[users] - offsets, edge_counts
    )
    contributions = weights[edge_indices] * row_dots(
        summed, tile.items[edge_indices], vectors, np.repeat(suggested, edge_counts)
    )
    rounded = contributions.round(TIE_DECIMALS)
    max_indices = np.flatnonzero(
        rounded == np.repeat(np.maximum.reduceat(rounded, offsets), edge_counts)
    )
    argmax = max_indices[np.searchsorted(max_indices, offsets)]
    return (
        tile.item_ids[tile.items[edge_indices[argmax]]],
        contributions[argmax],
        np.add.reduceat(contributions, offsets),
    )
