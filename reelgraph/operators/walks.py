"""Graph-only recommendations, scored by the total weight of all three-hop paths.

Given the weighted user-item matrix R, the scores are R (R'R). The item-item weights R'R are partitioned
into cells, one per pair of bands (see ``cooccurrence``). Each task takes one user block and one band of
candidate items, and multiplies the users' edges by that band's cells. Paths and scores are never
materialized as rows, except for the top k items per user and band. Each block's edges are packed into
a single row before being replicated across bands.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelgraph.defaults import LIST_LENGTH
from reelgraph.functions.bands import WEIGHT_DECIMALS, BandPair, explode_adjacency_lists
from reelgraph.functions.matrices import runs
from reelgraph.functions.pairs import Pairs
from reelgraph.functions.tiles import EDGE_ARRAYS, Tile
from reelgraph.operators import cooccurrence, grid
from reelgraph.operators.blocks import PACKED_WRITE_OPTIONS, terms_to_roles
from reelgraph.operators.joins import skew_aware_join
from reelgraph.scratch import materialize, materialize_if_large

# Per-task memory limits: 130 MB for the user scores and 200 MB for the weights of the target band.
BLOCK_USERS = 16_000
BAND_WEIGHTS = 8_000_000

# All weights are replicated to every user block, so each task scores up to this many user chunks sequentially.
_CHUNKS_PER_BLOCK = 4

_USER_BATCH_SIZE = 1024
_BLOCK_SCHEMA = pa.schema(
    {"block": pa.int32()} | dict.fromkeys(EDGE_ARRAYS, pa.binary())
)
_ENTRY_SCHEMA = pa.schema(
    dict.fromkeys(["user_id", "item_no"], pa.int64())
    | dict.fromkeys(["score", "rounded_score"], pa.float64())
)


def three_hop_top_items(edges: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return each user's top ``k`` unrated items within three hops: ``user_id``, ``rank``, ``item_id``, ``score``.

    ``edges`` is scanned several times, so pass a materialized table of distinct pairs.
    """
    items = cooccurrence.index_items(edges)
    item_count = max(1, items.count())
    width = min(cooccurrence.BAND_ITEMS, math.ceil(BAND_WEIGHTS / item_count))
    banded = cooccurrence.build_banded_edges(edges, items, width)
    counts = banded.lists.selectExpr(
        "count(DISTINCT user_id)", "coalesce(sum(size(places)), 0)"
    )
    user_count, edge_count = counts.first()
    band_count = math.ceil(item_count / width)
    chunk_count = math.ceil(user_count / BLOCK_USERS)
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    min_blocks = min(chunk_count, math.ceil(parallelism / band_count))
    block_count = max(
        1,
        min_blocks,
        math.ceil(chunk_count / _CHUNKS_PER_BLOCK),
        math.ceil(edge_count / grid.TILE_PAIRS),
    )

    def pack_edges(rows: pa.Table) -> pa.Table:
        return _pack_block(
            rows["block"][0].as_py(), explode_adjacency_lists(rows.drop("block"), width)
        )

    adjacency = banded.lists.withColumn(
        "block", F.expr(f"int(pmod(xxhash64(user_id), {block_count}))")
    )
    block_inputs = adjacency.unionByName(
        grid.replicate(banded.degrees, "block", block_count), allowMissingColumns=True
    )
    packed = grid.group_round_robin(block_inputs, "block", block_count).applyInArrow(
        pack_edges, from_arrow_schema(_BLOCK_SCHEMA)
    )
    edge_blocks = grid.replicate(packed, "band", band_count).withColumnRenamed(
        "block", "user_block"
    )
    cells = materialize(
        cooccurrence.compute_cell_sums(banded, with_counts=False),
        **PACKED_WRITE_OPTIONS,
    )
    cells = cells.withColumn("high", F.expr("int((sqrt(8D * block + 1) - 1) / 2)"))
    cells = cells.withColumn(
        "band",
        F.expr(
            "explode(array_distinct(array(high, int(block - high * (high + 1) / 2))))"
        ),
    )
    cells = grid.replicate(cells, "user_block", block_count)

    def score_band(
        key: tuple[pa.Scalar, ...], block: pa.Table, terms: pa.Table
    ) -> pa.Table:
        return pa.Table.from_batches(
            _top_items_in_band(block, terms, key[0].as_py() % band_count, width, k),
            _ENTRY_SCHEMA,
        )

    task_id = F.expr(f"user_block * {band_count} + band")
    edge_blocks, cells = (
        grid.group_round_robin(
            df.withColumn("task", task_id), "task", block_count * band_count
        )
        for df in (edge_blocks, cells)
    )
    candidates = edge_blocks.cogroup(cells).applyInArrow(
        score_band, from_arrow_schema(_ENTRY_SCHEMA)
    )
    rank_window = Window.partitionBy("user_id").orderBy(
        F.desc("rounded_score"), "item_no"
    )
    top_items = materialize_if_large(
        candidates.withColumn("rank", F.row_number().over(rank_window)).where(
            f"rank <= {k}"
        )
    )
    return skew_aware_join(top_items, items, "item_no").select(
        "user_id", "rank", "item_id", "score"
    )


def _pack_block(block_id: int, edges: dict[str, np.ndarray]) -> pa.Table:
    pairs = Pairs(edges["user_id"], edges["item_no"], np.ones_like(edges["item_no"]))
    tile = Tile.of_pairs(pairs, held_out=pairs.where(slice(0)))
    degrees = np.empty(len(tile.item_ids))
    degrees[np.searchsorted(tile.item_ids, pairs.candidates)] = edges["item_degree"]
    row = tile._replace(item_degrees=degrees).as_row()
    return pa.Table.from_pylist([{"block": block_id, **row}], _BLOCK_SCHEMA)


def _top_items_in_band(
    block: pa.Table, cells: pa.Table, band: int, width: int, k: int
) -> Iterator[pa.RecordBatch]:
    edges = Tile.of_row(next(iter(block.to_pylist()), {}))
    for chunk in runs(len(edges.user_ids), BLOCK_USERS):
        yield from _top_items_for_users(edges.of_users(chunk), cells, band, width, k)


def _top_items_for_users(
    edges: Tile, cells: pa.Table, band: int, width: int, k: int
) -> Iterator[pa.RecordBatch]:
    user_ids = edges.user_ids
    user_indices = edges.users
    weights = edges.weights
    bands, offsets = np.divmod(edges.item_ids[edges.items], width)
    scores = np.zeros((len(user_ids), width))
    cell_ids = cells["block"].to_numpy()
    for cell_id in np.unique(cell_ids).tolist():
        terms = cells.filter(cell_ids == cell_id).to_pylist()
        source_band, item_weights = BandPair(cell_id, width).weights_into(
            band, terms_to_roles(terms)
        )
        first_hop_edges = np.flatnonzero(bands == source_band)
        source_users, row_indices = np.unique(
            user_indices[first_hop_edges], return_inverse=True
        )
        for batch in runs(len(source_users), _USER_BATCH_SIZE):
            edge_slice = slice(*np.searchsorted(row_indices, [batch.start, batch.stop]))
            batch_edges = first_hop_edges[edge_slice]
            adjacency = np.zeros((batch.stop - batch.start, width))
            adjacency[row_indices[edge_slice] - batch.start, offsets[batch_edges]] = (
                weights[batch_edges]
            )
            scores[source_users[batch]] += adjacency @ item_weights
    scores[user_indices[bands == band], offsets[bands == band]] = 0

    for batch in runs(len(scores), _USER_BATCH_SIZE):
        rounded = np.where(
            scores[batch] > 0, scores[batch].round(WEIGHT_DECIMALS), -1.0
        )
        top_offsets = np.argsort(-rounded, axis=1, kind="stable")[:, :k]
        user_rows, ranks = np.nonzero(
            np.take_along_axis(rounded, top_offsets, axis=1) >= 0
        )
        item_offsets = top_offsets[user_rows, ranks]
        columns = [
            user_ids[batch][user_rows],
            item_offsets + band * width,
            scores[batch][user_rows, item_offsets],
            rounded[user_rows, item_offsets],
        ]
        yield pa.record_batch(columns, schema=_ENTRY_SCHEMA)
