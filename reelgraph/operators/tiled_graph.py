"""The rating graph stored as one packed row per tile, written once and reused across layers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from reelgraph.concurrency import run_concurrently
from reelgraph.functions.matrices import UserItemVectors, Vectors
from reelgraph.functions.pairs import Pairs, split_train_test_pairs
from reelgraph.functions.tiles import EDGE_ARRAYS, TILE_ARRAYS, Tile
from reelgraph.operators.blocks import (
    PACKED_WRITE_OPTIONS,
    TERM_SCHEMA,
    VectorsByRole,
    VectorBlocks,
    terms_to_roles,
    roles_to_terms,
    iter_packed_rows,
    sum_terms,
    term,
    build_term_table,
)
from reelgraph.operators.graph import distinct_edges
from reelgraph.operators.grid import Grid
from reelgraph.operators.nodes import EMBEDDING, ITEM, KINDS, USER
from reelgraph.scratch import Scratch

TILE_SCHEMA = pa.schema({"tile": pa.int32()} | dict.fromkeys(TILE_ARRAYS, pa.binary()))
_PAIR_SCHEMA = pa.schema(dict.fromkeys(["user_id", "item_id", "row_count"], pa.int64()))
_PARTIAL_DEGREE_SCHEMA = pa.schema(
    {"kind": pa.string()} | dict.fromkeys(["id", "degree", "rows"], pa.int64())
)


class TiledGraph:
    """A graph's edges and degrees partitioned into grid tiles, with methods to apply functions per tile."""

    def __init__(self, grid: Grid, tiles: DataFrame):
        self.grid, self.tiles = grid, tiles

    @classmethod
    def of_pairs(
        cls, pairs: DataFrame, grid: Grid, nodes: DataFrame | None = None
    ) -> TiledGraph:
        """Build a graph from distinct pairs, optionally with the count columns read by ``split_train_test_pairs``.

        If ``nodes`` is given, only edges between those nodes are kept. Node ids and degrees are replicated
        to the tiles by block, which avoids a join with the edges and any skew handling for high-degree nodes.
        """
        schema = from_arrow_schema(TILE_SCHEMA)
        by_tile = grid.by_tile(grid.with_tile(pairs))
        if nodes is None:
            packed = by_tile.applyInArrow(lambda rows: _pack_tile(rows, None), schema)
        else:
            packed = by_tile.cogroup(
                grid.by_tile(_replicate_ids_to_tiles(nodes, grid))
            ).applyInArrow(_pack_tile, schema)
        return cls._with_degrees(grid, packed)

    def with_pairs(self, pairs: DataFrame) -> TiledGraph:
        """Return a graph with ``pairs`` and their counts merged in. Existing edges stay packed during the shuffle."""
        by_tile = self.grid.by_tile(self.grid.with_tile(pairs))
        new_tiles = by_tile.applyInArrow(
            lambda rows: _pack_tile(rows, None), from_arrow_schema(TILE_SCHEMA)
        )
        return self._with_degrees(
            self.grid, self.per_tile(_merge_tiles, TILE_SCHEMA, new_tiles)
        )

    @classmethod
    def _with_degrees(cls, grid: Grid, packed: DataFrame) -> TiledGraph:
        """Replace tile-local degrees with global degrees and materialize the tiles."""
        output_scratch = Scratch(packed.sparkSession)
        with Scratch(packed.sparkSession) as staging_scratch:
            staged = cls(grid, staging_scratch.table(packed, **PACKED_WRITE_OPTIONS))
            degrees = staged._degrees(USER) + staged._degrees(ITEM)
            return cls(
                grid,
                output_scratch.table(
                    staged.per_tile(_set_degrees, TILE_SCHEMA, degrees.to_tiles()),
                    **PACKED_WRITE_OPTIONS,
                ),
            )

    def pairs(self) -> DataFrame:
        """Unpack the edges into rows of ``user_id``, ``item_id``, ``row_count``."""
        return _map_tiles(
            self.tiles,
            lambda _, tile: pa.table(list(tile.seen), schema=_PAIR_SCHEMA),
            _PAIR_SCHEMA,
        )

    def node_shares(self) -> DataFrame:
        """Return each tile's partial ``degree`` and training row count (``rows``) per node (``kind``, ``id``)."""
        return _map_tiles(self.tiles, _compute_partial_degrees, _PARTIAL_DEGREE_SCHEMA)

    def from_items(
        self,
        func: Callable[[Tile, VectorsByRole], VectorsByRole],
        items: VectorsByRole,
        kind: str,
    ) -> VectorBlocks:
        """Broadcast the single ``items`` block and apply ``func`` to each tile to produce vectors of ``kind``."""
        grid = self.grid
        broadcast_items = self.tiles.sparkSession.sparkContext.broadcast(
            roles_to_terms(items)
        )

        def compute_terms(tile_id: int, tile: Tile) -> pa.Table:
            block = grid.blocks_of(tile_id)[KINDS.index(kind)]
            return build_term_table(
                roles_to_terms(
                    func(tile, terms_to_roles(broadcast_items.value)), block, tile_id
                )
            )

        terms = _map_tiles(self._edges, compute_terms, TERM_SCHEMA)
        return VectorBlocks.of_terms(grid, terms, **{kind: grid.tiles_per_block(kind)})

    def per_tile(
        self,
        func: Callable[[TileTask], pa.Table],
        schema: pa.Schema,
        *side_inputs: DataFrame,
    ) -> DataFrame:
        """Apply ``func`` in one task per tile; ``side_inputs`` hold extra rows keyed by ``tile``, usually terms."""
        return _apply_per_tile(self.grid, func, schema, self.tiles, *side_inputs)

    def along_edges(
        self, func: Callable[[TileTask], list[dict]], *side_inputs: DataFrame
    ) -> DataFrame:
        """Like ``per_tile``, for a function that reads only edges and degrees and returns terms."""
        return _apply_per_tile(
            self.grid,
            lambda task: build_term_table(func(task)),
            TERM_SCHEMA,
            self._edges,
            *side_inputs,
        )

    @cached_property
    def _edges(self) -> DataFrame:
        return self.tiles.selectExpr("tile", *EDGE_ARRAYS)

    def _degrees(self, kind: str) -> VectorBlocks:
        """Sum node degrees across tiles and return them as one-element vectors."""
        terms = self.tiles.where("length(sizes) > 0").selectExpr(
            f"'{EMBEDDING}' AS role",
            f"{self.grid.tile_block_sql(kind)} AS block",
            "tile AS origin",
            "1D AS scale",
            f"{kind}_ids AS ids",
            f"{kind}_degrees AS values",
        )
        return VectorBlocks.of_terms(
            self.grid, terms, **{kind: self.grid.tiles_per_block(kind)}
        )


class TileTask:
    """The inputs of a single tile's task: its ``edges``, and ``vectors`` keyed by block and role."""

    def __init__(self, grid: Grid, rows: list[dict]):
        self.number, self._rows = rows[0]["tile"], rows
        self.blocks = grid.blocks_of(self.number)
        self.edges = Tile.of_row(next(iter(self.rows_with("sizes")), {}))
        self.vectors = sum_terms(self.rows_with("ids"))

    def rows_with(self, column: str) -> list[dict]:
        return [row for row in self._rows if row.get(column) is not None]

    def sides(self, role: str = EMBEDDING) -> UserItemVectors:
        return UserItemVectors(*(self.vectors[block][role] for block in self.blocks))

    def user_term(self, users: Vectors, role: str = EMBEDDING) -> dict:
        return term(self.blocks[0], users, self.number, role)

    def item_term(self, items: Vectors, role: str = EMBEDDING) -> dict:
        return term(self.blocks[1], items, self.number, role)


def build_graph_with_vectors(
    vectors: DataFrame,
    ratings: DataFrame,
    to_pairs: Callable[[DataFrame], DataFrame] = distinct_edges,
) -> tuple[TiledGraph, VectorBlocks]:
    """Build a graph from ratings whose user and item both have vectors, and pack the vectors on the same grid."""
    grid = Grid.covering(vectors, ratings)
    return run_concurrently(
        ratings.sparkSession,
        lambda: TiledGraph.of_pairs(to_pairs(ratings), grid, vectors),
        lambda: VectorBlocks.pack(vectors, grid).saved(),
    )


def _apply_per_tile(
    grid: Grid, func: Callable[[TileTask], pa.Table], schema: pa.Schema, *dfs: DataFrame
) -> DataFrame:
    by_tile = grid.by_tile(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    )
    return by_tile.applyInArrow(
        lambda rows: func(TileTask(grid, rows.to_pylist())), from_arrow_schema(schema)
    )


def _map_tiles(
    tiles: DataFrame, func: Callable[[int, Tile], pa.Table], schema: pa.Schema
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_packed_rows(batches):
            yield from func(row["tile"], Tile.of_row(row)).to_batches()

    return tiles.mapInArrow(map_batches, from_arrow_schema(schema))


def _compute_partial_degrees(_: int, tile: Tile) -> pa.Table:
    def count_degrees(kind: str, ids: np.ndarray, node_indices: np.ndarray) -> pa.Table:
        row_counts = np.bincount(node_indices, tile.row_counts).astype(np.int64)
        return pa.table(
            [pa.repeat(kind, len(ids)), ids, np.bincount(node_indices), row_counts],
            schema=_PARTIAL_DEGREE_SCHEMA,
        )

    return pa.concat_tables(
        [
            count_degrees(USER, tile.user_ids, tile.users),
            count_degrees(ITEM, tile.item_ids, tile.items),
        ]
    )


def _merge_tiles(task: TileTask) -> pa.Table:
    tiles = [Tile.of_row(row) for row in task.rows_with("sizes")]
    seen, held_out = (
        reduce(Pairs.plus, split_pairs)
        for split_pairs in zip(*((tile.seen, tile.held_out) for tile in tiles))
    )
    return _tile_table(task.number, Tile.of_pairs(seen, held_out))


def _replicate_ids_to_tiles(nodes: DataFrame, grid: Grid) -> DataFrame:
    """Replicate each node's ``id`` and ``is_user`` flag to every tile of its block."""

    def replicate_ids(kind: str) -> DataFrame:
        ids = nodes.where(f"kind = '{kind}'").selectExpr(
            "id", f"{grid.block_sql(kind, 'id')} AS block"
        )
        return grid.to_tiles(ids, kind).selectExpr(
            "tile", "id", f"{kind == USER} AS is_user"
        )

    return reduce(DataFrame.union, map(replicate_ids, KINDS))


def _pack_tile(pairs: pa.Table, nodes: pa.Table | None) -> pa.Table:
    if not len(pairs):
        return TILE_SCHEMA.empty_table()
    edges, held_out = split_train_test_pairs(pairs)
    if nodes is not None:
        ids = nodes["id"].to_numpy()
        is_user = np.array(nodes["is_user"], bool)
        edges = edges.between(ids[is_user], ids[~is_user])
    return _tile_table(pairs["tile"][0].as_py(), Tile.of_pairs(edges, held_out))


def _set_degrees(task: TileTask) -> pa.Table:
    tile, (users, items) = task.edges, task.sides()
    degrees = {
        "user_degrees": users.at(tile.user_ids).ravel(),
        "item_degrees": items.at(tile.item_ids).ravel(),
    }
    return _tile_table(task.number, tile._replace(**degrees))


def _tile_table(tile_id: int, tile: Tile) -> pa.Table:
    return pa.Table.from_pylist([{"tile": tile_id, **tile.as_row()}], TILE_SCHEMA)
