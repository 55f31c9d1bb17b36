"""Rank items for users, and users for items, by the dot product of their vectors.

Each tile's task computes scores locally and emits only the top ``k`` entries per list. Partial lists
from different tiles are then merged. ``pairs`` identifies the training (seen) and held-out
interactions, either as a DataFrame of distinct pairs or as a tiled graph on the same grid as the
vectors. Pairs whose user or item has no vector are ignored.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelgraph.defaults import LIST_LENGTH, SEED
from reelgraph.functions.matrices import UserItemVectors, Vectors, row_dots
from reelgraph.functions.pairs import Pairs, split_train_test_pairs
from reelgraph.functions.selection import (
    RankedLists,
    best,
    count_higher_ranked,
    nearly_best,
)
from reelgraph.functions.vectors import norm
from reelgraph.operators.blocks import VectorBlocks, sum_terms
from reelgraph.operators.grid import Grid, merge_levels
from reelgraph.operators.nodes import EMBEDDING, ITEM, KINDS, PAIR_KEY, USER
from reelgraph.operators.tiled_graph import TiledGraph, TileTask
from reelgraph.scratch import materialize

COSINE_DECIMALS = 9
DEFAULT_RECALL = 0.96

_SCORE_SCHEMA = pa.schema(
    {"user_id": pa.int64(), "item_id": pa.int64(), "score": pa.float64()}
)
_RANK_COUNT_SCHEMA = pa.schema(
    dict.fromkeys([*PAIR_KEY, "ahead", "candidates"], pa.int64())
)


class RankedListBuilder:
    """Builds the ``item_lists`` rows for one tile, or the equivalent lists of users for each item.

    If ``choose`` compares rounded scores but returns them unrounded, set ``decimals`` so the merge rounds the same way.
    """

    def __init__(
        self,
        k: int,
        owner_kind: str = USER,
        choose: Callable[..., RankedLists] = best,
        decimals: int | None = None,
    ):
        if k < 1:
            raise ValueError("a list needs at least one place")
        self.k = k
        self._choose = partial(choose, k=k)
        self._flipped = owner_kind == ITEM
        self.compared_score = (
            "{}.score" if decimals is None else f"round({{}}.score, {decimals})"
        )
        self.owner_kind, self.candidate_kind = KINDS[::-1] if self._flipped else KINDS
        entry_fields = {
            f"{self.candidate_kind}_id": pa.int64(),
            "score": pa.float64(),
            "seen": pa.bool_(),
            "hit": pa.bool_(),
        }
        owner_fields = dict.fromkeys(
            [f"{owner_kind}_id", "seen_count", "test_rows"], pa.int64()
        )
        self.schema = pa.schema(
            owner_fields
            | {"entries": pa.list_(pa.struct(entry_fields)), "tile": pa.int32()}
        )

    def in_graph_tile(self, task: TileTask, vectors: UserItemVectors) -> pa.Table:
        return self.in_tile(task.number, vectors, task.edges.seen, task.edges.held_out)

    def in_tile(
        self, tile: int, vectors: UserItemVectors, seen: Pairs, held_out: Pairs
    ) -> pa.Table:
        seen, held_out = (
            pairs.between(vectors.users.ids, vectors.items.ids)
            for pairs in (seen, held_out)
        )
        if self._flipped:
            return self._rows(
                tile, vectors.items, vectors.users, seen.flipped(), held_out.flipped()
            )
        return self._rows(tile, vectors.users, vectors.items, seen, held_out)

    def _rows(
        self,
        tile: int,
        owners: Vectors,
        candidates: Vectors,
        seen: Pairs,
        held_out: Pairs,
    ) -> pa.Table:
        if owners.is_empty:
            return self.schema.empty_table()
        ranked_lists = (
            RankedLists.without_entries(owners.ids)
            if candidates.is_empty
            else self._choose(owners, candidates, seen)
        )
        num_lists, list_length = ranked_lists.candidates.shape

        num_candidates, (row_indices, column_indices) = len(
            candidates.ids
        ), held_out.places(owners.ids, candidates.ids)
        flat_indices = np.arange(num_lists)[:, None] * num_candidates + np.searchsorted(
            candidates.ids, ranked_lists.candidates
        )
        hits = np.isin(
            flat_indices,
            row_indices * num_candidates + column_indices,
            assume_unique=True,
        )
        test_rows = np.bincount(row_indices, held_out.rows, num_lists).astype(np.int64)
        seen_count = np.bincount(
            np.searchsorted(owners.ids, seen.owners), minlength=num_lists
        )

        fields = [
            matrix.ravel()
            for matrix in (
                ranked_lists.candidates,
                ranked_lists.scores,
                ranked_lists.seen,
                hits,
            )
        ]
        entries = pa.StructArray.from_arrays(
            fields, type=self.schema.field("entries").type.value_type
        )
        entries_by_owner = pa.ListArray.from_arrays(
            np.arange(num_lists + 1, dtype=np.int32) * list_length, entries
        )
        return pa.table(
            [
                owners.ids,
                seen_count,
                test_rows,
                entries_by_owner,
                np.full(num_lists, tile),
            ],
            schema=self.schema,
        )


def pack_vectors_for_ratings(vectors: DataFrame, ratings: DataFrame) -> VectorBlocks:
    """Pack vector rows into blocks on a grid sized for both the vectors and the pairs in ``ratings``."""
    return VectorBlocks.pack(vectors, Grid.covering(vectors, ratings))


def item_lists(
    vectors: VectorBlocks, pairs: DataFrame | TiledGraph, k: int = LIST_LENGTH
) -> DataFrame:
    """Return one row per user with ``user_id``, ``seen_count``, ``test_rows`` and the top ``k`` items as ``entries``.

    Each entry has ``item_id``, ``score``, ``seen`` and ``hit`` (true if the pair was held out). Unseen
    items come first, by descending score and then ascending id. Seen items only pad lists that would
    otherwise be short, and keep their actual score.
    """
    return build_ranked_lists(vectors, pairs, RankedListBuilder(k))


def top_items(
    vectors: VectorBlocks, pairs: DataFrame | TiledGraph, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the entries of ``item_lists`` as rows of ``user_id``, ``rank``, ``item_id``, ``score`` and ``seen``."""
    return explode_ranked_lists(item_lists(vectors, pairs, k))


def top_users(
    vectors: VectorBlocks, pairs: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each item's top ``k`` users among those who have not seen it."""
    return explode_unseen_entries(
        build_ranked_lists(vectors, pairs, RankedListBuilder(k, ITEM))
    )


def approximate_top_items(
    vectors: VectorBlocks,
    pairs: DataFrame,
    k: int = LIST_LENGTH,
    recall: float = DEFAULT_RECALL,
    seed: int = SEED,
) -> DataFrame:
    """Return ``k`` unseen items per user with exact scores. A fraction of about ``recall`` are in the true top ``k``."""
    builder = RankedListBuilder(
        k, choose=partial(nearly_best, recall=recall, seed=seed)
    )
    return explode_unseen_entries(build_ranked_lists(vectors, pairs, builder))


def nearest_items(item_vectors: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return each item's ``k`` nearest other items by cosine similarity. Zero vectors have no direction and are excluded."""
    normalised_sql = (
        f"zip_with({EMBEDDING}, array_repeat(norm, size({EMBEDDING})), (x, n) -> x / n)"
    )
    nonzero_vectors = item_vectors.withColumn("norm", norm(EMBEDDING)).where("norm > 0")
    unit_vectors = materialize(
        nonzero_vectors.selectExpr("item_id", f"{normalised_sql} AS {EMBEDDING}")
    )
    # Also treat each item as a user who has seen only that item, which excludes self-matches.
    vector_blocks = VectorBlocks.pack(
        unit_vectors.selectExpr(
            f"explode(array{KINDS}) AS kind", "item_id AS id", EMBEDDING
        )
    )
    self_pairs = unit_vectors.selectExpr("item_id AS user_id", "item_id")
    ranked_lists = build_ranked_lists(
        vector_blocks,
        self_pairs,
        RankedListBuilder(k, choose=partial(best, decimals=COSINE_DECIMALS)),
    )
    return explode_unseen_entries(ranked_lists).toDF(
        "item_id", "rank", "similar_item_id", "cosine"
    )


def explode_ranked_lists(ranked_lists: DataFrame) -> DataFrame:
    """Explode ``entries`` into one row per ``rank``, keeping the first column as the owner id."""
    owner_column = ranked_lists.columns[0]
    entries = ranked_lists.selectExpr(
        owner_column, "posexplode(entries) AS (place, entry)"
    )
    return entries.selectExpr(owner_column, "place + 1 AS rank", "entry.*").drop("hit")


def rank_held_out_pairs(vectors: VectorBlocks, pairs: DataFrame) -> DataFrame:
    """Rank each pair without train rows among its user's unseen items, returning ``rank`` and the ``candidates`` count.

    To avoid building a full ranking, each of the user's tiles counts the items that outrank the pair.
    """
    grid = vectors.grid
    tiled = grid.with_tile(pairs.select(*PAIR_KEY, "row_count"))
    if grid.keeps_users_whole:
        counts = _apply_per_tile(
            vectors, tiled, _count_higher_ranked_items, _RANK_COUNT_SCHEMA
        )
        return counts.selectExpr(*PAIR_KEY, "ahead + 1 AS rank", "candidates")

    # Score each pair in its own tile, then replicate the score to all of the user's tiles.
    scored = _apply_per_tile(
        vectors, tiled.where("row_count = 0"), _score_pairs, _SCORE_SCHEMA
    )
    held_out = scored.selectExpr(
        "*", "0L AS row_count", f"{grid.block_sql(USER, 'user_id')} AS block"
    )
    replicated = grid.to_tiles(held_out, USER).drop("block")
    tiled = replicated.unionByName(
        tiled.where("row_count > 0"), allowMissingColumns=True
    )
    counts = _apply_per_tile(
        vectors, tiled, _count_higher_ranked_items, _RANK_COUNT_SCHEMA
    )
    return counts.groupBy(PAIR_KEY).agg(
        F.expr("sum(ahead) + 1 AS rank"), F.expr("sum(candidates) AS candidates")
    )


def explode_unseen_entries(ranked_lists: DataFrame) -> DataFrame:
    """Apply ``explode_ranked_lists`` and drop the seen entries that pad short lists."""
    return explode_ranked_lists(ranked_lists).where("NOT seen").drop("seen")


def build_ranked_lists(
    vectors: VectorBlocks, pairs: DataFrame | TiledGraph, builder: RankedListBuilder
) -> DataFrame:
    """Run ``builder`` on every tile and merge each owner's partial lists."""

    def rank_tile(tile: int, tile_vectors: UserItemVectors, rows: pa.Table) -> pa.Table:
        return builder.in_tile(tile, tile_vectors, *split_train_test_pairs(rows))

    if isinstance(pairs, TiledGraph):
        ranked_lists = pairs.per_tile(
            lambda task: builder.in_graph_tile(task, task.sides()),
            builder.schema,
            vectors.to_tiles(),
        )
    else:
        ranked_lists = _apply_per_tile(
            vectors, vectors.grid.with_tile(pairs), rank_tile, builder.schema
        )
    for num_groups in merge_levels(vectors.grid.blocks(builder.candidate_kind)):
        ranked_lists = _merge_partial_lists(ranked_lists, builder, num_groups)
    return ranked_lists.drop("tile")


def _merge_partial_lists(
    partial_lists: DataFrame, builder: RankedListBuilder, num_groups: int
) -> DataFrame:
    """Merge each owner's partial lists into at most ``num_groups`` lists, limiting the fan-in per group."""
    score_sql = builder.compared_score.format
    left_key, right_key = (
        f"struct({e}.seen, -{score_sql(e)}, {e}.{builder.candidate_kind}_id)"
        for e in ("a", "b")
    )
    sorted_entries = f"array_sort(flatten(collect_list(entries)), (a, b) -> if({left_key} < {right_key}, -1, 1))"
    return partial_lists.groupBy(
        f"{builder.owner_kind}_id",
        F.expr(f"pmod(xxhash64(tile), {num_groups}) AS tile"),
    ).agg(
        F.expr("sum(seen_count) AS seen_count"),
        F.expr("sum(test_rows) AS test_rows"),
        F.expr(f"slice({sorted_entries}, 1, {builder.k}) AS entries"),
    )


def _apply_per_tile(
    vectors: VectorBlocks,
    pairs: DataFrame,
    tile_fn: Callable[[int, UserItemVectors, pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Cogroup unpacked pair rows with the vectors by tile, and call ``tile_fn(tile, vectors, pairs)`` in one task per tile."""
    grid = vectors.grid

    def process_tile(
        key: tuple[pa.Scalar, ...], rows: pa.Table, terms: pa.Table
    ) -> pa.Table:
        tile = key[0].as_py()
        sums = sum_terms(terms.to_pylist())
        return tile_fn(
            tile,
            UserItemVectors(
                *(sums[block][EMBEDDING] for block in grid.blocks_of(tile))
            ),
            rows,
        )

    cogrouped = grid.by_tile(pairs).cogroup(grid.by_tile(vectors.to_tiles()))
    return cogrouped.applyInArrow(process_tile, from_arrow_schema(schema))


def _score_pairs(_: int, vectors: UserItemVectors, rows: pa.Table) -> pa.Table:
    users, items = vectors
    pairs = _as_pairs(rows).between(users.ids, items.ids)
    user_indices, item_indices = pairs.places(users.ids, items.ids)
    scores = row_dots(users.values, user_indices, items.values, item_indices)
    return pa.table([pairs.owners, pairs.candidates, scores], schema=_SCORE_SCHEMA)


def _count_higher_ranked_items(
    tile: int, vectors: UserItemVectors, rows: pa.Table
) -> pa.Table:
    if vectors.users.is_empty or vectors.items.is_empty:
        return _RANK_COUNT_SCHEMA.empty_table()
    is_seen = rows["row_count"].to_numpy() > 0
    held_out = rows.filter(~is_seen)
    held_out = (
        held_out
        if "score" in rows.column_names
        else _score_pairs(tile, vectors, held_out)
    ).sort_by("user_id")
    counts = count_higher_ranked(
        *vectors,
        _as_pairs(rows.filter(is_seen)),
        _as_pairs(held_out),
        held_out["score"].to_numpy(),
    )
    return pa.table(
        [held_out["user_id"], held_out["item_id"], *counts], schema=_RANK_COUNT_SCHEMA
    )


def _as_pairs(rows: pa.Table) -> Pairs:
    return split_train_test_pairs(rows.select(PAIR_KEY))[0]
