"""Spreading vectors over the degree-normalised graph: the model's only layers.

Users are by far the larger side. While the catalogue fits one block, a tile holds all the edges of
its users, and their vectors need not travel between layers. With R the weighted user-item matrix,
U the users' layer 0 and S(d) the sum of the items' layers 0 to d:

    S(d) = S(1) + R'R S(d - 2),    and the users' layers 0 to d sum to U + R S(d - 1).

So only these *item sums* travel: a pass broadcasts them to a scan of the tiles, and takes them two
layers deeper. User vectors meet their tiles once, to start the sums, whatever the number of layers.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.defaults import DIMENSIONS, LAYERS, SEED
from reelgraph.functions.matrices import UserItemVectors, Vectors
from reelgraph.functions.randomness import random_bits
from reelgraph.functions.tiles import Tile
from reelgraph.operators.blocks import VectorsByRole, VectorBlocks
from reelgraph.operators.graph import inverse_sqrt_degree
from reelgraph.operators.joins import skew_aware_join
from reelgraph.operators.nodes import EMBEDDING, ITEM, NODE_KEY, USER, of_kind
from reelgraph.operators.tiled_graph import TiledGraph, TileTask
from reelgraph.scratch import Scratch

# The roles of the item sums S(layers - 1) and S(layers).
EARLIER, LAST = "earlier sums", "last sums"


def random_vectors(
    nodes: DataFrame, node_count: int, dimensions: int = DIMENSIONS, seed: int = SEED
) -> DataFrame:
    """Draw starting vectors uniformly within the Glorot bound of a table of ``node_count`` rows."""
    bound = math.sqrt(6 / (node_count + dimensions))
    # A 64-bit hash is uniform within 2**63 of zero. Written out in full, the array is compiled.
    numbers = ", ".join(
        f"xxhash64(bits, {place}) * {bound / 2**63!r}D" for place in range(dimensions)
    )
    seeded = nodes.withColumn("bits", random_bits(seed, "start", *NODE_KEY))
    return seeded.selectExpr(*NODE_KEY, f"array({numbers}) AS {EMBEDDING}")


def fold_in_users(edges: DataFrame, vectors: DataFrame) -> DataFrame:
    """One layer for just the users who lack a vector: ``user_id``, ``degree``, ``embedding``.

    Only edges to items with a vector count, but an item's degree includes the users who have one.
    """
    item_degrees = edges.groupBy("item_id").agg(F.count("*").alias("item_degree"))
    items, shape = Scratch(edges.sparkSession).measured_table(
        of_kind(vectors, ITEM, vector=EMBEDDING).join(item_degrees, "item_id"),
        F.expr("coalesce(max(size(vector)), 1) AS dimensions"),
    )
    new_edges = skew_aware_join(edges, of_kind(vectors, USER), "user_id", "left_anti")
    received = skew_aware_join(new_edges, items, "item_id")

    sums = ", ".join(
        f"sum(factor * vector[{place}])" for place in range(shape["dimensions"])
    )
    by_user = (
        received.withColumn("factor", inverse_sqrt_degree(F.col("item_degree")))
        .groupBy("user_id")
        .agg(F.count("*").alias("degree"), F.expr(f"array({sums}) AS sums"))
    )
    embedding = F.transform(
        "sums", lambda total: total * inverse_sqrt_degree(F.col("degree"))
    )
    return by_user.select("user_id", "degree", embedding.alias(EMBEDDING))


def propagate_layer(graph: TiledGraph, vectors: VectorBlocks) -> VectorBlocks:
    """One layer: every node with edges gets the weighted sum of its neighbours' vectors."""

    def to_users(task: TileTask) -> list[dict]:
        return [task.user_term(task.edges.to_users(task.sides().items))]

    def to_items(task: TileTask) -> list[dict]:
        return [task.item_term(task.edges.to_items(task.sides().users))]

    grid = graph.grid
    if grid.keeps_users_whole:
        users = graph.from_items(_propagate_to_users, vectors.item_roles(), USER)
    else:
        user_terms = graph.along_edges(to_users, vectors.of_kind(ITEM).to_tiles())
        users = VectorBlocks.of_terms(grid, user_terms, user=grid.tiles_per_block(USER))
    item_terms = graph.along_edges(to_items, vectors.of_kind(USER).to_tiles())
    return users + VectorBlocks.of_terms(
        grid, item_terms, item=grid.tiles_per_block(ITEM)
    )


def layer_mean(
    graph: TiledGraph, initial: VectorBlocks, layers: int = LAYERS
) -> VectorBlocks:
    """The final vectors: the mean of layers 0 to ``layers``. ``initial`` should be saved."""
    if layers and graph.grid.keeps_users_whole:
        return _layer_mean_in_place(graph, initial, layers)
    # The sum E + AE + AAE is formed as E + A(E + AE), so no layer has to be kept for later.
    total = initial
    for _ in range(layers):
        total = initial + propagate_layer(graph, total)
    return total.scaled(1 / (layers + 1))


def item_sums(
    items: Vectors,
    from_users: Vectors,
    layers: int,
    two_layers: Callable[[VectorsByRole], VectorsByRole],
) -> VectorsByRole:
    """Go from the items' layers 0 and 1 to the last two item sums.

    ``two_layers`` multiplies each role by R'R, as the sum of ``there_and_back`` over all tiles does.
    """
    sums = {-1: Vectors.empty(), 0: items, 1: items.plus(from_users)}
    for first in range(2, layers + 1, 2):
        depths = range(first, min(first + 1, layers) + 1)
        returned = two_layers({str(depth): sums[depth - 2] for depth in depths})
        sums |= {depth: sums[1].plus(returned[str(depth)]) for depth in depths}
    return {EARLIER: sums[layers - 1], LAST: sums[layers]}


def finish_layer_mean(
    tile: Tile, users: Vectors, sums: VectorsByRole, layers: int
) -> UserItemVectors:
    """The final vectors of a tile's ``users`` and of all items, given the last two item sums."""
    return UserItemVectors(
        *(
            total.times(1 / (layers + 1))
            for total in (users.plus(tile.to_users(sums[EARLIER])), sums[LAST])
        )
    )


def _propagate_to_users(tile: Tile, items: VectorsByRole) -> VectorsByRole:
    return {role: tile.to_users(vectors) for role, vectors in items.items()}


def there_and_back(tile: Tile, items: VectorsByRole) -> VectorsByRole:
    """A tile's share of two layers, from the items to its users and back."""
    return {
        role: tile.to_items(users)
        for role, users in _propagate_to_users(tile, items).items()
    }


def _layer_mean_in_place(
    graph: TiledGraph, initial: VectorBlocks, layers: int
) -> VectorBlocks:
    def first_layers(task: TileTask) -> list[dict]:
        users, items = task.sides()
        return [task.item_term(items), task.item_term(task.edges.to_items(users), USER)]

    def two_layers(items: VectorsByRole) -> VectorsByRole:
        return graph.from_items(there_and_back, items, ITEM).item_roles()

    first = graph.along_edges(first_layers, initial.to_first_tiles())
    first = VectorBlocks.of_terms(graph.grid, first, item=graph.grid.tiles).item_roles()
    sums = item_sums(first[EMBEDDING], first[USER], layers, two_layers)
    users = initial.of_kind(USER) + graph.from_items(
        _propagate_to_users, {EMBEDDING: sums[EARLIER]}, USER
    )
    return (
        users + VectorBlocks.of_items(graph.tiles.sparkSession, graph.grid, sums[LAST])
    ).scaled(1 / (layers + 1))
