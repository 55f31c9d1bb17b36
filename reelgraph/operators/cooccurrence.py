"""Items related through shared raters: the item-to-item weights after two graph layers.

A self-join on the user would emit the square of a heavy user's degree as rows. Here items are cut
into bands, and a task sums the weights between two bands over a slice of the users in a fixed-size
accumulator. Every user counts in full, and no pair of a user's items becomes a row.

Edges are copied to many such tasks, so they travel as one short list per user and band. A task gets
each degree once, and works out the edges' weights itself.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelgraph.defaults import LIST_LENGTH
from reelgraph.functions.bands import BandPair, explode_adjacency_lists
from reelgraph.operators import grid
from reelgraph.operators.blocks import (
    TERM_SCHEMA,
    roles_to_terms,
    sum_terms,
    build_term_table,
    tree_sum,
)
from reelgraph.operators.graph import edge_weight
from reelgraph.operators.joins import skew_aware_join
from reelgraph.operators.nodes import EMBEDDING
from reelgraph.operators.positions import with_row_number
from reelgraph.scratch import materialize, materialize_if_large

BAND_ITEMS = 1024

_ENTRY_SCHEMA = pa.schema(
    dict.fromkeys(["item_no", "related_no", "shared_users"], pa.int64())
    | dict.fromkeys(["weight", "rounded_weight"], pa.float64())
)


class BandedEdges(NamedTuple):
    """A graph whose items are known by their ``band``, and by their place among its ``width`` items.

    ``lists`` has the ``places`` that a ``user_id`` rated in a ``band``, and ``degrees`` has the
    ``item_degrees`` of each ``band``, in the order of the places.
    """

    lists: DataFrame
    degrees: DataFrame
    width: int


def related_items(edges: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Each item's ``k`` heaviest: ``item_id``, ``rank``, ``related_item_id``, ``shared_users``, ``weight``.

    ``edges`` is scanned several times, so pass a stored table of distinct pairs.
    """
    items = index_items(edges)

    # An item has at most k entries per band.
    entries = _top_k_per_cell(
        compute_cell_sums(build_banded_edges(edges, items, BAND_ITEMS)), k
    )
    heaviest_first = Window.partitionBy("item_no").orderBy(
        F.desc("rounded_weight"), "related_no"
    )
    lists = materialize_if_large(
        entries.withColumn("rank", F.row_number().over(heaviest_first)).where(
            f"rank <= {k}"
        )
    )

    related = skew_aware_join(
        lists,
        items.selectExpr("item_no AS related_no", "item_id AS related_item_id"),
        "related_no",
    )
    return related.join(items, "item_no").select(
        "item_id", "rank", "related_item_id", "shared_users", "weight"
    )


def index_items(edges: DataFrame) -> DataFrame:
    """Store the items of ``edges`` with their ``item_degree``, and their ``item_no`` by ascending id."""
    counted = edges.groupBy("item_id").agg(F.count("*").alias("item_degree"))
    return materialize(with_row_number(counted, ["item_id"], "item_no"))


def build_banded_edges(edges: DataFrame, items: DataFrame, width: int) -> BandedEdges:
    """Store ``edges`` as lists by user and band. No list is longer than ``width``, however heavy its user."""
    band = F.expr(f"int(item_no DIV {width})")
    places = F.expr(f"sort_array(collect_list(smallint(item_no % {width}))) AS places")
    degrees = F.expr(
        "sort_array(collect_list(struct(item_no, item_degree))).item_degree AS item_degrees"
    )
    # A user's edges lie in all partitions, so lists that were begun before the shuffle would only make it larger.
    numbered = (
        skew_aware_join(edges, items, "item_id")
        .select("user_id", "item_no")
        .repartition("user_id", band)
    )
    lists = materialize(numbered.groupBy("user_id", band.alias("band")).agg(places))
    return BandedEdges(lists, items.groupBy(band.alias("band")).agg(degrees), width)


def compute_cell_sums(edges: BandedEdges, with_counts: bool = True) -> DataFrame:
    """One term per role and pair of bands that share a user. A list goes only to the bands that its user reaches.

    Unless ``with_counts`` is set, the terms hold ``BandPair.weights_alone``.
    """
    lists, degrees, width = edges
    # Even a list of one edge takes the room of two.
    band_sizes = lists.groupBy("band").agg(
        F.expr("sum(greatest(size(places), 2)) AS edges")
    )
    bands, fullest = band_sizes.selectExpr(
        "greatest(count(*), 1)", "coalesce(max(edges), 1)"
    ).first()
    slices = math.ceil(2 * fullest / grid.TILE_PAIRS)

    def to_tasks(rows: DataFrame, *columns: str) -> DataFrame:
        task = f"int({grid.triangular_index_sql('band', 'other')} * {slices} + pmod(xxhash64(user_id), {slices})) AS task"
        return rows.withColumn("other", F.explode("bands")).selectExpr(
            task, "band", *columns
        )

    by_user = lists.groupBy("user_id")
    users = materialize(
        by_user.agg(
            F.expr("sum(size(places)) AS user_degree"),
            F.collect_set("band").alias("bands"),
        )
    )
    routed = to_tasks(
        skew_aware_join(lists, users, "user_id"), "user_id", "user_degree", "places"
    )
    routed_degrees = (
        to_tasks(users.withColumn("band", F.explode("bands")))
        .distinct()
        .join(degrees, "band")
    )

    def sum_slice(rows: pa.Table) -> pa.Table:
        cell, slice_no = divmod(rows["task"][0].as_py(), slices)
        pair = BandPair(cell, width)
        own = explode_adjacency_lists(rows.drop("task").sort_by("user_id"), width)
        sums = pair.shared_weights(own["user_id"], own["item_no"], edge_weight(own))
        return build_term_table(
            roles_to_terms(
                {EMBEDDING: sums} if with_counts else pair.weights_alone(sums),
                cell,
                slice_no,
            )
        )

    both = routed.unionByName(routed_degrees, allowMissingColumns=True)
    tasks = grid.group_round_robin(both, "task", math.comb(bands + 1, 2) * slices)
    return tree_sum(
        tasks.applyInArrow(sum_slice, from_arrow_schema(TERM_SCHEMA)), slices
    )


def _top_k_per_cell(cell_sums: DataFrame, k: int) -> DataFrame:
    def shortlist(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, roles in sum_terms(batch.to_pylist()).items():
                for columns in BandPair(cell, BAND_ITEMS).heaviest(roles[EMBEDDING], k):
                    yield pa.record_batch(columns, schema=_ENTRY_SCHEMA)

    return cell_sums.mapInArrow(shortlist, from_arrow_schema(_ENTRY_SCHEMA))
