"""The normalised user-item graph, updated incrementally as ratings arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.operators.graph import degrees, edge_weight, with_degrees
from reelgraph.operators.joins import anti_join_large_table
from reelgraph.operators.nodes import NODE_KEY, PAIR_KEY, drop_null_ids
from reelgraph.scratch import materialize_if_large
from reelgraph.sources.stores import KeyedTable
from reelgraph.streaming.runner import ARCHIVE_BATCH


class LiveGraph:
    """Maintains the edge and node degree tables.

    Weights are computed at read time. Adding one edge to a popular item changes the weight of all
    that item's edges, so storing weights would rewrite much of the graph in every batch.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        # A null batch number marks an edge from the archive and sorts before every batch.
        first_batch_sql = (
            "if(count(first_batch_no) = count(*), min(first_batch_no), NULL)"
        )
        edge_schema = "user_id bigint, item_id bigint, first_batch_no int"
        degree_schema = "kind string, id bigint, degree bigint"
        self._edges = KeyedTable(
            spark,
            f"{base_dir}/edges",
            edge_schema,
            PAIR_KEY,
            "user_id",
            first_batch_no=first_batch_sql,
        )
        self._degrees = KeyedTable(
            spark, f"{base_dir}/degrees", degree_schema, NODE_KEY, degree="sum(degree)"
        )

    def load_archive(self, ratings: DataFrame) -> None:
        """Bootstrap the graph from the ratings archive, unless it is already initialised."""
        if not self._degrees.batches():
            self._merge(
                drop_null_ids(ratings).withColumn(
                    "first_batch_no", F.expr("int(NULL)")
                ),
                ARCHIVE_BATCH,
            )

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        self._merge(
            drop_null_ids(events).withColumnRenamed("batch_no", "first_batch_no"),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return one row per edge: ``user_id``, ``item_id``, ``first_batch_no``, ``weight``."""
        edges = with_degrees(
            self._edges.read(), materialize_if_large(self._degrees.read())
        )
        return edges.select(*PAIR_KEY, "first_batch_no", edge_weight().alias("weight"))

    def _merge(self, pairs: DataFrame, batch_id: int) -> None:
        self._edges.upsert(pairs, batch_id)
        batch_edges = self._edges.changes_of(batch_id)
        new_edges = anti_join_large_table(
            batch_edges,
            self._edges.versions(before=batch_id, near=batch_edges),
            PAIR_KEY,
        )
        self._degrees.upsert(degrees(new_edges), batch_id)
