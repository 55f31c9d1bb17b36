"""Top-k recommendations, refreshed as users submit new ratings."""

from pyspark.sql import DataFrame, SparkSession

from reelgraph.defaults import LIST_LENGTH
from reelgraph.operators.graph import distinct_edges
from reelgraph.operators.joins import skew_aware_join
from reelgraph.operators.nodes import EMBEDDING, ITEM, USER, union_as_nodes, of_kind
from reelgraph.operators.ranking import (
    explode_ranked_lists,
    item_lists,
    pack_vectors_for_ratings,
)
from reelgraph.scratch import materialize_if_large
from reelgraph.sources.stores import FolderTable, KeyedTable
from reelgraph.streaming.runner import ARCHIVE_BATCH


class LiveRecommendations:
    """Re-ranks items only for the users in each micro-batch, treating their full rating history as seen.

    Each list is stored as one row, so an upsert replaces the user's entire previous list.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        vectors: DataFrame,
        k: int = LIST_LENGTH,
    ):
        list_schema = (
            "user_id bigint, entries array<struct<item_id: bigint, score: double>>"
        )
        self._lists = KeyedTable(spark, f"{base_dir}/lists", list_schema, ["user_id"])
        self._seen = FolderTable(
            spark,
            f"{base_dir}/seen",
            "user_id bigint, item_id bigint",
            clustered_by="user_id",
        )
        self._users, self._items = (
            of_kind(vectors, kind, embedding=EMBEDDING) for kind in (USER, ITEM)
        )
        self._k = k

    def load_archive(self, ratings: DataFrame) -> None:
        """Mark the archive's user-item pairs as seen, unless the job is already initialised."""
        if not self._seen.batches():
            self._seen.append(distinct_edges(ratings), ARCHIVE_BATCH)

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        self._seen.append(distinct_edges(events), batch_id)
        active_users = materialize_if_large(
            self._seen.read([batch_id]).select("user_id").distinct()
        )
        vectors = union_as_nodes(
            materialize_if_large(
                self._users.join(active_users, "user_id", "left_semi")
            ),
            self._items,
        )
        seen_pairs = materialize_if_large(
            distinct_edges(
                skew_aware_join(
                    self._seen.read(near=active_users),
                    active_users,
                    "user_id",
                    "left_semi",
                )
            )
        )
        recommendations = item_lists(
            pack_vectors_for_ratings(vectors, seen_pairs), seen_pairs, self._k
        )
        entries_sql = (
            "transform(entries, entry -> struct(entry.item_id, entry.score)) AS entries"
        )
        self._lists.upsert(recommendations.selectExpr("user_id", entries_sql), batch_id)

    def read(self) -> DataFrame:
        """Return one row per user and rank: ``user_id``, ``rank``, ``item_id``, ``score``."""
        return explode_ranked_lists(self._lists.read())
