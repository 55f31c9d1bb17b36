"""Rating event deduplication and tracking of the latest rating per user-item pair."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelgraph.operators.nodes import PAIR_KEY
from reelgraph.operators.validation import filter_valid_ratings
from reelgraph.sources.messages import EVENT_COLUMNS, EVENT_DDL, parse_usable_events
from reelgraph.sources.stores import KeyedTable
from reelgraph.streaming.runner import ARCHIVE_BATCH


def deduplicate_events(messages: DataFrame) -> DataFrame:
    """Parse a message stream and emit each distinct event once.

    There is no watermark because a duplicate may arrive at any time. The state therefore holds every
    event, which is why ``Feed.append`` keeps it on disk. Each Arrow batch is deduplicated
    before the shuffle because the stateful operator has no partial aggregation and would send all
    duplicates of an event to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.Table.from_batches([batch]).group_by(
                EVENT_COLUMNS, use_threads=False
            ).aggregate([]).to_batches()

    return (
        parse_usable_events(messages)
        .select(EVENT_COLUMNS)
        .mapInArrow(deduplicate_batches, EVENT_DDL)
        .dropDuplicates()
    )


class LatestRatings:
    """Tracks the latest valid rating and the number of valid ratings for each user-item pair.

    The record with the greatest ``rated_at`` is kept. Ties are broken by preferring the stream over
    the archive, then the higher record number.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        # Structs compare field by field, so this field order makes max(record) the latest record.
        record_type = "struct<rated_at: bigint, from_stream: boolean, record_no: bigint, rating: int>"
        schema = (
            f"user_id bigint, item_id bigint, record {record_type}, versions bigint"
        )
        merge_exprs = {"record": "max(record)", "versions": "sum(versions)"}
        self._table = KeyedTable(
            spark, f"{base_dir}/latest_ratings", schema, PAIR_KEY, **merge_exprs
        )

    def load_archive(self, ratings: DataFrame) -> None:
        """Bootstrap the table from the ratings archive, unless it is already initialised."""
        if not self._table.batches():
            self._upsert(
                ratings.selectExpr("*", "false AS from_stream", "line_no AS record_no"),
                ARCHIVE_BATCH,
            )

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        self._upsert(
            events.selectExpr("*", "true AS from_stream", "message_id AS record_no"),
            batch_id,
        )

    def read(self) -> DataFrame:
        origin_sql = "if(record.from_stream, 'stream', 'archive') AS origin"
        return self._table.read().selectExpr(
            *PAIR_KEY, "record.rating", "record.rated_at", origin_sql, "versions"
        )

    def _upsert(self, records: DataFrame, batch_id: int) -> None:
        record_sql = "struct(rated_at, from_stream, record_no, rating) AS record"
        self._table.upsert(
            filter_valid_ratings(records).selectExpr(
                *PAIR_KEY, record_sql, "1L AS versions"
            ),
            batch_id,
        )
