"""Exactly-once ingestion of rating line deliveries through a topic into a single table.

Publishing is at-least-once: a run that fails before recording its success resends its lines. Each
message is therefore keyed by delivery id and line position, and the consumer deduplicates on that key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.operators.joins import anti_join_large_table
from reelgraph.operators.positions import with_row_number
from reelgraph.sources.ledger import DeliveryLedger
from reelgraph.sources.messages import EVENT_COLUMNS, EVENT_DDL
from reelgraph.sources.stores import FolderTable
from reelgraph.sources.topics import (
    FolderTopic,
    KafkaTopic,
    PublishReport,
    publish_lines,
)
from reelgraph.streaming.ingest import DrillStop
from reelgraph.streaming.runner import Feed


class Relay:
    """Publishes to ``topic`` and consumes it into the table at ``destination``, tracking progress in ``checkpoint``."""

    def __init__(
        self, topic: FolderTopic | KafkaTopic, destination: str, checkpoint: str
    ):
        self._topic, self._checkpoint = topic, checkpoint
        self._ledger = DeliveryLedger(topic.spark, f"{checkpoint}/ledger")
        schema = f"key string, delivery_id bigint, {EVENT_DDL}, run_no int"
        self._table = FolderTable(
            topic.spark, destination, schema, clustered_by="delivery_id"
        )

    def publish(self, lines: DataFrame) -> PublishReport:
        """Publish the well-formed lines of deliveries that have not been published yet."""
        return self._ledger.publish_new(lines, self.send)

    def send(self, lines: DataFrame, run_no: int) -> None:
        numbered_lines = with_row_number(
            lines, ["line_id"], "place", within=["delivery_id"]
        )
        publish_lines(
            numbered_lines, self._topic, key=F.concat_ws(":", "delivery_id", "place")
        )

    def catch_up(self) -> None:
        """Append the messages that have arrived since the last call."""
        Feed(self._topic.stream(keyed=True, from_start=True)).run(
            self._append, self._checkpoint
        )

    def read(self) -> DataFrame:
        """Return the stored ratings, each with the ``run_no`` in which it was ingested."""
        return self._table.read().select(*EVENT_COLUMNS, "run_no")

    def _append(self, events: DataFrame, batch_id: int) -> None:
        # Messages from other producers have no key; use the message id so they are never treated as duplicates.
        dedup_key = F.coalesce("key", F.concat(F.lit("message "), "message_id"))
        delivery_id = F.substring_index("key", ":", 1).try_cast("bigint")
        incoming = events.withColumns(
            {
                "key": dedup_key,
                "delivery_id": delivery_id,
                "run_no": F.lit(self._ledger.last_run),
            }
        )
        existing = self._table.read_before(batch_id, near=incoming)
        self._table.append(
            anti_join_large_table(
                incoming.select(self._table.columns).distinct(), existing, ["key"]
            ),
            batch_id,
        )


class InterruptedRelay(Relay):
    """A relay that injects a failure after sending its messages but before recording success."""

    def send(self, lines: DataFrame, run_no: int) -> None:
        super().send(lines, run_no)
        raise DrillStop(f"stopped run {run_no} before it recorded its success")
