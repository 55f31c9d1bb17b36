"""Runners for jobs on live or replayed message streams."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelgraph.scratch import Scratch
from reelgraph.sources.messages import parse_messages
from reelgraph.sources.topics import FolderTopic

log = logging.getLogger(__name__)

BatchJob = Callable[[DataFrame, int], None]

# Batch id for the initial load from the archive; it sorts before all micro-batch ids.
ARCHIVE_BATCH = -1

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class Feed:
    """A message stream, processed until caught up, or indefinitely at a trigger interval such as '1 minute'.

    Progress is checkpointed in ``base_dir/checkpoint``, so a run resumes where the previous one stopped.
    """

    messages: DataFrame
    every: str | None = None

    def start(self, job: BatchJob, base_dir: str) -> StreamingQuery:
        """Start a query that calls ``job(events, batch_id)`` on each non-empty micro-batch.

        The events are the parsed messages, including unusable ones, with a null ``batch_no`` defaulting
        to the micro-batch id. They are materialized first, so the source is read only once.
        """
        spark = self.messages.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with_batch_no = batch_df.withColumn(
                "batch_no", F.expr(f"coalesce(batch_no, {batch_id})")
            )
            with Scratch(spark) as scratch:
                events, count = scratch.counted_table(parse_messages(with_batch_no))
                log.info("batch %d: %d messages", batch_id, count)
                if count:
                    job(events, batch_id)

        return self._started(
            self.messages.writeStream.foreachBatch(process_batch), base_dir
        )

    def run(self, job: BatchJob, base_dir: str) -> None:
        """Call ``start`` and block until the query terminates."""
        self.start(job, base_dir).awaitTermination()

    def append(
        self,
        transform: Callable[[DataFrame], DataFrame],
        base_dir: str,
        table_name: str,
    ) -> DataFrame:
        """Append the transformed stream to ``base_dir/table_name`` exactly once; return the table on termination.

        Any state is kept off-heap in RocksDB, unless the session configures its own state store provider.
        """
        transformed = transform(self.messages)
        path = f"{base_dir}/{table_name}"
        with _use_rocksdb_state_store(transformed.sparkSession):
            query = self._started(
                transformed.writeStream.format("parquet").option("path", path), base_dir
            )
        query.awaitTermination()
        return transformed.sparkSession.read.schema(transformed.schema).parquet(path)

    def _started(self, writer: DataStreamWriter, base_dir: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            outputMode="append", checkpointLocation=f"{base_dir}/checkpoint"
        )


@dataclass(frozen=True)
class MessageReplay:
    """Replays recorded messages in their original batches, one micro-batch per ``batch_no``."""

    recording: DataFrame

    def run(self, job: BatchJob, base_dir: str) -> None:
        topic = FolderTopic(
            self.recording.sparkSession, f"{base_dir}/topic", max_batch_bytes=None
        )
        query = None
        try:
            for _ in topic.replay(self.recording):
                query = query or Feed(topic.stream(), every="50 milliseconds").start(
                    job, base_dir
                )
                # The first call may return early due to a poll that began before the messages were delivered.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            if query:
                query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default the state store to RocksDB; this suffices because a query copies the session config at startup."""
    is_unset = spark.conf.get(_STATE_STORE, None) is None
    if is_unset:
        spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_STATE_STORE)
