"""Materialize intermediate tables in the cluster's shared checkpoint folder.

Lineage is truncated by writing Parquet and reading it back. Unlike cached partitions, these tables
survive executor loss. They also give the planner an actual size instead of an estimate that would
compound with every join in an iterative job.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelgraph import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# These tables are read only once or twice, so dictionary encoding is not worth the write overhead.
_WRITER_OPTIONS = {
    **storage.NO_SUCCESS_MARKER_OPTIONS,
    "parquet.enable.dictionary": "false",
}

_active_scratch: ContextVar[Scratch | None] = ContextVar(
    "enclosing_scratch", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"file://{_get_process_temp_dir().name}"


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the local-mode fallback for the shared folder, which is deleted when the Python process exits."""
    return tempfile.TemporaryDirectory(prefix="reelgraph-", ignore_cleanup_errors=True)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a unique path under the shared folder."""
    return output or f"{get_shared_folder(spark)}/reelgraph-output-{uuid.uuid4().hex}"


class Scratch:
    """A temporary folder for intermediate tables, deleted by ``clear`` or on application exit.

    As a context manager, it also owns every intermediate table created inside the block and deletes
    them on exit, which prevents loops and long-running streams from filling the disk.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        outer_scratch = _active_scratch.get()
        parent = parent or (
            outer_scratch.path if outer_scratch else get_shared_folder(spark)
        )
        self.path = f"{parent}/reelgraph-scratch-{uuid.uuid4().hex}"
        self._spark = spark
        self._files, self._location = storage.resolve_hadoop_path(spark, self.path)
        if not outer_scratch:
            self._files.mkdirs(self._location)
            self._files.deleteOnExit(self._location)

    def table(self, frame: DataFrame, **options: str) -> DataFrame:
        """Write ``frame`` to Parquet and read it back using this instance's Spark session."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        frame.write.options(**_WRITER_OPTIONS, **options).parquet(path)
        return self._spark.read.schema(frame.schema).parquet(path)

    def measured_table(
        self,
        frame: DataFrame,
        *metrics: Column,
        keep: Callable[[DataFrame], DataFrame] | None = None,
        **options: str,
    ) -> tuple[DataFrame, dict]:
        """Materialize ``frame`` and compute the aggregate ``metrics`` in the same pass.

        ``keep`` is an optional transform that can drop rows or columns after the metrics are observed.
        """
        observation = Observation()
        observed = frame.observe(observation, *metrics)
        return (
            self.table(keep(observed) if keep else observed, **options),
            observation.get,
        )

    def counted_table(
        self, frame: DataFrame, where: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Materialize ``frame`` and count its rows (only those matching ``where``, if given) in the same pass."""
        count_expr = F.count_if(F.lit(True) if where is None else where)
        table, metrics = self.measured_table(frame, count_expr.alias("rows"))
        return table, metrics["rows"]

    def clear(self) -> None:
        """Delete the folder. DataFrames that read its tables can no longer be evaluated."""
        self._files.cancelDeleteOnExit(self._location)
        self._files.delete(self._location, True)

    @contextmanager
    def collecting(self) -> Iterator[Scratch]:
        """Store intermediate tables created inside the block in this folder, retaining them until ``clear``."""
        token = _active_scratch.set(self)
        try:
            yield self
        finally:
            _active_scratch.reset(token)

    def __enter__(self) -> Scratch:
        self._token = _active_scratch.set(self)
        return self

    def __exit__(self, *_) -> None:
        _active_scratch.reset(self._token)
        self.clear()


class RollingScratch:
    """Scratch storage for loops in which each iteration reads only the previous iteration's tables."""

    def __init__(self, spark: SparkSession):
        self._spark, self._lent = spark, False
        self.current = Scratch(spark)

    @contextmanager
    def next_pass(self) -> Iterator[Scratch]:
        """Store tables created inside the block in a new folder, then delete the previous iteration's tables."""
        with Scratch(self._spark).collecting() as next_scratch:
            yield next_scratch
        if not self._lent:
            self.current.clear()
        self.current, self._lent = next_scratch, False

    def lend(self) -> Scratch:
        """Retain the current tables beyond the next iteration. The caller becomes responsible for clearing them."""
        self._lent = True
        return self.current


def materialize(frame: DataFrame, **options: str) -> DataFrame:
    """Compute ``frame`` once and return a scan of the result. ``options`` are passed to the Parquet writer."""
    return Scratch(frame.sparkSession).table(frame, **options)


def materialize_counted(frame: DataFrame) -> tuple[DataFrame, int]:
    """Compute ``frame`` once and return a scan of the result with its row count."""
    return Scratch(frame.sparkSession).counted_table(frame)


def estimated_bytes(frame: DataFrame) -> int:
    """Return the planner's size estimate, which for a scan is the size of its files."""
    return frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(frame: DataFrame) -> bool:
    """Return whether the estimated size of ``frame`` is within Spark's broadcast join threshold."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(frame) <= threshold


def materialize_if_large(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` for reuse if its estimated size exceeds the broadcast join threshold."""
    return frame if is_broadcastable(frame) else materialize(frame)
