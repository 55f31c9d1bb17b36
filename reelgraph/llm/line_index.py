"""Incremental index of a corpus's line hashes, stored as LSM-style levels of sorted runs.

A run is a Parquet table bucketed and sorted by hash, and each hash appears in only one run. A new
batch is sort-merge anti-joined against the existing runs without reshuffling them, and its unseen
hashes become a level-0 run. Once a level has ``fanout`` runs, they are compacted into one run at
the next level, so each batch is joined against only a logarithmic number of runs.

    level=L/run=K              hashes first seen in batches K * fanout**L up to (K + 1) * fanout**L
    repeats/batch=N/attempt=A  batch N's counts for hashes already seen in an earlier batch
    settings                   the number of buckets and the fanout
"""

import uuid
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph import storage
from reelgraph.operators.joins import partition_count
from reelgraph.scratch import Scratch
from reelgraph.sources.tables import create_report_table

_LINE_COUNT_SCHEMA = "line_hash binary, holders bigint, keeper bigint"
_SETTINGS_SCHEMA = "buckets int, fanout int"


class LineIndex:
    """Single-writer line hash index stored in ``folder``. An existing index keeps its saved settings."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        fanout: int = 3,
    ):
        if fanout < 2:
            raise ValueError("the fanout must be at least 2")
        self._spark = spark
        self.folder = folder
        self._made = set()
        settings_path = f"{folder}/settings"
        if not storage.exists(spark, settings_path):
            with Scratch(spark, folder) as staging:
                settings = create_report_table(
                    spark,
                    [(buckets or partition_count(spark), fanout)],
                    _SETTINGS_SCHEMA,
                )
                settings.write.parquet(f"{staging.path}/settings")
                storage.rename_if_absent(
                    spark, f"{staging.path}/settings", settings_path
                )
        self.buckets, self.fanout = (
            spark.read.schema(_SETTINGS_SCHEMA).parquet(settings_path).first()
        )

    def runs(self) -> list[tuple[int, int]]:
        """Return ``(level, run_id)`` for each run not superseded by compaction, oldest first."""
        runs_by_level = {}
        for level in storage.list_partition_numbers(
            self._spark, self.folder, "level", complete=False
        ):
            runs_by_level[level] = storage.list_partition_numbers(
                self._spark, f"{self.folder}/level={level}", "run"
            )
        live_runs, covered_batches = [], 0
        for level in sorted(runs_by_level, reverse=True):
            batches_per_run = self.fanout**level
            while covered_batches // batches_per_run in runs_by_level[level]:
                live_runs.append((level, covered_batches // batches_per_run))
                covered_batches += batches_per_run
        return live_runs

    def batch_count(self) -> int:
        return sum(self.fanout**level for level, _ in self.runs())

    def add(self, occurrences: DataFrame) -> None:
        """Add a batch of ``line_hash`` and ``doc_id`` rows. The batch is committed only once its run is published."""
        batch_id = self.batch_count()
        doc_count = F.count("*").alias("holders")
        max_doc_id = F.max("doc_id").alias("keeper")
        line_counts = (
            occurrences.distinct().groupBy("line_hash").agg(doc_count, max_doc_id)
        )
        with Scratch(self._spark, self.folder) as staging:
            batch = self._write(
                line_counts.repartition(self.buckets, "line_hash"),
                f"{staging.path}/batch",
            )
            new_hashes = self._write(self.unseen(batch), f"{staging.path}/run")
            _anti_join(batch, new_hashes).write.parquet(
                self._repeats(batch_id, later=1)
            )
            self._publish(f"{staging.path}/run", 0, batch_id)
        self._compact()

    def unseen(self, hashes: DataFrame) -> DataFrame:
        """Return the rows whose ``line_hash`` is not yet in the index."""
        return reduce(
            _anti_join, (self._read(self._path(*run)) for run in self.runs()), hashes
        )

    def common_lines(self, min_docs: int) -> DataFrame:
        """Return ``line_hash`` and ``keeper`` (the largest ``doc_id``) for lines in at least ``min_docs`` documents."""
        if not (runs := self.runs()):
            return self._spark.createDataFrame([], _LINE_COUNT_SCHEMA).drop("holders")
        repeats = self._spark.read.schema(_LINE_COUNT_SCHEMA).parquet(
            *map(self._repeats, range(self.batch_count()))
        )
        repeats = repeats.groupBy("line_hash")
        repeats = repeats.agg(
            F.sum("holders").alias("later_holders"),
            F.max("keeper").alias("later_keeper"),
        )
        totals = self._union(runs).join(repeats.hint("merge"), "line_hash", "left")
        common = totals.where(
            F.col("holders") + F.coalesce("later_holders", F.lit(0)) >= min_docs
        )
        return common.select(
            "line_hash", F.greatest("keeper", "later_keeper").alias("keeper")
        )

    def _compact(self) -> None:
        """Compact full levels. Superseded runs are deleted if this instance wrote them, and ignored otherwise."""
        for level in count():
            live_runs = self.runs()
            if level > live_runs[0][0]:
                return
            if (
                len(
                    input_runs := [run for run in live_runs if run[0] == level][
                        : self.fanout
                    ]
                )
                == self.fanout
            ):
                with Scratch(self._spark, self.folder) as staging:
                    self._write(
                        self._union(input_runs).repartition(self.buckets, "line_hash"),
                        f"{staging.path}/run",
                    )
                    self._publish(
                        f"{staging.path}/run",
                        level + 1,
                        input_runs[0][1] // self.fanout,
                    )
                for run in self._made.intersection(input_runs):
                    fs, run_path = storage.resolve_hadoop_path(
                        self._spark, self._path(*run)
                    )
                    fs.delete(run_path, True)

    def _path(self, level: int, run_id: int) -> str:
        return f"{self.folder}/level={level}/run={run_id}"

    def _repeats(self, batch_id: int, later: int = 0) -> str:
        """Return the path of a batch's latest (successful) attempt, with the attempt number offset by ``later``."""
        batch_path = f"{self.folder}/repeats/batch={batch_id}"
        attempts = storage.list_partition_numbers(
            self._spark, batch_path, "attempt", complete=False
        )
        return f"{batch_path}/attempt={max(attempts, default=0) + later}"

    def _publish(self, staging_path: str, level: int, run_id: int) -> None:
        storage.rename_if_absent(self._spark, staging_path, self._path(level, run_id))
        self._made.add((level, run_id))

    def _union(self, runs: list[tuple[int, int]]) -> DataFrame:
        return reduce(
            DataFrame.unionByName, (self._read(self._path(*run)) for run in runs)
        )

    def _write(self, line_counts: DataFrame, path: str) -> DataFrame:
        table_name = _unique_table_name()
        writer = line_counts.write.bucketBy(self.buckets, "line_hash").sortBy(
            "line_hash"
        )
        writer.options(**storage.SUCCESS_MARKER_OPTIONS).saveAsTable(
            table_name, "parquet", path=path
        )
        return self._scan_and_forget(table_name)

    def _read(self, path: str) -> DataFrame:
        table_name = _unique_table_name()
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table_name} ({_LINE_COUNT_SCHEMA}) USING parquet "
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        return self._scan_and_forget(table_name)

    def _scan_and_forget(self, table_name: str) -> DataFrame:
        """Load a table via the catalog (required for bucketing), then drop it. The DataFrame and files stay valid."""
        df = self._spark.table(table_name)
        self._spark.sql(f"DROP TABLE {table_name}")
        return df


def _anti_join(hashes: DataFrame, run: DataFrame) -> DataFrame:
    return hashes.join(run.hint("merge"), "line_hash", "left_anti")


def _unique_table_name() -> str:
    return f"line_run_{uuid.uuid4().int}"
