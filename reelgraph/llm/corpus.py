"""Shared utilities for corpus operators: input tables, row keys, text batching and scratch storage."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.scratch import Scratch, estimated_bytes

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

KEY = "key struct<doc_id: bigint, text_hash: bigint>"

# Parquet options for tables with large rows. A reader holds a whole row group in memory.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}

_CORPUS_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Files in this size range are worth processing in parallel but usually have only one row group.
_SINGLE_ROW_GROUP_BYTE_RANGE = range(1 << 20, 128 << 20)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    A documents table that likely has a single row group is repartitioned so it does not run on one core.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    if (
        name == "documents"
        and estimated_bytes(df) in _SINGLE_ROW_GROUP_BYTE_RANGE
        and len(df.inputFiles()) == 1
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def row_key() -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids. Identical rows share a key."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def to_keyed_bytes(docs: DataFrame) -> DataFrame:
    """Project documents to ``key`` and ``data``, their text as bytes."""
    return docs.select(row_key().alias("key"), text_bytes().alias("data"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``key``. Unmatched documents get nulls."""
    docs = docs.drop(*(column for column in results.columns if column != "key"))
    key = unique_column_name(docs, "key")
    return (
        docs.withColumn(key, row_key())
        .join(results.withColumnRenamed("key", key), key, "left")
        .drop(key)
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices holding about ``target_bytes`` of a binary column."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            np.diff((np.cumsum(lengths) - lengths) // target_bytes, prepend=-1)
        )
        for start, count in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, count)


def list_array(values: np.ndarray | pa.Array, lengths: Iterable[int]) -> pa.ListArray:
    """Group consecutive ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths], dtype=np.int32), values)


def compute_partition_offsets(blocks: DataFrame) -> list[int]:
    """Return, for each ``partition`` index, the sum of ``n_tokens`` over all preceding partitions."""
    totals = dict(blocks.groupBy("partition").agg(F.sum("n_tokens")).collect())
    return np.cumsum(
        [0, *(totals.get(partition, 0) for partition in range(max(totals, default=0)))]
    ).tolist()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Apply the corpus Spark config for one operator and yield scratch storage for tables that outlive the block.

    Each pass writes a table to the shared checkpoint directory, so its shuffle files are released as
    soon as the write completes. All other tables created in the block are deleted on exit. Arrow
    batches are capped in bytes, so Python workers get small batches regardless of text length.

    AQE splits a skewed join key only if both sides come directly from a shuffle. Operators therefore
    materialize an aggregate before joining it back to its source rows.
    """
    original_conf = {name: spark.conf.get(name) for name in _CORPUS_SPARK_CONF}
    output_scratch = Scratch(spark)
    try:
        for name, value in _CORPUS_SPARK_CONF.items():
            spark.conf.set(name, value)
        with Scratch(spark):
            yield output_scratch
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
