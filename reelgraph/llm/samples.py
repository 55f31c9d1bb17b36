"""Deterministic samples with a hard row limit, for model training."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.corpus import text_or_empty
from reelgraph.scratch import Scratch, materialize

LABELS = (0, 1)

_HASH_RANGE = 1 << 52


def bounded_sample(
    df: DataFrame,
    max_rows: int,
    hash_col: Column,
    total_rows: int | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Sample at most ``max_rows`` of ``total_rows`` rows, taking the lowest hashes among those matching ``where``.

    Rows are pre-filtered by a hash threshold, so the final sort sees only slightly more than ``max_rows``.
    """
    fraction = min(
        1.0, 1.25 * max_rows / max(1, df.count() if total_rows is None else total_rows)
    )
    sample_key = F.pmod(hash_col, F.lit(_HASH_RANGE))
    prefiltered = df.where(sample_key < int(fraction * _HASH_RANGE))
    return (
        (prefiltered if where is None else prefiltered.where(where))
        .orderBy(sample_key)
        .limit(max_rows)
    )


def stratified_sample(df: DataFrame, per_label: int, hash_col: Column) -> DataFrame:
    """Sample at most ``per_label`` rows for each ``label`` (0 and 1), adding the inverse sampling rate as ``weight``."""
    count_exprs = (
        F.count_if(F.col("label") == label).alias(str(label)) for label in LABELS
    )
    table, label_counts = Scratch(df.sparkSession).measured_table(df, *count_exprs)

    def sample_stratum(label: int) -> DataFrame:
        total_rows = label_counts[str(label)]
        sample = bounded_sample(
            table.where(F.col("label") == label), per_label, hash_col, total_rows
        )
        return sample.withColumn("weight", F.lit(max(1.0, total_rows / per_label)))

    return reduce(DataFrame.unionByName, map(sample_stratum, LABELS))


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, per_label: int
) -> DataFrame:
    """Materialize ``text``, ``label`` and ``weight`` for at most ``per_label`` documents per label.

    ``labels`` has columns ``doc_id`` and ``label``. Null ids, labels other than 0 and 1, and ids with
    conflicting labels are ignored. If an id has several texts, the lexicographically smallest is used.
    The corpus is scanned once and not shuffled.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).where(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.when(F.min("label") == F.max("label"), F.min("label")).alias("label")
    )
    sampled_labels = stratified_sample(doc_labels, per_label, F.xxhash64("doc_id"))
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return materialize(
        texts.groupBy("doc_id", "label", "weight")
        .agg(F.min("text").alias("text"))
        .drop("doc_id")
    )
