"""Skew-aware joins for fact tables in which one user, item or pair may account for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.operators.nodes import ITEM, USER, of_kind
from reelgraph.scratch import is_broadcastable, materialize, materialize_if_large

# A key is considered hot once its row count exceeds a quarter of the average partition size.
_SHARES_PER_PARTITION = 4


def partition_count(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def skew_aware_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``fact_df``, which may be skewed on the join key, with ``lookup_df``, which has few rows per key.

    If either side is within the broadcast threshold, skew is harmless and a regular join is used.
    Otherwise hot keys are salted with a hash of each row's columns, and only their lookup rows are
    replicated. ``fact_df`` should therefore have distinct rows or include a row id.
    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup_df) or is_broadcastable(fact_df):
        return fact_df.join(lookup_df, join_keys, how)
    # Size estimates tend to be high, and materializing the lookup table is far cheaper than counting the fact rows.
    if is_broadcastable(lookup_df := materialize(lookup_df)):
        return fact_df.join(lookup_df, join_keys, how)

    max_salts = _SHARES_PER_PARTITION * partition_count(fact_df.sparkSession)
    hot_keys = F.broadcast(materialize(_find_hot_keys(fact_df, join_keys, max_salts)))
    num_replicas = F.coalesce("_salts", F.lit(1))
    # Null keys never match, so their rows can take any salt without replicating lookup rows.
    num_salts = F.when(
        F.expr(" OR ".join(f"{name} IS NULL" for name in join_keys)), max_salts
    ).otherwise(num_replicas)
    salted = fact_df.join(hot_keys, join_keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*fact_df.columns), num_salts)
    )
    replicated = lookup_df.join(hot_keys, join_keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_replicas - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def with_node_columns(
    pairs: DataFrame, nodes: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Look up each row's user and item in ``nodes``, adding ``user_<column>`` and ``item_<column>``."""
    joined = pairs
    for kind in (ITEM, USER):
        lookup_df = of_kind(
            nodes, kind, **{f"{kind}_{column}": column for column in columns}
        )
        joined = skew_aware_join(joined, lookup_df, f"{kind}_id", how)
    return joined.selectExpr(
        *pairs.columns,
        *(f"{kind}_{column}" for column in columns for kind in (USER, ITEM)),
    )


def anti_join_large_table(
    df: DataFrame, large_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` with no match in a much larger table. Both should have few rows per key.

    A semi join first filters the large table to the keys of ``df``, which avoids shuffling it as
    long as those keys can be broadcast.
    """
    df = materialize_if_large(df)
    existing_df = (
        large_df
        if is_broadcastable(large_df)
        else large_df.join(df, list(join_keys), "left_semi")
    )
    return df.join(existing_df, list(join_keys), "left_anti")


def _find_hot_keys(df: DataFrame, join_keys: list[str], max_salts: int) -> DataFrame:
    """Return salt counts for keys with over ``1 / max_salts`` of the rows. Fewer than ``max_salts`` keys can qualify."""
    key_counts = materialize(df.groupBy(join_keys).agg(F.count("*").alias("_rows")))
    rows_per_salt = key_counts.agg(F.sum("_rows") / max_salts).scalar()
    return key_counts.select(
        *join_keys, F.ceil(F.col("_rows") / rows_per_salt).alias("_salts")
    ).where("_salts > 1")
