"""Train/test split strategies for ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.defaults import FOLDS, SEED, TRAIN_PERCENT
from reelgraph.functions.randomness import bits_to_uniform, pair_bucket, random_bits
from reelgraph.operators.joins import skew_aware_join
from reelgraph.operators.nodes import ITEM, USER, drop_null_ids
from reelgraph.operators.positions import order_statistics, with_row_number
from reelgraph.scratch import materialize_if_large

TRAIN, TEST, BASE = "train", "test", "base"


def random_split_label(
    row_id: str, seed: int = SEED, train_percent: int = TRAIN_PERCENT
) -> Column:
    """Return a 'train' or 'test' label, drawn independently for each value of the unique column ``row_id``."""
    return F.when(
        bits_to_uniform(random_bits(seed, "split", row_id)) < train_percent / 100, TRAIN
    ).otherwise(TEST)


def pair_hash_split_label(train_percent: int = TRAIN_PERCENT) -> Column:
    """Return a 'train' or 'test' label from the user-item hash, so duplicate pairs never leak across the split."""
    return F.when(
        pair_bucket(F.col("user_id"), F.col("item_id")) < train_percent, TRAIN
    ).otherwise(TEST)


def split_every_fifth(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null id and add ``side``: 'test' where ``line_no`` is a multiple of 5, otherwise 'train'."""
    return drop_null_ids(ratings).withColumn(
        "side", F.when(F.col("line_no") % 5 == 0, TEST).otherwise(TRAIN)
    )


def sides(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into train and test DataFrames based on the ``side`` column."""
    return split_df.where(f"side != '{TEST}'").drop("side"), split_df.where(
        f"side = '{TEST}'"
    ).drop("side")


def union_splits(train_df: DataFrame, test_df: DataFrame | None = None) -> DataFrame:
    """Union train and optional test rows, labelled by a ``side`` column. This is the inverse of ``sides``."""
    split_df = train_df.withColumn("side", F.lit(TRAIN))
    return (
        split_df
        if test_df is None
        else split_df.unionByName(test_df.withColumn("side", F.lit(TEST)))
    )


def with_fold(ratings: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Add a 1-based ``fold`` column that divides the rows into equal-sized, contiguous ``line_no`` ranges.

    Only the line numbers at the fold boundaries are computed, so the rows are not shuffled.
    """
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    fold_starts = order_statistics(
        ratings,
        "line_no",
        lambda num_rows: (-(-k * num_rows // num_folds) for k in range(1, num_folds)),
    )
    return ratings.withColumn(
        "fold",
        sum(
            ((F.col("line_no") >= start).cast("int") for start in fold_starts), F.lit(1)
        ),
    )


def fold_split_label(fold: int) -> Column:
    """Return the label 'test' for rows in the given fold and 'base' for the rest."""
    return F.when(F.col("fold") == fold, TEST).otherwise(BASE)


def with_user_position(ratings: DataFrame) -> DataFrame:
    """Add ``user_pos``, a 1-based row number per user ordered by ``line_no``, or null if ``user_id`` is null."""
    numbered = with_row_number(ratings, ["line_no"], "user_pos", within=["user_id"])
    return numbered.withColumn(
        "user_pos", F.when(F.col("user_id").isNotNull(), F.col("user_pos") + 1)
    )


def holdout_split_label(start: int, stop: int) -> Column:
    """Return the label 'test' where ``user_pos`` is between ``start`` and ``stop`` inclusive, otherwise 'base'."""
    return F.when(F.col("user_pos").between(start, stop), TEST).otherwise(BASE)


def split_all_but_n(
    ratings: DataFrame, start: int, stop: int, max_test_rows: int = 0
) -> DataFrame:
    """Add ``user_pos`` and ``side``, holding out each user's ratings at positions ``start`` to ``stop``.

    A positive ``max_test_rows`` caps the test set, which is filled in file order. Excess rows stay in 'base'.
    """
    split_df = with_user_position(ratings).withColumn(
        "side", holdout_split_label(start, stop)
    )
    cutoff = (
        order_statistics(sides(split_df)[1], "line_no", lambda _: [max_test_rows])
        if max_test_rows > 0
        else []
    )
    if not cutoff:
        return split_df
    return split_df.withColumn(
        "side", F.when(F.col("line_no") < cutoff[0], F.col("side")).otherwise(BASE)
    )


def with_cold_start_status(test_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``status``: 'cold_user', 'cold_item' or 'cold_both' for ids missing from ``train_df``, otherwise 'kept'."""
    flagged = test_df
    for kind in (ITEM, USER):
        train_ids = materialize_if_large(
            train_df.select(f"{kind}_id").distinct()
        ).withColumn(f"_{kind}", F.lit(True))
        flagged = skew_aware_join(flagged, train_ids, f"{kind}_id", "left")
    status_sql = "CASE WHEN _user AND _item THEN 'kept' WHEN _item THEN 'cold_user' WHEN _user THEN 'cold_item' "
    return flagged.select(
        *test_df.columns, F.expr(status_sql + "ELSE 'cold_both' END").alias("status")
    )
