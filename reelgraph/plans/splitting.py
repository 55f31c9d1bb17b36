"""Jobs that split the ratings into train and test sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.defaults import FOLDS, HOLDOUT_RANGES, LIST_LENGTH, SEED
from reelgraph.functions.randomness import pair_bucket
from reelgraph.operators import splits
from reelgraph.operators.nodes import PAIR_KEY, drop_null_ids
from reelgraph.scratch import materialize, resolve_output_folder
from reelgraph.sources.rating_files import write_rating_sets
from reelgraph.sources.tables import read_table, write_table

_TEST_CAP_DIVISOR = 20


def split_random(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Randomly split the rows 80/20. The result is deterministic for a given seed, regardless of partitioning."""
    return read_table(spark, data_dir, "ratings").withColumn(
        "side", splits.random_split_label("line_no", seed)
    )


def split_by_pair_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split 80/20 by a hash of the user-item pair, so assignments are stable across runs and engines."""
    return drop_null_ids(read_table(spark, data_dir, "ratings")).select(
        "line_no",
        *PAIR_KEY,
        pair_bucket(F.col("user_id"), F.col("item_id")).alias("bucket"),
        splits.pair_hash_split_label().alias("side"),
    )


def write_five_folds(
    spark: SparkSession, data_dir: str, output: str | None = None, folds: int = FOLDS
) -> DataFrame:
    """Split the ratings into cross-validation folds by position and write each fold's train and test sets."""
    return write_folds(
        read_table(spark, data_dir, "ratings"),
        resolve_output_folder(spark, output),
        folds,
    )


def write_holdout_splits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write two splits, holding out each user's ratings at positions 1-10 and 11-20 respectively."""
    return write_holdouts(
        read_table(spark, data_dir, "ratings"), resolve_output_folder(spark, output)
    )


def split_all_but_n_capped(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Hold out each user's first ten ratings, capping the test set at 5% of all rows."""
    ratings = read_table(spark, data_dir, "ratings")
    max_test = ratings.count() // _TEST_CAP_DIVISOR
    split = write_all_but_n(
        ratings,
        resolve_output_folder(spark, output),
        "capped",
        *HOLDOUT_RANGES["a"],
        max_test,
    )
    return split.select("line_no", *PAIR_KEY, "user_pos", "side")


def cold_start_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the test ratings whose user and item occur in train, and return every test row's cold-start status."""
    train, test = splits.sides(
        splits.split_every_fifth(read_table(spark, data_dir, "ratings"))
    )
    test_status = materialize(splits.with_cold_start_status(test, train))
    write_table(
        test_status.where("status = 'kept'").drop("status"),
        f"{resolve_output_folder(spark, output)}/test",
    )
    return test_status.select("line_no", *PAIR_KEY, "status")


def split_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each test user, count test rows whose pair is also in train and compute the maximum achievable recall."""
    split = splits.split_every_fifth(read_table(spark, data_dir, "ratings"))
    pairs = split.groupBy(PAIR_KEY).agg(
        F.expr("count_if(side = 'test') AS rows"),
        F.expr("any(side = 'train') AS leaked"),
    )
    user_stats = (
        pairs.where("rows > 0")
        .groupBy("user_id")
        .agg(
            F.expr("sum(rows) AS test_rows"),
            F.expr("sum(if(leaked, rows, 0)) AS leaked_rows"),
            F.expr("count_if(NOT leaked) AS fresh_items"),
        )
    )
    return user_stats.selectExpr(
        "*", f"least({LIST_LENGTH}, fresh_items) / test_rows AS max_recall"
    )


def write_folds(ratings: DataFrame, output: str, folds: int = FOLDS) -> DataFrame:
    """Write sorted text files under ``output/folds`` and return the ratings with a ``fold`` column."""
    with_folds = splits.with_fold(ratings, folds)
    write_rating_sets(
        with_folds,
        {str(fold): splits.fold_split_label(fold) for fold in range(1, folds + 1)},
        f"{output}/folds",
    )
    return with_folds


def write_holdouts(ratings: DataFrame, output: str) -> DataFrame:
    """Write sorted text files under ``output/holdouts`` and return the ratings with both split labels."""
    with_positions = splits.with_user_position(ratings)
    split_labels = {
        name: splits.holdout_split_label(*holdout_range)
        for name, holdout_range in HOLDOUT_RANGES.items()
    }
    write_rating_sets(with_positions, split_labels, f"{output}/holdouts")
    return with_positions.withColumns(
        {f"side_{name}": label for name, label in split_labels.items()}
    )


def write_all_but_n(
    ratings: DataFrame, output: str, name: str, start: int, stop: int, max_test: int
) -> DataFrame:
    """Write sorted text files under ``output/all_but_n_<name>`` and return the ratings with their split label."""
    split = splits.split_all_but_n(ratings, start, stop, max_test)
    write_rating_sets(split, {name: F.col("side")}, f"{output}/all_but_n_{name}")
    return split
