"""Jobs that assign dense indices to users and items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.operators.indexing import apply_dictionary, fit_dictionary
from reelgraph.operators.nodes import NODE_KEY
from reelgraph.operators.splits import sides, split_every_fifth
from reelgraph.scratch import resolve_output_folder
from reelgraph.sources.dictionaries import StoredDictionary
from reelgraph.sources.messages import parse_usable_events
from reelgraph.sources.rating_files import well_formed_ratings
from reelgraph.sources.tables import read_table, write_table


def id_dictionaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index users and items from 0 by descending row count, and write both dictionaries."""
    dictionary = fit_dictionary(read_table(spark, data_dir, "ratings"))
    return write_table(
        dictionary, f"{resolve_output_folder(spark, output)}/dictionaries", "kind"
    )


def index_train_and_test(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the ratings, fit indices on the training set, and write both splits without cold-start test rows."""
    split = split_every_fifth(read_table(spark, data_dir, "ratings"))
    indexed = apply_dictionary(split, fit_dictionary(sides(split)[0]))
    return write_table(
        indexed, f"{resolve_output_folder(spark, output)}/indexed", "side"
    )


def extend_id_dictionaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append ids from newly delivered files to the stored dictionaries, preserving existing indices."""
    dictionary = StoredDictionary(
        spark, f"{resolve_output_folder(spark, output)}/dictionary"
    )
    if not dictionary.batches():
        dictionary.extend(read_table(spark, data_dir, "ratings"))
    merged = dictionary.extend(
        well_formed_ratings(read_table(spark, data_dir, "rating_lines"))
    )
    return merged.selectExpr(*NODE_KEY, "idx", "batch_id > 0 AS is_new")


def index_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct ids mapped to each index when every micro-batch is indexed independently."""
    events = parse_usable_events(read_table(spark, data_dir, "rating_messages"))
    return (
        fit_dictionary(events, within=["batch_no"])
        .groupBy("kind", "idx")
        .agg(
            F.count("*").alias("batches"),
            F.count_distinct("id").alias("distinct_ids"),
            F.min_by("id", "batch_no").alias("first_id"),
            F.max_by("id", "batch_no").alias("last_id"),
        )
    )
