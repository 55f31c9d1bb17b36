"""Jobs that sample training examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.defaults import BATCH_SIZE, SEED
from reelgraph.operators.graph import degrees, count_pairs
from reelgraph.operators.nodes import ITEM, USER, of_kind
from reelgraph.operators.sampling import (
    TripleSampler,
    draw_rated,
    draw_unrated,
    numbered_users,
    steps_per_epoch,
)
from reelgraph.scratch import Scratch
from reelgraph.sources.tables import read_table


def sample_epoch_triples(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Sample one epoch of batches: 1024 users per step, each with one rated and one unrated item."""
    pairs, metrics = Scratch(spark).measured_table(
        count_pairs(read_table(spark, data_dir, "ratings")),
        F.expr("coalesce(sum(row_count), 0) AS rows"),
    )
    nodes, item_count = Scratch(spark).counted_table(
        degrees(pairs), F.col("kind") == ITEM
    )
    users = numbered_users(of_kind(nodes, USER, degree="degree"), item_count)
    steps = range(1, steps_per_epoch(metrics["rows"]) + 1)
    triples = TripleSampler(pairs, of_kind(nodes, ITEM), users).draw(
        steps, BATCH_SIZE, seed, independent=True
    )
    return triples.withColumn("slot", F.col("slot").cast("int"))


def sample_positive_items(
    spark: SparkSession, data_dir: str, draws: int = 5, seed: int = SEED
) -> DataFrame:
    """Sample positive items for each user, weighted by how often the user rated each item."""
    return draw_rated(read_table(spark, data_dir, "ratings"), draws, seed)


def sample_negative_items(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Sample one negative item per rating from the stored model's items that the user has not rated."""
    return draw_unrated(
        read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "item_vectors"),
        seed,
    )
