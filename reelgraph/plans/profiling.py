"""Jobs that validate, clean and profile the ratings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelgraph.defaults import BATCH_SIZE, MIN_ITEMS_PER_USER, RATING_RANGE
from reelgraph.functions.text import normalize_category
from reelgraph.operators.graph import degrees, distinct_edges, count_pairs
from reelgraph.operators.joins import skew_aware_join
from reelgraph.operators.nodes import PAIR_KEY, drop_null_ids
from reelgraph.operators.positions import with_row_number
from reelgraph.operators.splits import sides, split_every_fifth
from reelgraph.operators.validation import count_rule_violations, filter_valid_ratings
from reelgraph.scratch import resolve_output_folder, materialize_if_large
from reelgraph.sources.catalogue import explode_genres
from reelgraph.sources.messages import parse_messages
from reelgraph.sources.profiles import is_complete
from reelgraph.sources.summaries import write_summary
from reelgraph.sources.tables import read_table, write_table

PERCENTILES = (10, 25, 50, 75, 90, 99)

# A rank error of 0.01% for quantiles, and a standard error of 0.4% for distinct counts.
_QUANTILE_ACCURACY = 10_000
_SKETCH_BITS = 16


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation count and first failing line number for each data quality rule."""
    return count_rule_violations(
        *(
            read_table(spark, data_dir, name)
            for name in ("ratings", "user_profiles", "films")
        )
    )


def clean_rating_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Filter to valid ratings from users with a complete profile and at least 20 rated items.

    Reindexes users and items from 1, then writes the ratings, the retained profiles and a summary.
    """
    output = resolve_output_folder(spark, output)
    valid_ratings = filter_valid_ratings(read_table(spark, data_dir, "ratings"))
    edges = materialize_if_large(distinct_edges(valid_ratings))
    active_users = (
        edges.groupBy("user_id").count().where(f"count >= {MIN_ITEMS_PER_USER}")
    )
    valid_profiles = (
        read_table(spark, data_dir, "user_profiles").where(is_complete()).distinct()
    )

    users = with_row_number(
        valid_profiles.join(active_users, "user_id", "left_semi"),
        ["user_id"],
        "user_no",
        first=1,
    )
    users = write_table(users, f"{output}/profiles").select("user_id", "user_no")
    rated_items = (
        skew_aware_join(edges, users, "user_id", "left_semi")
        .select("item_id")
        .distinct()
    )
    items = materialize_if_large(
        with_row_number(rated_items, ["item_id"], "item_no", first=1)
    )
    indexed_ratings = skew_aware_join(
        skew_aware_join(valid_ratings, items, "item_id"), users, "user_id"
    )
    cleaned = write_table(
        indexed_ratings.select(*valid_ratings.columns, "user_no", "item_no"),
        f"{output}/ratings",
    )
    write_summary(cleaned, f"{output}/summary")
    return cleaned


def training_set_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set's row, user, item and edge counts, density and steps per epoch."""
    train, _ = sides(split_every_fifth(read_table(spark, data_dir, "ratings")))
    counts = count_pairs(train).selectExpr(
        "coalesce(sum(row_count), 0) AS train_rows",
        "count(DISTINCT user_id) AS users",
        "count(DISTINCT item_id) AS items",
        "count(*) AS edges",
    )
    return counts.selectExpr(
        "*",
        "try_divide(edges, double(users) * items) AS density",
        f"greatest(1, train_rows DIV {BATCH_SIZE}) AS steps_per_epoch",
    )


def genre_ratings_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, user count and mean rating per occupation and genre."""
    ratings = drop_null_ids(read_table(spark, data_dir, "ratings")).where(
        F.col("rating").between(*RATING_RANGE)
    )
    by_genre = skew_aware_join(
        ratings.drop("rated_at"),
        explode_genres(read_table(spark, data_dir, "films")),
        "item_id",
    )
    # Pre-aggregate by user and genre to avoid join skew on user_id and a distinct count of users.
    by_user = by_genre.groupBy("user_id", "genre_code").agg(
        F.count("*").alias("rows"), F.sum("rating").alias("stars")
    )
    occupations = (
        read_table(spark, data_dir, "user_profiles")
        .select("user_id", "occupation")
        .distinct()
    )
    return (
        by_user.join(occupations, "user_id", "left")
        .groupBy(
            normalize_category(F.col("occupation")).alias("occupation"), "genre_code"
        )
        .agg(
            F.sum("rows").alias("rating_count"),
            F.count("*").alias("users"),
            (F.sum("stars") / F.sum("rows")).alias("mean_rating"),
        )
    )


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate user and item degree percentiles, with the exact node count and maximum degree."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    degree_stats = (
        degrees(distinct_edges(read_table(spark, data_dir, "ratings")))
        .groupBy("kind")
        .agg(
            F.count("*").alias("nodes"),
            F.max("degree").alias("max_degree"),
            F.percentile_approx("degree", probabilities, _QUANTILE_ACCURACY).alias(
                "degrees"
            ),
        )
    )
    quantiles = degree_stats.selectExpr(
        "*", f"inline(arrays_zip(array{PERCENTILES}, degrees)) AS (percentile, degree)"
    )
    return quantiles.select("kind", "percentile", "nodes", "max_degree", "degree")


def approx_dataset_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative distinct users, items and edges at each message batch, including archived ratings.

    HyperLogLog sketches are built once per batch, so the cumulative window processes only a few rows per batch.
    """
    archive = read_table(spark, data_dir, "ratings").selectExpr(
        "int(NULL) AS batch_no", *PAIR_KEY
    )
    pairs = archive.union(
        parse_messages(read_table(spark, data_dir, "rating_messages")).select(
            "batch_no", *PAIR_KEY
        )
    )
    has_both_ids = "user_id IS NOT NULL AND item_id IS NOT NULL"
    measures = {
        "users": "user_id",
        "items": "item_id",
        "edges": "xxhash64(user_id, item_id)",
    }
    sketches = pairs.groupBy("batch_no").agg(
        F.expr(f"count_if({has_both_ids}) AS rows"),
        *(
            F.expr(
                f"hll_sketch_agg(if({has_both_ids}, {key_expr}, NULL), {_SKETCH_BITS}) AS {name}"
            )
            for name, key_expr in measures.items()
        ),
    )
    cumulative_window = Window.partitionBy("measure").orderBy(
        F.asc_nulls_first("batch_no")
    )
    cumulative_counts = sketches.unpivot(
        ["batch_no", "rows"], list(measures), "measure", "sketch"
    ).select(
        "batch_no",
        "measure",
        F.sum("rows").over(cumulative_window).alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "estimate"
        ),
    )
    by_batch = cumulative_counts.where("batch_no IS NOT NULL").groupBy(
        "batch_no", "row_count"
    )
    return by_batch.pivot("measure", list(measures)).max("estimate")
