"""Data quality rules and violation counts for rating tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.defaults import MIN_ITEMS_PER_USER, RATING_RANGE
from reelgraph.operators.joins import skew_aware_join
from reelgraph.operators.nodes import PAIR_KEY, drop_null_ids
from reelgraph.scratch import materialize_if_large

_ROW_RULES = {
    "null_user": "user_id IS NULL",
    "null_item": "item_id IS NULL",
    "null_time": "rated_at IS NULL",
    "bad_rating": f"rating IS NULL OR rating NOT BETWEEN {RATING_RANGE[0]} AND {RATING_RANGE[1]}",
}
RULES = (*_ROW_RULES, "unknown_user", "unknown_item", "repeated_pair", "light_user")


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with non-null ids and timestamp, and a rating within ``RATING_RANGE``."""
    return drop_null_ids(ratings).where(
        F.col("rated_at").isNotNull() & F.col("rating").between(*RATING_RANGE)
    )


def count_rule_violations(
    ratings: DataFrame, profiles: DataFrame, films: DataFrame
) -> DataFrame:
    """Return one row per rule with its violation count and first violating line number.

    User and item rules are checked on aggregates to avoid joining the full ratings table.
    """
    agg_exprs = [F.sum("rows").alias("rows"), F.min("first_line").alias("first_line")]
    rows = ratings.selectExpr("*", "1L AS rows", "line_no AS first_line")
    pairs = materialize_if_large(rows.groupBy(PAIR_KEY).agg(*agg_exprs))
    by_user = pairs.where("user_id IS NOT NULL").groupBy("user_id")
    users = materialize_if_large(
        by_user.agg(*agg_exprs, F.count("item_id").alias("items"))
    )
    items = pairs.where("item_id IS NOT NULL").groupBy("item_id").agg(*agg_exprs)
    duplicate_pairs = materialize_if_large(
        pairs.where("rows > 1").selectExpr(*PAIR_KEY, "first_line AS original")
    )

    violations_by_rule = {
        "unknown_user": users.join(
            profiles.select("user_id").distinct(), "user_id", "left_anti"
        ),
        "unknown_item": items.join(films, "item_id", "left_anti"),
        "repeated_pair": skew_aware_join(rows, duplicate_pairs, PAIR_KEY).where(
            "line_no > original"
        ),
        "light_user": users.where(f"items < {MIN_ITEMS_PER_USER}"),
    }
    failed_rules_sql = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in _ROW_RULES.items()
    )
    invalid_rows = rows.where(" OR ".join(_ROW_RULES.values()))
    violation_dfs = [
        ratings.sparkSession.range(1).selectExpr(
            f"explode(array{RULES}) AS rule", "0L AS rows", "NULL AS first_line"
        ),
        invalid_rows.selectExpr(
            f"explode(array_compact(array({failed_rules_sql})))", "rows", "first_line"
        ),
        *(
            df.selectExpr(f"'{rule}'", "rows", "first_line")
            for rule, df in violations_by_rule.items()
        ),
    ]
    return (
        reduce(DataFrame.union, violation_dfs)
        .groupBy("rule")
        .agg(*agg_exprs)
        .toDF("rule", "violations", "first_line_no")
    )
