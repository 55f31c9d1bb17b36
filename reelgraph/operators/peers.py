"""Cold-start recommendations based on what users with the same occupation and age group rated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.defaults import LIST_LENGTH
from reelgraph.functions.text import trim_to_null
from reelgraph.operators.graph import distinct_edges
from reelgraph.operators.joins import skew_aware_join
from reelgraph.scratch import materialize, materialize_if_large

# Sentinel group for users with a missing age or occupation. They are excluded from peer counts.
_NO_GROUP = ""


def recommend_from_peers(
    ratings: DataFrame, profiles: DataFrame, films: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return ``user_id``, ``rank``, ``item_id``, ``peer_raters`` and ``raters`` for profiles that rated none of ``films``.

    Films are ranked by peer rater count, then by total rater count, then by id. Each peer group is
    ranked once, using the films its members rated plus the ``k`` most rated as candidates, which
    avoids a cross join with the full catalogue.
    """
    group_key = F.concat(
        F.floor(F.col("age") / 10).cast("string"),
        F.lit(" "),
        F.lower(trim_to_null(F.col("occupation"))),
    )
    members = materialize_if_large(
        profiles.select(
            "user_id", F.coalesce(group_key, F.lit(_NO_GROUP)).alias("peer_group")
        ).distinct()
    )
    edges = materialize(
        skew_aware_join(
            materialize_if_large(distinct_edges(ratings)),
            films.select("item_id"),
            "item_id",
            "left_semi",
        )
    )
    cold_users = materialize(
        members.join(edges.select("user_id").distinct(), "user_id", "left_anti")
    )

    rater_counts = edges.groupBy("item_id").agg(F.count("*").alias("raters"))
    popularity = materialize(
        films.select("item_id")
        .join(rater_counts, "item_id", "left")
        .fillna(0, "raters")
    )
    most_rated = (
        popularity.orderBy(F.desc("raters"), "item_id")
        .limit(k)
        .agg(F.collect_list("item_id"))
        .scalar()
    )

    groups = (
        cold_users.select("peer_group").distinct().withColumn("most_rated", most_rated)
    )
    fallback = groups.selectExpr(
        "peer_group", "explode(most_rated) AS item_id", "0L AS votes"
    )
    peer_edges = skew_aware_join(
        edges, members.where(F.col("peer_group") != _NO_GROUP), "user_id"
    )
    votes = peer_edges.selectExpr("peer_group", "item_id", "1L AS votes").union(
        fallback
    )
    peer_counts = materialize_if_large(
        votes.groupBy("peer_group", "item_id").agg(F.sum("votes").alias("peer_raters"))
    )

    window = Window.partitionBy("peer_group").orderBy(
        F.desc("peer_raters"), F.desc("raters"), "item_id"
    )
    ranked = (
        skew_aware_join(peer_counts, popularity, "item_id")
        .withColumn("rank", F.row_number().over(window))
        .where(f"rank <= {k}")
    )
    return skew_aware_join(cold_users, ranked, "peer_group").select(
        "user_id", "rank", "item_id", "peer_raters", "raters"
    )
