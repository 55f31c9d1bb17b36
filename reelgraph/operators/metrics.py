"""Recall, precision, NDCG and average precision of ranked lists against held-out ratings.

A user's ``test_rows`` includes duplicates, but each item counts as a hit at most once. Average
precision is divided by ``test_rows`` even when that exceeds the list length.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.defaults import LIST_LENGTH


class Means(NamedTuple):
    """Unweighted metric means over the test users. Each metric is None if there are no test users."""

    test_users: int = 0
    recall: float | None = None
    precision: float | None = None
    ndcg: float | None = None
    mean_ap: float | None = None

    @classmethod
    def of_sums(cls, sums: Sequence[float]) -> "Means":
        """Compute the means from the element-wise total of ``metric_sums`` results."""
        num_users, *totals = map(float, sums)
        return (
            cls(int(num_users), *(total / num_users for total in totals))
            if num_users
            else cls()
        )


MEAN_METRICS = list(Means._fields[1:])


def with_hit_ranks(ranked_lists: DataFrame) -> DataFrame:
    """Filter out users with zero test rows and add ``hit_ranks``, from which all metrics are derived."""
    hit_ranks = "array_remove(transform(entries, (entry, place) -> if(entry.hit, place + 1, 0)), 0)"
    return ranked_lists.where("test_rows IS DISTINCT FROM 0").selectExpr(
        "*", f"{hit_ranks} AS hit_ranks"
    )


def user_metrics(hits: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return one row per test user with ``test_rows``, ``hits``, ``recall``, ``precision``, ``ndcg`` and ``ap``."""
    return hits.selectExpr(
        "user_id",
        "test_rows",
        *(f"{sql} AS {name}" for name, sql in _metric_expressions(k).items()),
    )


def mean_columns(k: int = LIST_LENGTH) -> list[Column]:
    """Return aggregate expressions that compute the ``Means`` fields at ``k`` from rows with ``hit_ranks``."""
    metric_exprs = _metric_expressions(k)
    mean_exprs = (
        f"avg({metric_exprs[name.removeprefix('mean_')]}) AS {name}"
        for name in MEAN_METRICS
    )
    return [F.expr(sql) for sql in ("count(test_rows) AS test_users", *mean_exprs)]


def mean_metrics(hits: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Aggregate ``hits`` into a single row with the fields of ``Means``."""
    return hits.agg(*mean_columns(k))


def metric_sums(ranked_lists: pa.Table, k: int) -> list[float]:
    """Return the test user count and the four metric sums within a task. All lists must have the same length."""
    ranked_lists = ranked_lists.filter(ranked_lists["test_rows"].to_numpy() > 0)
    if not len(ranked_lists):
        return [0.0] * len(Means._fields)
    test_rows = ranked_lists["test_rows"].to_numpy()
    discounts = 1 / np.log1p(np.arange(1, k + 1))
    hits = np.array(
        ranked_lists["entries"].combine_chunks().flatten().field("hit")
    ).reshape(len(ranked_lists), -1)
    hit_counts = hits.sum(axis=1)
    ranks = np.arange(1, hits.shape[1] + 1)
    ndcg = (
        hits @ discounts[ranks - 1] / np.cumsum(discounts)[np.minimum(test_rows, k) - 1]
    )
    precision_sums = (hits * hits.cumsum(axis=1) / ranks).sum(axis=1)
    return [
        len(ranked_lists),
        (hit_counts / test_rows).sum(),
        hit_counts.sum() / k,
        ndcg.sum(),
        (precision_sums / test_rows).sum(),
    ]


def _metric_expressions(k: int) -> dict[str, str]:
    ranks = f"filter(hit_ranks, place -> place <= {k})"
    ideal_ranks = f"sequence(1, least(test_rows, {k}))"
    precisions_at_hits = (
        f"transform({ranks}, (place, earlier_hits) -> (earlier_hits + 1) / place)"
    )
    return {
        "hits": f"array_size({ranks})",
        "recall": f"array_size({ranks}) / test_rows",
        "precision": f"array_size({ranks}) / {k}",
        "ndcg": f"{_discounted_gain(ranks)} / {_discounted_gain(ideal_ranks)}",
        "ap": f"aggregate({precisions_at_hits}, 0D, (total, share) -> total + share) / test_rows",
    }


def _discounted_gain(ranks: str) -> str:
    return f"aggregate({ranks}, 0D, (gain, place) -> gain + 1 / log1p(place))"
