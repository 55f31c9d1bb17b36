"""Monitoring metrics, updated incrementally as messages arrive."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.operators.joins import anti_join_large_table, skew_aware_join
from reelgraph.operators.nodes import (
    KINDS,
    NODE_KEY,
    PAIR_KEY,
    explode_endpoints,
    drop_null_ids,
)
from reelgraph.scratch import materialize_if_large
from reelgraph.sources.stores import FolderTable, KeyedTable

_SECONDS_PER_DAY = 86_400

_LOG_DDL = "batch_no int, messages bigint, unusable bigint, users bigint, items bigint, new_users bigint, new_items bigint"


class BatchLog:
    """Logs the number of messages, distinct ids and new ids in each non-empty micro-batch."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._log = FolderTable(spark, f"{base_dir}/batch_log", _LOG_DDL)
        self._seen = FolderTable(
            spark, f"{base_dir}/seen_ids", "kind string, id bigint"
        )

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        node_ids = materialize_if_large(
            explode_endpoints(drop_null_ids(events)).distinct()
        )
        self._seen.append(
            anti_join_large_table(node_ids, self._seen.read_before(batch_id), NODE_KEY),
            batch_id,
        )

        def count_by_kind(nodes: DataFrame, prefix: str) -> DataFrame:
            return nodes.selectExpr(
                *(f"count_if(kind = '{kind}') AS {prefix}{kind}s" for kind in KINDS)
            )

        totals = events.selectExpr(
            "min(batch_no) AS batch_no",
            "count(*) AS messages",
            "count_if(user_id IS NULL OR item_id IS NULL) AS unusable",
        )
        metric_dfs = [
            totals,
            count_by_kind(node_ids, ""),
            count_by_kind(self._seen.read([batch_id]), "new_"),
        ]
        metrics = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
        )
        self._log.append(
            metrics.selectExpr(*(f"max({name}) AS {name}" for name in metrics.columns)),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._log.query()


class DailyHitRate:
    """Counts ratings of items in the user's recommendation list, per UTC day of event time.

    ``recommendations`` has the columns ``user_id`` and ``item_ids``. There is no watermark: the state
    is one row per day, so arbitrarily late messages still count towards their event day.
    """

    def __init__(self, spark: SparkSession, base_dir: str, recommendations: DataFrame):
        merge_exprs = {
            name: f"sum({name})" for name in ("messages", "hits", "late_messages")
        }
        schema = ", ".join(f"{name} bigint" for name in ("epoch_day", *merge_exprs))
        self._days = KeyedTable(
            spark, f"{base_dir}/daily_hits", schema, ["epoch_day"], **merge_exprs
        )
        self._lists = recommendations

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        timestamped_events = drop_null_ids(events).where("rated_at IS NOT NULL")
        daily_counts = timestamped_events.groupBy(
            *PAIR_KEY, F.expr(f"{_epoch_day_sql('rated_at')} AS epoch_day")
        ).agg(
            F.expr("count(*) AS messages"),
            F.expr(
                f"count_if({_epoch_day_sql('unix_seconds(arrived_at)')} > {_epoch_day_sql('rated_at')}) AS late_messages"
            ),
        )
        joined = skew_aware_join(
            materialize_if_large(daily_counts), self._lists, "user_id"
        )
        hits_sql = "if(array_contains(item_ids, item_id), messages, 0) AS hits"
        self._days.upsert(joined.selectExpr("*", hits_sql), batch_id)

    def read(self) -> DataFrame:
        hit_rate_sql = "hits / messages AS hit_rate"
        return self._days.read().selectExpr(
            "epoch_day", "messages", "hits", hit_rate_sql, "late_messages"
        )


def _epoch_day_sql(seconds_sql: str) -> str:
    """Return SQL for the epoch day using integer floor division, which is exact for any 64-bit timestamp."""
    return f"({seconds_sql} DIV {_SECONDS_PER_DAY} - int({seconds_sql} % {_SECONDS_PER_DAY} < 0))"
