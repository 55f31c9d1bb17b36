"""Users and items as nodes of one graph: rows keyed by ``kind`` ('user' or 'item') and ``id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USER, ITEM = KINDS = ("user", "item")
NODE_KEY = ["kind", "id"]
PAIR_KEY = ["user_id", "item_id"]
EMBEDDING = "embedding"


def drop_null_ids(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id`` or ``item_id``."""
    return ratings.where("user_id IS NOT NULL AND item_id IS NOT NULL")


def explode_endpoints(pairs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Explode each pair into one row per non-null endpoint, with ``kind``, ``id`` and ``extra_columns``."""
    endpoints_sql = "inline(array(struct('user' AS kind, user_id AS id), struct('item' AS kind, item_id AS id)))"
    return pairs.select(F.expr(endpoints_sql), *extra_columns).where("id IS NOT NULL")


def union_as_nodes(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union tables keyed by ``user_id`` and ``item_id`` into one node table. Their other columns must match."""
    user_nodes = users.selectExpr(
        "'user' AS kind", "user_id AS id", "* EXCEPT (user_id)"
    )
    return user_nodes.unionByName(
        items.selectExpr("'item' AS kind", "item_id AS id", "* EXCEPT (item_id)")
    )


def of_kind(nodes: DataFrame, kind: str, **columns: str) -> DataFrame:
    """Select nodes of one kind, keyed by ``user_id`` or ``item_id``, with columns aliased as ``new_name=old_name``."""
    renamed = (f"{old} AS {new}" for new, old in columns.items())
    return nodes.where(f"kind = '{kind}'").selectExpr(f"id AS {kind}_id", *renamed)


def count_nodes_by_kind(nodes: DataFrame) -> tuple[int, int]:
    """Return the number of user rows and the number of item rows."""
    return tuple(
        nodes.selectExpr("count_if(kind = 'user')", "count_if(kind = 'item')").first()
    )
