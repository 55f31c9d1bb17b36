"""DuckDB reference queries for the graph jobs."""

from reelgraph.plans.shared_sql import EDGES, SPLIT, dictionary, edge_weight, endpoints

USER_ITEM_LISTS = f"""
WITH {SPLIT}
SELECT user_id, list(item_id ORDER BY item_id) AS item_ids, list(n ORDER BY item_id) AS item_counts,
    sum(n)::BIGINT AS row_count
FROM (SELECT user_id, item_id, count(*) AS n FROM split GROUP BY ALL) GROUP BY user_id
"""

NODE_DEGREES = f"""
WITH {EDGES},
nodes AS (
    SELECT kind, id FROM {endpoints("ratings")}
    UNION SELECT 'user', user_id FROM user_profiles UNION SELECT 'item', item_id FROM films)
SELECT kind, id, count(user_id) AS degree, 1 / sqrt(degree + 1e-9) AS inv_sqrt_degree
FROM nodes LEFT JOIN {endpoints("edges")} USING (kind, id) GROUP BY kind, id
"""

NORMALIZED_ADJACENCY = f"""
WITH {EDGES}, {SPLIT}, {dictionary("split")},
one_way AS (
    SELECT u.idx AS src, i.idx + (SELECT count(DISTINCT user_id) FROM edges) AS dst, {edge_weight()} AS weight
    FROM edges JOIN dictionary u ON u.kind = 'user' AND u.id = user_id
    JOIN dictionary i ON i.kind = 'item' AND i.id = item_id)
SELECT * FROM one_way UNION ALL SELECT dst, src, weight FROM one_way
"""

TWO_HOP_RELATED_ITEMS = f"""
WITH {EDGES}, weighted AS (SELECT *, {edge_weight()} AS w FROM edges),
related AS (
    SELECT a.item_id, b.item_id AS related_item_id, count(*) AS shared_users, sum(a.w * b.w) AS weight
    FROM weighted a JOIN weighted b ON a.user_id = b.user_id AND a.item_id != b.item_id GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY round(weight, 12) DESC, related_item_id)::INT AS rank,
    related_item_id, shared_users, weight
FROM related QUALIFY rank <= 10
"""
