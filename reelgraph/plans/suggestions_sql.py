"""DuckDB reference queries for the recommendation jobs."""

from reelgraph.plans.shared_sql import (
    EDGES,
    FINAL_SCORING,
    RANKED,
    STORED_SCORING,
    FULL_DATA_RUN,
    edge_weight,
)

TOP_TEN = f"""
WITH {FULL_DATA_RUN}, {STORED_SCORING}, {RANKED}
SELECT user_id, rank, item_id, score, seen FROM ranked WHERE rank <= 10
"""

ITEM_AUDIENCES = f"""
WITH {FULL_DATA_RUN}, {STORED_SCORING}, {RANKED}
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id)::INT AS rank, user_id, score
FROM scored WHERE NOT seen QUALIFY rank <= 10
"""

TITLED_GRAPH_TOP_TEN = f"""
WITH {FULL_DATA_RUN}, {FINAL_SCORING}, {RANKED}
SELECT user_id, list(item_id ORDER BY rank) AS item_ids, list(title ORDER BY rank) AS titles
FROM ranked LEFT JOIN films USING (item_id) WHERE rank <= 10 GROUP BY user_id
"""

SIMILAR_ITEMS = f"""
WITH {FULL_DATA_RUN}, {FINAL_SCORING},
items AS (
    SELECT id, embedding, sqrt(list_dot_product(embedding, embedding)) AS norm
    FROM scoring WHERE kind = 'item' AND norm > 0),
cosines AS (
    SELECT a.id AS item_id, b.id AS similar_item_id,
        round(list_dot_product(a.embedding, b.embedding) / (a.norm * b.norm), 9) AS cosine
    FROM items a JOIN items b ON a.id != b.id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY cosine DESC, similar_item_id)::INT AS rank,
    similar_item_id, cosine
FROM cosines QUALIFY rank <= 10
"""

ITEM_EXPOSURE = f"""
WITH {FULL_DATA_RUN}, {STORED_SCORING}, {RANKED},
entries AS (SELECT item_id, count(*) AS lists, avg(rank) AS mean_rank FROM ranked WHERE rank <= 10 GROUP BY ALL),
rated AS (SELECT item_id, count(DISTINCT user_id) AS users FROM ratings GROUP BY ALL)
SELECT item_id, coalesce(users, 0) AS raters, coalesce(lists, 0) AS listed, mean_rank,
    listed / sum(lists) OVER () AS exposure_share
FROM item_vectors LEFT JOIN rated USING (item_id) LEFT JOIN entries USING (item_id)
"""

EXPLAINED_TOP_TEN = f"""
WITH {FULL_DATA_RUN}, {FINAL_SCORING}, {RANKED},
listed AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, item_id)::INT AS rank,
        item_id, score
    FROM scored SEMI JOIN seen USING (user_id) WHERE NOT scored.seen QUALIFY rank <= 10),
summed AS (
    SELECT id, list(x ORDER BY place) AS embedding
    FROM (SELECT id, place, sum(x) AS x FROM forward_layers WHERE kind = 'item' AND layer < 3 GROUP BY ALL)
    GROUP BY id),
terms AS (
    SELECT listed.*, w.item_id AS rated_id, weight / 4 * list_dot_product(summed.embedding, f.embedding) AS term
    FROM listed JOIN weighted w USING (user_id) JOIN summed ON summed.id = w.item_id
        JOIN scoring f ON f.kind = 'item' AND f.id = listed.item_id)
SELECT user_id, rank, item_id, score, rated_id AS because_item_id, term AS contribution,
    sum(term) OVER (PARTITION BY user_id, rank) AS rated_total
FROM terms QUALIFY row_number() OVER (PARTITION BY user_id, rank ORDER BY round(term, 12) DESC, rated_id) = 1
"""

THREE_HOP_TOP_TEN = f"""
WITH {EDGES},
weighted AS MATERIALIZED (SELECT *, {edge_weight()} AS weight FROM edges),
two_hops AS (
    SELECT a.user_id, b.user_id AS peer_id, sum(a.weight * b.weight) AS weight
    FROM weighted a JOIN weighted b USING (item_id) GROUP BY ALL),
three_hops AS (
    SELECT a.user_id, item_id, sum(a.weight * b.weight) AS score
    FROM two_hops a JOIN weighted b ON b.user_id = peer_id GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, item_id)::INT AS rank,
    item_id, score
FROM three_hops ANTI JOIN edges USING (user_id, item_id) QUALIFY rank <= 10
"""

TOP_TEN_BY_PEERS = f"""
WITH {EDGES},
counting AS (FROM edges SEMI JOIN films USING (item_id)),
people AS (
    SELECT DISTINCT user_id, floor(age / 10) AS decade, nullif(lower(trim(occupation, ' ')), '') AS occupation
    FROM user_profiles),
overall AS (SELECT item_id, count(user_id) AS raters FROM films LEFT JOIN counting USING (item_id) GROUP BY item_id),
among_peers AS (
    SELECT decade, occupation, item_id, count(*) AS n FROM counting JOIN people USING (user_id) GROUP BY ALL),
offers AS (
    SELECT user_id, item_id, coalesce(n, 0) AS peer_raters, raters
    FROM (FROM people ANTI JOIN counting USING (user_id)) CROSS JOIN overall
        LEFT JOIN among_peers USING (decade, occupation, item_id))
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY peer_raters DESC, raters DESC, item_id)::INT AS rank,
    item_id, peer_raters, raters
FROM offers QUALIFY rank <= 10
"""
