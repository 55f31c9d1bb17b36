"""DuckDB statements for the results of the embedding jobs."""

from reelgraph.plans.shared_sql import (
    FINAL_SCORING,
    MESSAGES,
    SPREAD,
    WHOLE_RUN,
    edge_weight,
)

FIRST_LAYER = f"""
WITH {WHOLE_RUN}, {SPREAD}
SELECT kind, id, list(coalesce(forward1.x, 0) ORDER BY place) AS embedding
FROM forward0 LEFT JOIN forward1 USING (kind, id, place) GROUP BY kind, id
"""

INITIAL_AND_FINAL_VECTORS = f"""
WITH {WHOLE_RUN}, {FINAL_SCORING}
SELECT kind, id, stored.embedding AS initial_embedding, scoring.embedding AS final_embedding
FROM stored JOIN scoring USING (kind, id)
"""

FOLDED_IN_USERS = f"""
WITH {MESSAGES},
weighted AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS degree, {edge_weight()} AS weight
    FROM (SELECT user_id, item_id FROM ratings UNION SELECT user_id, item_id FROM usable)
    SEMI JOIN item_vectors USING (item_id) WHERE user_id IS NOT NULL),
shares AS (
    SELECT user_id, degree, generate_subscripts(embedding, 1) AS place, weight * unnest(embedding) AS x
    FROM (SELECT * FROM weighted ANTI JOIN user_vectors USING (user_id)) JOIN item_vectors USING (item_id))
SELECT user_id, degree, list(x ORDER BY place) AS embedding
FROM (SELECT user_id, degree, place, sum(x) AS x FROM shares GROUP BY ALL) GROUP BY ALL
"""
