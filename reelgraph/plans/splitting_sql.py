"""DuckDB reference queries for the splitting jobs."""

from reelgraph.plans.shared_sql import (
    RATINGS_WITH_FOLD,
    RATINGS_WITH_USER_POSITION,
    PAIR_BUCKET,
    SPLIT,
)

PAIR_HASH_SPLIT = f"""
SELECT line_no, user_id, item_id, {PAIR_BUCKET} AS bucket, if(bucket < 80, 'train', 'test') AS side
FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL
"""

FIVE_FOLDS = f"WITH {RATINGS_WITH_FOLD} SELECT * FROM folded"

HOLDOUT_SPLITS = f"""
WITH {RATINGS_WITH_USER_POSITION}
SELECT *, if(user_pos <= 10, 'test', 'base') AS side_a, if(user_pos BETWEEN 11 AND 20, 'test', 'base') AS side_b
FROM numbered
"""

CAPPED_HOLDOUT_SPLIT = f"""
WITH {RATINGS_WITH_USER_POSITION},
filling AS (
    SELECT *, count(*) FILTER (user_pos <= 10) OVER (ORDER BY line_no) AS so_far, count(*) OVER () // 20 AS cap
    FROM numbered)
SELECT line_no, user_id, item_id, user_pos, if(user_pos <= 10 AND (cap = 0 OR so_far <= cap), 'test', 'base') AS side
FROM filling
"""

COLD_START_STATUSES = f"""
WITH {SPLIT},
known AS (
    SELECT *, user_id IN (SELECT user_id FROM split WHERE side = 'train') AS has_user,
        item_id IN (SELECT item_id FROM split WHERE side = 'train') AS has_item
    FROM split WHERE side = 'test')
SELECT line_no, user_id, item_id,
    if(has_user, if(has_item, 'kept', 'cold_item'), if(has_item, 'cold_user', 'cold_both')) AS status
FROM known
"""

LEAKAGE_BY_USER = f"""
WITH {SPLIT},
marked AS (SELECT *, bool_or(side = 'train') OVER (PARTITION BY user_id, item_id) AS leaked FROM split)
SELECT user_id, count(*) AS test_rows, count(*) FILTER (leaked) AS leaked_rows,
    count(DISTINCT item_id) FILTER (NOT leaked) AS fresh_items, least(10, fresh_items) / test_rows AS max_recall
FROM marked WHERE side = 'test' GROUP BY user_id
"""
