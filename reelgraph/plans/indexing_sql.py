"""DuckDB reference queries for the indexing jobs."""

from reelgraph.plans.shared_sql import (
    MESSAGES,
    SPLIT,
    WELL_FORMED_LINES,
    dictionary,
    endpoints,
)

DICTIONARIES = f"WITH {dictionary('ratings')} SELECT * FROM dictionary"

INDEXED_SPLIT = f"""
WITH {SPLIT}, train AS (SELECT * FROM split WHERE side = 'train'), {dictionary("train")}
SELECT s.*, u.idx AS user_idx, i.idx AS item_idx
FROM split s JOIN dictionary u ON u.kind = 'user' AND u.id = user_id
JOIN dictionary i ON i.kind = 'item' AND i.id = item_id
"""

EXTENDED_DICTIONARIES = f"""
WITH {WELL_FORMED_LINES}, {dictionary("ratings")},
merged AS (
    SELECT kind, id, row_count, false AS is_new FROM dictionary
    UNION ALL SELECT kind, id, count(*), true
    FROM {endpoints("well_formed")} ANTI JOIN dictionary USING (kind, id) GROUP BY kind, id)
SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY is_new, row_count DESC, id::VARCHAR) - 1 AS idx, is_new
FROM merged
"""

INDEX_DRIFT = f"""
WITH {MESSAGES}, {dictionary("usable", "kind, batch_no")}
SELECT kind, idx, count(*) AS batches, count(DISTINCT id) AS distinct_ids,
    arg_min(id, batch_no) AS first_id, arg_max(id, batch_no) AS last_id
FROM dictionary GROUP BY ALL
"""
