"""DuckDB reference queries for the final tables of the streaming jobs."""

from reelgraph.plans.shared_sql import (
    EDGES,
    MESSAGES,
    PAIR_BUCKET,
    RANKED,
    STORED_SCORING,
    WELL_FORMED_LINES,
    FULL_DATA_RUN,
    edge_weight,
    endpoints,
)

_SPLIT_MESSAGES = f"""{MESSAGES},
sided AS (SELECT * EXCLUDE (arrived_at), if({PAIR_BUCKET} < 80, 'train', 'test') AS side FROM usable),
train AS (SELECT * FROM sided WHERE side = 'train')"""

PARSED_MESSAGES = f"WITH {MESSAGES} SELECT * EXCLUDE (arrived_at) FROM parsed"

DISTINCT_EVENTS = (
    f"WITH {MESSAGES} SELECT DISTINCT user_id, item_id, rating, rated_at FROM usable"
)

STABLY_INDEXED_MESSAGES = f"""
WITH {_SPLIT_MESSAGES},
debuts AS (
    SELECT kind, id, batch_no, count(*) AS n FROM {endpoints("train")} GROUP BY kind, id, batch_no
    QUALIFY batch_no = min(batch_no) OVER (PARTITION BY kind, id)),
indices AS (
    SELECT *, row_number() OVER (PARTITION BY kind ORDER BY batch_no, n DESC, id::VARCHAR) - 1 AS idx FROM debuts)
SELECT s.*, u.idx AS user_idx, i.idx AS item_idx
FROM sided s JOIN indices u ON u.kind = 'user' AND u.id = user_id AND u.batch_no <= s.batch_no
JOIN indices i ON i.kind = 'item' AND i.id = item_id AND i.batch_no <= s.batch_no
"""

INGESTED_COUNTS = f"""
WITH {_SPLIT_MESSAGES}
SELECT batch_no, side, count(*) AS row_count, count(DISTINCT message_id) AS messages,
    count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items
FROM sided SEMI JOIN train u USING (batch_no, user_id) SEMI JOIN train i USING (batch_no, item_id) GROUP BY ALL
"""

BATCH_LOG = f"""
WITH {MESSAGES},
debuts AS (
    SELECT *, batch_no = min(batch_no) OVER (PARTITION BY user_id) AS new_user,
        batch_no = min(batch_no) OVER (PARTITION BY item_id) AS new_item
    FROM usable)
SELECT batch_no, count(*) AS messages, count(*) - count(user_id) AS unusable,
    count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items,
    count(DISTINCT user_id) FILTER (new_user) AS new_users, count(DISTINCT item_id) FILTER (new_item) AS new_items
FROM rating_messages LEFT JOIN debuts USING (message_id, batch_no) GROUP BY batch_no
"""

LATEST_RATINGS = f"""
WITH {MESSAGES},
records AS (
    SELECT user_id, item_id, rating, rated_at, 'archive' AS origin, line_no AS record_no FROM ratings
    UNION ALL SELECT user_id, item_id, rating, rated_at, 'stream', message_id FROM parsed)
SELECT user_id, item_id, rating, rated_at, origin, count(*) OVER (PARTITION BY user_id, item_id) AS versions
FROM records WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rated_at IS NOT NULL AND rating BETWEEN 1 AND 5
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, origin DESC, record_no DESC) = 1
"""

LIVE_EDGE_WEIGHTS = f"""
WITH {MESSAGES}, {EDGES}
SELECT *, {edge_weight()} AS weight FROM (
    SELECT *, NULL::INT AS first_batch_no FROM edges
    UNION ALL SELECT user_id, item_id, min(batch_no) FROM usable ANTI JOIN edges USING (user_id, item_id) GROUP BY ALL)
"""

REFRESHED_TOP_TEN = f"""
WITH {MESSAGES},
runs AS (
    SELECT 0 AS run, *, false AS is_test
    FROM (SELECT user_id, item_id FROM ratings UNION ALL SELECT user_id, item_id FROM usable)),
{STORED_SCORING}, {RANKED}
SELECT user_id, rank, item_id, score FROM ranked SEMI JOIN usable USING (user_id) WHERE rank <= 10
"""

DAILY_HIT_RATES = f"""
WITH {MESSAGES}, {FULL_DATA_RUN}, {STORED_SCORING}, {RANKED},
dated AS (
    SELECT *, floor(rated_at / 86400)::BIGINT AS epoch_day, floor(epoch(arrived_at) / 86400) AS arrival_day
    FROM usable SEMI JOIN user_vectors USING (user_id) WHERE rated_at IS NOT NULL)
SELECT epoch_day, count(*) AS messages, count(rank) AS hits, hits / messages AS hit_rate,
    count(*) FILTER (arrival_day > epoch_day) AS late_messages
FROM dated LEFT JOIN (SELECT * FROM ranked WHERE rank <= 10) USING (user_id, item_id) GROUP BY epoch_day
"""

RELAYED_RATINGS = f"""
WITH {WELL_FORMED_LINES}
SELECT TRY_CAST(user_id AS INT)::BIGINT AS user_id, TRY_CAST(item_id AS INT)::BIGINT AS item_id,
    TRY_CAST(rating AS INT) AS rating, rated_at, if(delivery_id % 2 = 0, 1, 2) AS run_no
FROM well_formed
"""
