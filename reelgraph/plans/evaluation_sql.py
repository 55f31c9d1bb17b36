"""DuckDB statements for the results of the evaluation jobs."""

from reelgraph.plans.shared_sql import (
    FINAL_SCORING,
    FOLDED,
    GENRES,
    HELD_OUT_RUN,
    MEANS,
    NUMBERED,
    RANKED,
    SPLIT,
    SPREAD,
    STORED_SCORING,
    endpoints,
    per_user,
)

_STORED_RANKS = f"{HELD_OUT_RUN}, {STORED_SCORING}, {RANKED}"
_STORED_METRICS = f"{HELD_OUT_RUN}, {STORED_SCORING}, {per_user(10)}"

GRAPH_MODEL_MEANS = f"""
WITH {HELD_OUT_RUN}, {FINAL_SCORING}, {per_user(10)}
SELECT count(*) AS test_users, {MEANS} FROM per_user
"""

USER_METRICS = f"WITH {_STORED_METRICS} SELECT * EXCLUDE (run, k) FROM per_user"

HIT_LISTS = f"""
WITH {_STORED_RANKS},
entries AS (
    SELECT user_id, rank, item_id, (n IS NOT NULL)::INT AS hit,
        count(n) OVER (PARTITION BY user_id ORDER BY rank)::INT AS so_far
    FROM ranked LEFT JOIN held_out USING (user_id, item_id) WHERE rank <= 10)
SELECT user_id, test_rows, list(item_id ORDER BY rank) AS top_items, list(hit ORDER BY rank) AS hit_list,
    list(so_far ORDER BY rank) AS cumulative_hits,
    coalesce(list(item_id ORDER BY rank) FILTER (hit = 1), []) AS hit_items
FROM entries JOIN (SELECT user_id, sum(n)::BIGINT AS test_rows FROM held_out GROUP BY ALL) USING (user_id)
GROUP BY user_id, test_rows
"""

MEANS_BY_CUTOFF = f"""
WITH {HELD_OUT_RUN}, {STORED_SCORING}, {per_user(1, 5, 10, 20, 50)}
SELECT k, count(user_id) AS test_users, {MEANS}
FROM unnest([1, 5, 10, 20, 50]) cutoffs(k) LEFT JOIN per_user USING (k) GROUP BY k
"""

HOLDOUT_MEANS = f"""
WITH {NUMBERED}, splits(run, split) AS (VALUES (0, 'a'), (1, 'b')),
runs AS (SELECT run, user_id, item_id, (user_pos - 1) // 10 = run AS is_test FROM numbered, splits),
{STORED_SCORING}, {per_user(10)}
SELECT split, count(user_id) AS test_users, {MEANS} FROM splits LEFT JOIN per_user USING (run) GROUP BY split
"""

FOLD_MEANS = f"""
WITH {FOLDED},
runs AS (SELECT run::INT AS run, user_id, item_id, fold = run + 1 AS is_test FROM folded, range(5) folds(run)),
{FINAL_SCORING}, {per_user(10)},
by_fold AS (SELECT run + 1 AS fold, {MEANS} FROM per_user GROUP BY run)
SELECT * FROM by_fold
UNION ALL SELECT 0, avg(recall), avg(precision), avg(ndcg), avg(mean_ap) FROM by_fold HAVING count(*) > 0
"""

NDCG_BY_DEPTH = f"""
WITH runs AS (SELECT run::INT AS run, user_id, item_id, line_no % 5 = 0 AS is_test FROM ratings, range(4) depths(run)),
{SPREAD},
scoring AS MATERIALIZED (
    SELECT run, kind, id, list(x ORDER BY place) AS embedding
    FROM (
        SELECT run, kind, id, place, sum(x) / (run + 1) AS x
        FROM forward_layers WHERE layer <= run GROUP BY run, kind, id, place)
    GROUP BY ALL),
{per_user(10)},
by_depth AS (
    SELECT run::INT AS depth, coalesce(avg(ndcg), 0) AS ndcg
    FROM range(4) depths(run) LEFT JOIN per_user USING (run) GROUP BY run)
SELECT *, row_number() OVER (ORDER BY ndcg DESC, depth) = 1 AS best FROM by_depth
"""

POPULARITY_MEANS = f"""
WITH {SPLIT}, seen AS (SELECT DISTINCT 0 AS run, user_id, item_id FROM split WHERE side = 'train'),
held_out AS (
    SELECT 0 AS run, user_id, item_id, count(*) AS n FROM split
    WHERE side = 'test' AND user_id IN (SELECT user_id FROM seen) AND item_id IN (SELECT item_id FROM seen)
    GROUP BY user_id, item_id),
scoring AS (
    SELECT run, kind, id, [if(kind = 'item', count(*), 1)::DOUBLE] AS embedding
    FROM {endpoints("seen")} GROUP BY run, kind, id),
{per_user(10)}
SELECT count(*) AS test_users, {MEANS} FROM per_user
"""

HELD_OUT_RANKS = f"""
WITH {_STORED_RANKS},
unseen AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS candidates FROM ranked WHERE NOT seen)
SELECT user_id, item_id, rank::BIGINT AS rank, candidates,
    (candidates - rank) / nullif(candidates - 1, 0) AS share_below
FROM unseen SEMI JOIN held_out USING (user_id, item_id)
"""

MEANS_BY_DEMOGRAPHICS = f"""
WITH {_STORED_METRICS},
segments AS (
    SELECT recall, ndcg, unnest(['gender', 'occupation', 'age']) AS attribute,
        unnest([gender, occupation, (floor(age / 10) * 10)::BIGINT::VARCHAR]) AS label
    FROM per_user LEFT JOIN (SELECT DISTINCT * FROM user_profiles) USING (user_id))
SELECT attribute, coalesce(nullif(lower(trim(label, ' ')), ''), 'unknown') AS segment, count(*) AS test_users,
    avg(recall) AS recall, avg(ndcg) AS ndcg
FROM segments GROUP BY 1, 2
"""

MEANS_BY_ACTIVITY = f"""
WITH {_STORED_METRICS},
bands AS (SELECT user_id, (2 ** floor(log2(count(*))))::BIGINT AS band FROM seen GROUP BY user_id)
SELECT coalesce(band, 0) AS activity_band, count(*) AS test_users,
    avg(recall) AS recall, avg(precision) AS precision, avg(ndcg) AS ndcg
FROM per_user LEFT JOIN bands USING (user_id) GROUP BY 1
"""

RECALL_BY_GENRE = f"""
WITH {_STORED_RANKS}, {GENRES},
entries AS (SELECT * FROM ranked WHERE rank <= 10 AND user_id IN (SELECT user_id FROM held_out)),
pairs AS (SELECT item_id, n, rank FROM entries FULL JOIN held_out USING (user_id, item_id))
SELECT genre_code::INT AS genre_code, count(n) AS test_pairs, count(rank) AS listed, count(n + rank) AS hits,
    hits / nullif(test_pairs, 0) AS recall
FROM range(19) codes(genre_code) LEFT JOIN genres USING (genre_code) LEFT JOIN pairs USING (item_id) GROUP BY 1
"""
