"""DuckDB reference queries for the profiling jobs."""

from reelgraph.plans.shared_sql import GENRES, SPLIT

RULE_VIOLATIONS = """
WITH checked AS (
    SELECT line_no, user_id IS NULL AS null_user, item_id IS NULL AS null_item, rated_at IS NULL AS null_time,
        coalesce(rating NOT BETWEEN 1 AND 5, true) AS bad_rating,
        user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_profiles) AS unknown_user,
        item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM films) AS unknown_item,
        NOT null_user AND NOT null_item AND line_no > min(line_no) OVER (PARTITION BY user_id, item_id)
            AS repeated_pair,
        NOT null_user AND count(DISTINCT item_id) OVER (PARTITION BY user_id) < 20 AS light_user
    FROM ratings
    UNION ALL BY NAME SELECT NULL AS line_no)
SELECT rule, count(*) FILTER (broken) AS violations, min(line_no) FILTER (broken) AS first_line_no
FROM checked UNPIVOT INCLUDE NULLS (broken FOR rule IN (
    null_user, null_item, null_time, bad_rating, unknown_user, unknown_item, repeated_pair, light_user))
GROUP BY rule
"""

CLEANED_RATINGS = """
WITH valid AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rated_at IS NOT NULL AND rating BETWEEN 1 AND 5),
complete AS (
    SELECT user_id FROM user_profiles
    WHERE age IS NOT NULL AND trim(gender, ' ') != '' AND trim(occupation, ' ') != '' AND trim(zip, ' ') != ''),
active AS (SELECT user_id FROM valid GROUP BY ALL HAVING count(DISTINCT item_id) >= 20)
SELECT *, dense_rank() OVER (ORDER BY user_id) AS user_no, dense_rank() OVER (ORDER BY item_id) AS item_no
FROM valid SEMI JOIN complete USING (user_id) SEMI JOIN active USING (user_id)
"""

TRAINING_SET_SIZES = f"""
WITH {SPLIT}
SELECT count(*) AS train_rows, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items,
    count(DISTINCT (user_id, item_id)) AS edges, edges / nullif(users * items, 0) AS density,
    greatest(1, train_rows // 1024) AS steps_per_epoch
FROM split WHERE side = 'train'
"""

GENRE_RATINGS_BY_OCCUPATION = f"""
WITH {GENRES}
SELECT coalesce(nullif(lower(trim(p.occupation, ' ')), ''), 'unknown') AS occupation, genre_code,
    count(*) AS rating_count, count(DISTINCT user_id) AS users, avg(rating) AS mean_rating
FROM ratings JOIN genres USING (item_id) LEFT JOIN (SELECT DISTINCT * FROM user_profiles) p USING (user_id)
WHERE user_id IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY 1, 2
"""
