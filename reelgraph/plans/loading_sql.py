"""DuckDB reference queries for the loading jobs."""

from reelgraph.plans.shared_sql import GENRES, SPLIT, WELL_FORMED_LINES

LINE_STATUSES = f"""
WITH {WELL_FORMED_LINES},
checked AS (
    SELECT line_id, l.delivery_id,
        CASE WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN len(string_split(line_text, chr(9))) != 4 THEN 'field_count'
            WHEN rating IS NULL THEN 'not_integer'
            WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_range' ELSE 'ok' END AS status
    FROM rating_lines l LEFT JOIN well_formed USING (line_id))
SELECT c.*, user_id, item_id, rating::INT AS rating, rated_at
FROM checked c LEFT JOIN (SELECT * FROM well_formed WHERE rating BETWEEN 1 AND 5) USING (line_id)
"""

TYPED_PROFILES = """
WITH fields AS (
    SELECT line_id, [nullif(trim(field, ' '), '') FOR field IN string_split(line_text, '|')] AS f FROM user_lines),
latest AS (
    SELECT f[1]::BIGINT AS user_id, if(regexp_full_match(f[2], '[0-9]{1,3}'), f[2], NULL)::INT AS age,
        f[3] AS gender, f[4] AS occupation, f[5] AS zip
    FROM fields WHERE len(f) = 5 AND regexp_full_match(f[1], '[0-9]{1,18}')
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_id DESC) = 1),
listed AS (SELECT lower(trim(line_text, ' ')) FROM lookup_lines WHERE list_name = 'occupation')
SELECT *, coalesce(lower(occupation) IN (FROM listed), false) AS occupation_known,
    (age || gender || occupation || zip) IS NOT NULL AS complete
FROM latest
"""


def _parse_date_sql(column: str) -> str:
    matches_format = (
        f"regexp_full_match({column}, ' *[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}} *')"
    )
    return f"if({matches_format}, try_strptime(trim({column}), '%d-%b-%Y'), NULL)::DATE AS {column}"


TYPED_CATALOGUE = f"""
WITH {GENRES}
SELECT item_id, nullif(trim(title, ' '), '') AS title, {_parse_date_sql("release_date")}, {_parse_date_sql("video_release_date")},
    nullif(trim(url, ' '), '') AS url, coalesce(codes, []) AS genre_codes
FROM films LEFT JOIN (SELECT item_id, list(genre_code ORDER BY genre_code) AS codes FROM genres GROUP BY ALL)
USING (item_id)
"""

NAMED_GENRES = f"""
WITH {GENRES},
fields AS (
    SELECT line_id, [trim(field, ' ') FOR field IN string_split(line_text, '|')] AS f
    FROM lookup_lines WHERE list_name = 'genre'),
names AS (
    SELECT f[2]::INT AS genre_code, arg_min(f[1], line_id) AS genre_name
    FROM fields WHERE len(f) = 2 AND f[1] != '' AND regexp_full_match(f[2], '[0-9]{{1,9}}') GROUP BY ALL)
SELECT item_id, genre_code, genre_name FROM genres LEFT JOIN names USING (genre_code)
"""

SUMMARY_RECONCILIATION = f"""
WITH {WELL_FORMED_LINES},
claims AS (
    SELECT delivery_id, lower(regexp_extract(line_text, '[A-Za-z]+')) AS label,
        arg_max(regexp_extract(line_text, '[0-9]+'), line_id)::BIGINT AS declared
    FROM summary_lines WHERE regexp_full_match(line_text, ' *[0-9]{{1,18}} +[A-Za-z]+ *') GROUP BY ALL),
arrived AS (
    UNPIVOT (
        SELECT delivery_id, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items, count(*) AS ratings
        FROM well_formed GROUP BY ALL)
    ON users, items, ratings INTO NAME label VALUE n),
wanted AS (
    SELECT delivery_id, unnest(['users', 'items', 'ratings']) AS label
    FROM (SELECT delivery_id FROM summary_lines UNION SELECT delivery_id FROM rating_lines))
SELECT delivery_id, label, declared, coalesce(n, 0) AS counted, coalesce(declared = counted, false) AS agrees
FROM wanted LEFT JOIN claims USING (delivery_id, label) LEFT JOIN arrived USING (delivery_id, label)
"""

PUBLISHED_PAYLOADS = f"""
WITH {WELL_FORMED_LINES}
SELECT printf('{{"user_id": %d, "item_id": %d, "rating": %d, "timestamp": %d}}', user_id, item_id, rating, rated_at)
    AS payload
FROM well_formed
"""

APPENDED_RATINGS = f"WITH {SPLIT} SELECT * FROM split"
