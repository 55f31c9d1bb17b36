"""Common table expressions that several of the DuckDB statements are assembled from.

They say the same as the operators in the plainest way, scoring all pairs and spreading one number
at a time, and suit test-sized data only. ``run`` tells apart folds, splits or depths.
"""

# Ratings with both ids, every fifth line held out.
SPLIT = """split AS (
    SELECT *, if(line_no % 5 = 0, 'test', 'train') AS side
    FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL)"""

# Sources of ``runs``, the rows that the vector fragments below work on.
HELD_OUT_RUN = "runs AS (SELECT 0 AS run, user_id, item_id, line_no % 5 = 0 AS is_test FROM ratings)"
WHOLE_RUN = "runs AS (SELECT 0 AS run, user_id, item_id, false AS is_test FROM ratings)"

EDGES = "edges AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL)"

FOLDED = """folded AS (
    SELECT *, (5 * (row_number() OVER (ORDER BY line_no) - 1) // count(*) OVER () + 1)::INT AS fold FROM ratings)"""

NUMBERED = """numbered AS (
    SELECT *, if(user_id IS NULL, NULL, row_number() OVER (PARTITION BY user_id ORDER BY line_no)) AS user_pos
    FROM ratings)"""

PAIR_BUCKET = (
    "(('0x' || substr(md5(user_id || ':' || item_id), 1, 8))::BIGINT % 100)::INT"
)

WELL_FORMED_LINES = r"""well_formed AS (
    SELECT line_id, delivery_id, f[1] AS user_id, f[2] AS item_id, f[3] AS rating, f[4] AS rated_at
    FROM (SELECT *, TRY_CAST(string_split(line_text, chr(9)) AS BIGINT[]) AS f FROM rating_lines)
    WHERE regexp_full_match(line_text, '[0-9]{1,18}(\t[0-9]{1,18}){3}'))"""

GENRES = """genres AS (
    SELECT item_id, substr(flag, 7)::INT AS genre_code
    FROM (UNPIVOT films ON COLUMNS('genre_.*') INTO NAME flag VALUE is_set) WHERE is_set = 1)"""


def _json_integer(key: str, width: str) -> str:
    return f"if(json_type(j, '$.{key}') IN ('BIGINT', 'UBIGINT'), TRY_CAST(j ->> '$.{key}' AS {width}), NULL)"


MESSAGES = f"""parsed AS (
    SELECT message_id, batch_no, arrived_at,
        {_json_integer("user_id", "INT")}::BIGINT AS user_id,
        {_json_integer("item_id", "INT")}::BIGINT AS item_id,
        {_json_integer("rating", "INT")} AS rating,
        {_json_integer("timestamp", "BIGINT")} AS rated_at
    FROM (SELECT *, TRY_CAST(try(decode(payload)) AS JSON) AS j FROM rating_messages)),
usable AS (SELECT * FROM parsed WHERE user_id IS NOT NULL AND item_id IS NOT NULL)"""

STORED = """stored AS (
    SELECT 'user' AS kind, user_id AS id, embedding::DOUBLE[] AS embedding FROM user_vectors
    UNION ALL SELECT 'item', item_id, embedding::DOUBLE[] FROM item_vectors)"""

SEEN_AND_HELD_OUT = f"""{STORED},
scorable AS (SELECT * FROM runs SEMI JOIN user_vectors USING (user_id) SEMI JOIN item_vectors USING (item_id)),
seen AS (SELECT DISTINCT run, user_id, item_id FROM scorable WHERE NOT is_test),
held_out AS (SELECT run, user_id, item_id, count(*) AS n FROM scorable WHERE is_test GROUP BY ALL)"""


def endpoints(source: str) -> str:
    """A subquery with one row per non-null end of each row of ``source``."""
    return f"""(SELECT 'user' AS kind, user_id AS id, * FROM {source} WHERE user_id IS NOT NULL
        UNION ALL SELECT 'item', item_id, * FROM {source} WHERE item_id IS NOT NULL)"""


def dictionary(source: str, within: str = "kind") -> str:
    """``dictionary``: the ids of ``source``, numbered by frequency."""
    return f"""dictionary AS (
    SELECT {within}, id, count(*) AS row_count,
        row_number() OVER (PARTITION BY {within} ORDER BY count(*) DESC, id::VARCHAR) - 1 AS idx
    FROM {endpoints(source)} GROUP BY {within}, id)"""


def edge_weight(*within: str) -> str:
    """The weight of each row of a table of distinct pairs."""
    user, item = (
        f"count(*) OVER (PARTITION BY {', '.join([*within, end])})"
        for end in ("user_id", "item_id")
    )
    return f"1 / sqrt(({user} + 1e-9) * ({item} + 1e-9))"


def three_layers(name: str) -> str:
    """``<name>_layers``: the numbers ``<name>0`` as layer 0, and the three layers that follow."""
    steps = "".join(
        f"""{name}{layer} AS MATERIALIZED (
    SELECT run, to_kind AS kind, to_id AS id, place, sum(weight * x) AS x
    FROM arcs JOIN {name}{layer - 1} USING (run, kind, id) GROUP BY run, to_kind, to_id, place),\n"""
        for layer in (1, 2, 3)
    )
    layers = " UNION ALL ".join(
        f"SELECT {layer} AS layer, * FROM {name}{layer}" for layer in range(4)
    )
    return f"{steps}{name}_layers AS ({layers})"


# The stored vectors spread over each run's seen pairs, one row per node and place in the vector.
SPREAD = f"""{SEEN_AND_HELD_OUT},
weighted AS (SELECT *, {edge_weight("run")} AS weight FROM seen),
arcs AS MATERIALIZED (
    SELECT run, 'user' AS kind, user_id AS id, 'item' AS to_kind, item_id AS to_id, weight FROM weighted
    UNION ALL SELECT run, 'item', item_id, 'user', user_id, weight FROM weighted),
forward0 AS MATERIALIZED (
    SELECT run, kind, id, generate_subscripts(embedding, 1) AS place, unnest(embedding) AS x
    FROM stored, (SELECT run FROM runs UNION SELECT 0)),
{three_layers("forward")},
final_numbers AS MATERIALIZED (SELECT run, kind, id, place, sum(x) / 4 AS x FROM forward_layers GROUP BY ALL)"""

# Sources of ``scoring``, the vectors that lists are ranked by.
STORED_SCORING = f"{SEEN_AND_HELD_OUT},\nscoring AS (SELECT * FROM stored, (SELECT run FROM runs UNION SELECT 0))"
FINAL_SCORING = f"""{SPREAD},
scoring AS MATERIALIZED (SELECT run, kind, id, list(x ORDER BY place) AS embedding FROM final_numbers GROUP BY ALL)"""

RANKED = """all_scores AS (
    SELECT u.run, u.id AS user_id, i.id AS item_id, list_dot_product(u.embedding, i.embedding) AS score
    FROM scoring u JOIN scoring i ON u.run = i.run AND u.kind = 'user' AND i.kind = 'item'),
scored AS (SELECT a.*, s.run IS NOT NULL AS seen FROM all_scores a LEFT JOIN seen s USING (run, user_id, item_id)),
ranked AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY run, user_id ORDER BY seen, score DESC, item_id)::INT AS rank
    FROM scored)"""


def per_user(*cutoffs: int) -> str:
    """``per_user``: each test user's metrics at every cutoff ``k``."""
    return f"""{RANKED},
marked AS (
    SELECT run, user_id, k, n, if(rank <= k, rank, NULL) AS hit_rank,
        row_number() OVER (PARTITION BY run, user_id, k ORDER BY rank) AS hits_so_far
    FROM held_out JOIN ranked USING (run, user_id, item_id), unnest({list(cutoffs)}) cutoffs(k)),
tallies AS (
    SELECT run, user_id, k, sum(n)::BIGINT AS test_rows, count(hit_rank)::INT AS hits,
        coalesce(sum(1 / ln(1 + hit_rank)), 0) AS gain, coalesce(sum(hits_so_far / hit_rank), 0) AS precisions
    FROM marked GROUP BY ALL),
per_user AS (
    SELECT run, k, user_id, test_rows, hits, hits / test_rows AS recall, hits / k AS precision,
        gain / list_sum([1 / ln(1 + r) FOR r IN generate_series(1, least(test_rows, k))]) AS ndcg,
        precisions / test_rows AS ap
    FROM tallies)"""


MEANS = "avg(recall) AS recall, avg(precision) AS precision, avg(ndcg) AS ndcg, avg(ap) AS mean_ap"
