"""DuckDB statements for the results of the jobs on logged triples."""

from reelgraph.plans.shared_sql import SPREAD, WHOLE_RUN, three_layers

_STORED_TRIPLES = """known AS (
    SELECT t.*, u.embedding::DOUBLE[] AS u, p.embedding::DOUBLE[] AS p, n.embedding::DOUBLE[] AS n
    FROM train_triples t JOIN user_vectors u USING (user_id)
    JOIN item_vectors p ON p.item_id = pos_item_id JOIN item_vectors n ON n.item_id = neg_item_id)"""

_HALF_SQ_NORM = (
    "(list_dot_product(u, u) + list_dot_product(p, p) + list_dot_product(n, n)) / 2"
)

_MARGINS = """gathered AS MATERIALIZED (
    SELECT triple_id, user_id, pos_item_id, neg_item_id, fu.place, fu.x AS ux, fp.x AS px, fn.x AS nx
    FROM batch JOIN final_numbers fu ON fu.kind = 'user' AND fu.id = user_id
    JOIN final_numbers fp ON fp.kind = 'item' AND fp.id = pos_item_id AND fp.place = fu.place
    JOIN final_numbers fn ON fn.kind = 'item' AND fn.id = neg_item_id AND fn.place = fu.place),
margins AS (SELECT triple_id, sum(ux * (nx - px)) AS margin FROM gathered GROUP BY ALL)"""

_GRADIENT = f"""{_MARGINS},
sloped AS (
    SELECT *, 1 / (1 + exp(-margin)) / (SELECT count(*) FROM batch) AS slope
    FROM gathered JOIN margins USING (triple_id)),
direct AS MATERIALIZED (
    SELECT kind, id, place, sum(x) AS x, count(*) / (SELECT count(*) FROM batch) AS share
    FROM (
        SELECT 'user' AS kind, user_id AS id, place, slope * (nx - px) AS x FROM sloped
        UNION ALL SELECT 'item', pos_item_id, place, -slope * ux FROM sloped
        UNION ALL SELECT 'item', neg_item_id, place, slope * ux FROM sloped)
    GROUP BY kind, id, place),
backward0 AS (SELECT 0 AS run, kind, id, place, x FROM direct),
{three_layers("backward")},
slopes AS (
    SELECT kind, id, place, forward0.x, coalesce(spread, 0) + 0.0001 * coalesce(share, 0) * forward0.x AS g
    FROM forward0 LEFT JOIN direct USING (kind, id, place)
    LEFT JOIN (SELECT kind, id, place, sum(x) / 4 AS spread FROM backward_layers GROUP BY ALL)
    USING (kind, id, place))"""

TRIPLE_SCORES = f"""
WITH {_STORED_TRIPLES}
SELECT triple_id, list_dot_product(u, p) AS pos_score, list_dot_product(u, n) AS neg_score,
    ln(1 + exp(neg_score - pos_score)) AS pair_loss, {_HALF_SQ_NORM} AS half_sq_norm
FROM known
"""

STEP_LOSSES = f"""
WITH {WHOLE_RUN}, {SPREAD}, {_STORED_TRIPLES}, batch AS (SELECT * FROM known), {_MARGINS}
SELECT step_no, count(*) AS triples, avg(ln(1 + exp(margin))) AS mf_loss, 0.0001 * avg({_HALF_SQ_NORM}) AS reg_loss,
    mf_loss + reg_loss AS loss
FROM known JOIN margins USING (triple_id) GROUP BY step_no
"""

LOSS_GRADIENT = f"""
WITH {WHOLE_RUN}, {SPREAD}, {_STORED_TRIPLES}, batch AS (SELECT * FROM known), {_GRADIENT}
SELECT kind, id, list(g ORDER BY place) AS gradient FROM slopes GROUP BY ALL
"""

FIRST_ADAM_UPDATE = f"""
WITH {WHOLE_RUN}, {SPREAD}, {_STORED_TRIPLES},
batch AS (SELECT * FROM known WHERE step_no = (SELECT min(step_no) FROM known)), {_GRADIENT}
SELECT kind, id, list(x - 0.005 * g / (abs(g) + 1e-8) ORDER BY place) AS embedding,
    list(0.1 * g ORDER BY place) AS first_moment, list(0.001 * g * g ORDER BY place) AS second_moment
FROM slopes GROUP BY ALL
"""
