WITH e AS (
    SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS v
    FROM embeddings WHERE label IS NOT NULL AND embedding IS NOT NULL
),
common AS (SELECT len(v) AS d, count(*) AS n FROM e GROUP BY 1 ORDER BY n DESC, d LIMIT 1),
kept AS (
    SELECT * FROM e
    WHERE len(v) = (SELECT d FROM common) AND NOT list_bool_or(list_transform(v, lambda x: x IS NULL))
)
, pairs AS (
    SELECT a.vec_id AS q, b.vec_id AS nid, b.label AS nl, sqrt(list_sum(list_transform(list_zip(a.v, b.v), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) AS dist
    FROM kept a JOIN kept b ON a.vec_id <> b.vec_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY q ORDER BY dist, nid) AS r FROM pairs QUALIFY r <= 5
)
, votes AS (SELECT q, nl, count(*) AS v, min(r) AS mr FROM ranked GROUP BY ALL),
pred AS (SELECT q, arg_max(nl, (v, -mr)) AS p FROM votes GROUP BY q)
SELECT k.vec_id, k.label, p.p AS predicted, p.p = k.label AS correct
FROM kept k LEFT JOIN pred p ON p.q = k.vec_id
