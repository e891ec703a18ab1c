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
    SELECT *, row_number() OVER (PARTITION BY q ORDER BY dist, nid) AS r FROM pairs QUALIFY r <= 25
)
, ks AS (SELECT unnest(range(1, 26)) AS k),
firstk AS (
    SELECT ks.k, ranked.*, bool_or(dist = 0) OVER (PARTITION BY q, ks.k) AS has_zero
    FROM ranked JOIN ks ON ranked.r <= ks.k
),
votes AS (
    SELECT k, q, nl, count(*) AS vu,
           sum(CASE WHEN has_zero THEN CASE WHEN dist = 0 THEN 1.0 ELSE 0.0 END ELSE 1.0 / dist END) AS vd,
           min(r) AS mr
    FROM firstk GROUP BY ALL
),
pred AS (
    SELECT k, q, arg_max(nl, (CAST(vu AS DOUBLE), -mr)) AS pu, arg_max(nl, (vd, -mr)) AS pd
    FROM votes GROUP BY k, q
),
scored AS (SELECT p.*, kept.label FROM pred p JOIN kept ON kept.vec_id = p.q)
SELECT CAST(k AS INTEGER) AS k, 'uniform' AS weighting, avg(CAST(pu = label AS DOUBLE)) AS accuracy FROM scored GROUP BY k
UNION ALL
SELECT CAST(k AS INTEGER), 'distance', avg(CAST(pd = label AS DOUBLE)) FROM scored GROUP BY k
