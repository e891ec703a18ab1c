WITH per_class AS (
    SELECT target, count(*) AS n_c FROM lead_train GROUP BY target
)
SELECT t.lead_id,
       (SELECT sum(n_c) FROM per_class) / ((SELECT count(*) FROM per_class) * p.n_c) AS weight
FROM lead_train t JOIN per_class p ON p.target = t.target
