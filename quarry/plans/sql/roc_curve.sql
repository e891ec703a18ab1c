WITH per_score AS (
    SELECT item_views_7d AS score,
           count(*) FILTER (WHERE target = 1) AS p, count(*) FILTER (WHERE target <> 1) AS q
    FROM lead_train WHERE item_views_7d IS NOT NULL GROUP BY ALL
),
cum AS (
    SELECT score,
           sum(p) OVER w AS cp, sum(q) OVER w AS cq,
           sum(p) OVER () AS tp, sum(q) OVER () AS tq
    FROM per_score
    WINDOW w AS (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT CAST(score AS DOUBLE) AS threshold, cq / NULLIF(tq, 0) AS fpr, cp / NULLIF(tp, 0) AS tpr FROM cum
UNION ALL
SELECT NULL, 0.0, 0.0
