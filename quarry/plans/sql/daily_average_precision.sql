WITH per_score AS (
    SELECT assignment_date, item_views_7d AS score, count(*) AS n, sum(target) AS pos
    FROM lead_train GROUP BY ALL
),
cum AS (
    SELECT *,
           sum(n) OVER w AS cum_n, sum(pos) OVER w AS cum_pos,
           sum(pos) OVER (PARTITION BY assignment_date) AS total_pos
    FROM per_score
    WINDOW w AS (PARTITION BY assignment_date ORDER BY score DESC NULLS LAST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
days AS (
    SELECT assignment_date, sum(n) AS n_leads, sum(pos) AS n_positive,
           CASE WHEN sum(pos) > 0 THEN sum(pos * cum_pos / (total_pos * cum_n)) ELSE 0.0 END
               AS average_precision
    FROM cum GROUP BY assignment_date
)
SELECT assignment_date, CAST(n_leads AS BIGINT) AS n_leads, CAST(n_positive AS BIGINT) AS n_positive,
       average_precision
FROM days
UNION ALL
SELECT NULL, CAST(sum(n_leads) AS BIGINT), CAST(sum(n_positive) AS BIGINT), avg(average_precision)
FROM days
