WITH p AS (SELECT DISTINCT * FROM project_budgets)
, r AS (
    SELECT project_id, department, 100 * (budget_actual / NULLIF(budget_planned, 0) - 1) AS overrun_pct,
           budget_actual - budget_planned AS delta
    FROM p
)
SELECT CAST(row_number() OVER (ORDER BY overrun_pct DESC, project_id) AS INTEGER) AS rank,
       project_id, department, overrun_pct, delta
FROM r WHERE overrun_pct IS NOT NULL
ORDER BY overrun_pct DESC, project_id LIMIT 10
