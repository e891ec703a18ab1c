WITH p AS (SELECT DISTINCT * FROM project_budgets)
SELECT project_id, department, category, budget_planned, budget_actual,
       budget_actual / NULLIF(budget_planned, 0) AS ratio,
       100 * (budget_actual / NULLIF(budget_planned, 0) - 1) AS overrun_pct,
       budget_actual - budget_planned AS delta
FROM p
