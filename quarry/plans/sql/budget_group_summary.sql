WITH p AS (SELECT DISTINCT * FROM project_budgets)
SELECT lower(trim(department)) AS department,
       round_even(avg(budget_planned), 2) AS mean_planned,
       round_even(avg(budget_actual), 2) AS mean_actual,
       round_even(avg(100 * (budget_actual / NULLIF(budget_planned, 0) - 1)), 2) AS mean_overrun_pct,
       round_even(avg(success_rate), 2) AS mean_success_rate,
       count(*) AS n_projects
FROM p GROUP BY 1
