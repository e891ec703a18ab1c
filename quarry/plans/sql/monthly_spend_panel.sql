WITH p AS (SELECT DISTINCT * FROM project_budgets)
, d AS (
    SELECT lower(trim(department)) AS department, last_day(start_date) AS month, budget_actual, budget_planned
    FROM p
),
m AS (
    SELECT department, month, sum(budget_actual) AS a, sum(budget_planned) AS pl,
           avg(budget_actual) AS am, count(*) AS n
    FROM d GROUP BY ALL
),
span AS (SELECT department, min(month) AS f, max(month) AS l FROM m GROUP BY department),
cal AS (
    SELECT department,
           last_day(CAST(unnest(generate_series(date_trunc('month', f), date_trunc('month', l), INTERVAL 1 MONTH)) AS DATE)) AS month
    FROM span
),
panel AS (
    SELECT c.department, c.month, coalesce(m.a, 0.0) AS actual_sum, coalesce(m.pl, 0.0) AS planned_sum,
           m.am AS actual_mean, coalesce(m.n, 0) AS n_projects
    FROM cal c LEFT JOIN m ON m.department = c.department AND m.month = c.month
)
SELECT * FROM panel
