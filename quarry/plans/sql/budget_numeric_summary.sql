SELECT 'budget_planned' AS column_name, count(budget_planned) AS count, avg(budget_planned) AS mean, stddev_samp(budget_planned) AS std,
       min(budget_planned) AS min, quantile_cont(budget_planned, 0.25) AS p25, quantile_cont(budget_planned, 0.5) AS p50,
       quantile_cont(budget_planned, 0.75) AS p75, max(budget_planned) AS max
FROM project_budgets
UNION ALL
SELECT 'budget_actual' AS column_name, count(budget_actual) AS count, avg(budget_actual) AS mean, stddev_samp(budget_actual) AS std,
       min(budget_actual) AS min, quantile_cont(budget_actual, 0.25) AS p25, quantile_cont(budget_actual, 0.5) AS p50,
       quantile_cont(budget_actual, 0.75) AS p75, max(budget_actual) AS max
FROM project_budgets
UNION ALL
SELECT 'success_rate' AS column_name, count(success_rate) AS count, avg(success_rate) AS mean, stddev_samp(success_rate) AS std,
       min(success_rate) AS min, quantile_cont(success_rate, 0.25) AS p25, quantile_cont(success_rate, 0.5) AS p50,
       quantile_cont(success_rate, 0.75) AS p75, max(success_rate) AS max
FROM project_budgets
