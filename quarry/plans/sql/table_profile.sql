SELECT 'project_budgets' AS table_name, 'project_id' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "project_id" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM project_budgets
UNION ALL
SELECT 'project_budgets' AS table_name, 'start_date' AS column_name, 'date' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "start_date" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM project_budgets
UNION ALL
SELECT 'project_budgets' AS table_name, 'end_date' AS column_name, 'date' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "end_date" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM project_budgets
UNION ALL
SELECT 'project_budgets' AS table_name, 'department' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "department" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM project_budgets
UNION ALL
SELECT 'project_budgets' AS table_name, 'category' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "category" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM project_budgets
UNION ALL
SELECT 'project_budgets' AS table_name, 'budget_planned' AS column_name, 'double' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "budget_planned" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM project_budgets
UNION ALL
SELECT 'project_budgets' AS table_name, 'budget_actual' AS column_name, 'double' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "budget_actual" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM project_budgets
UNION ALL
SELECT 'project_budgets' AS table_name, 'success_rate' AS column_name, 'double' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "success_rate" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM project_budgets
UNION ALL
SELECT 'project_budgets', NULL, NULL, count(*), count(*) FILTER (WHERE "project_id" IS NULL) + count(*) FILTER (WHERE "start_date" IS NULL) + count(*) FILTER (WHERE "end_date" IS NULL) + count(*) FILTER (WHERE "department" IS NULL) + count(*) FILTER (WHERE "category" IS NULL) + count(*) FILTER (WHERE "budget_planned" IS NULL) + count(*) FILTER (WHERE "budget_actual" IS NULL) + count(*) FILTER (WHERE "success_rate" IS NULL), count(*) - (SELECT count(*) FROM (SELECT "project_id", "start_date", "end_date", "department", "category", "budget_planned", "budget_actual", "success_rate" FROM project_budgets GROUP BY ALL)) FROM project_budgets
UNION ALL
SELECT 'portfolio_projects' AS table_name, 'project_name' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "project_name" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM portfolio_projects
UNION ALL
SELECT 'portfolio_projects' AS table_name, 'program' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "program" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM portfolio_projects
UNION ALL
SELECT 'portfolio_projects' AS table_name, 'investment' AS column_name, 'double' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "investment" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM portfolio_projects
UNION ALL
SELECT 'portfolio_projects' AS table_name, 'expected_revenue' AS column_name, 'double' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "expected_revenue" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM portfolio_projects
UNION ALL
SELECT 'portfolio_projects' AS table_name, 'risk_score' AS column_name, 'int' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "risk_score" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM portfolio_projects
UNION ALL
SELECT 'portfolio_projects' AS table_name, 'alignment_score' AS column_name, 'int' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "alignment_score" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM portfolio_projects
UNION ALL
SELECT 'portfolio_projects' AS table_name, 'duration_months' AS column_name, 'int' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "duration_months" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM portfolio_projects
UNION ALL
SELECT 'portfolio_projects', NULL, NULL, count(*), count(*) FILTER (WHERE "project_name" IS NULL) + count(*) FILTER (WHERE "program" IS NULL) + count(*) FILTER (WHERE "investment" IS NULL) + count(*) FILTER (WHERE "expected_revenue" IS NULL) + count(*) FILTER (WHERE "risk_score" IS NULL) + count(*) FILTER (WHERE "alignment_score" IS NULL) + count(*) FILTER (WHERE "duration_months" IS NULL), count(*) - (SELECT count(*) FROM (SELECT "project_name", "program", "investment", "expected_revenue", "risk_score", "alignment_score", "duration_months" FROM portfolio_projects GROUP BY ALL)) FROM portfolio_projects
UNION ALL
SELECT 'maturity_survey' AS table_name, 'response_id' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "response_id" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM maturity_survey
UNION ALL
SELECT 'maturity_survey' AS table_name, 'department' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "department" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM maturity_survey
UNION ALL
SELECT 'maturity_survey' AS table_name, 'data_quality' AS column_name, 'int' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "data_quality" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM maturity_survey
UNION ALL
SELECT 'maturity_survey' AS table_name, 'automation_level' AS column_name, 'int' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "automation_level" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM maturity_survey
UNION ALL
SELECT 'maturity_survey' AS table_name, 'analytics_capability' AS column_name, 'int' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "analytics_capability" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM maturity_survey
UNION ALL
SELECT 'maturity_survey' AS table_name, 'it_infra_rating' AS column_name, 'int' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "it_infra_rating" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM maturity_survey
UNION ALL
SELECT 'maturity_survey', NULL, NULL, count(*), count(*) FILTER (WHERE "response_id" IS NULL) + count(*) FILTER (WHERE "department" IS NULL) + count(*) FILTER (WHERE "data_quality" IS NULL) + count(*) FILTER (WHERE "automation_level" IS NULL) + count(*) FILTER (WHERE "analytics_capability" IS NULL) + count(*) FILTER (WHERE "it_infra_rating" IS NULL), count(*) - (SELECT count(*) FROM (SELECT "response_id", "department", "data_quality", "automation_level", "analytics_capability", "it_infra_rating" FROM maturity_survey GROUP BY ALL)) FROM maturity_survey
UNION ALL
SELECT 'wage_series' AS table_name, 'series_id' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "series_id" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM wage_series
UNION ALL
SELECT 'wage_series' AS table_name, 'month' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "month" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM wage_series
UNION ALL
SELECT 'wage_series' AS table_name, 'value' AS column_name, 'double' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "value" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM wage_series
UNION ALL
SELECT 'wage_series', NULL, NULL, count(*), count(*) FILTER (WHERE "series_id" IS NULL) + count(*) FILTER (WHERE "month" IS NULL) + count(*) FILTER (WHERE "value" IS NULL), count(*) - (SELECT count(*) FROM (SELECT "series_id", "month", "value" FROM wage_series GROUP BY ALL)) FROM wage_series
