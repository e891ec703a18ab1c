SELECT 'data_quality' AS column_name, min(data_quality) AS min, max(data_quality) AS max, count(*) FILTER (WHERE data_quality IS NULL) AS n_null, count(*) FILTER (WHERE data_quality < 1 OR data_quality > 5) AS n_out_of_range, count(DISTINCT data_quality) AS n_distinct FROM maturity_survey
UNION ALL
SELECT 'automation_level' AS column_name, min(automation_level) AS min, max(automation_level) AS max, count(*) FILTER (WHERE automation_level IS NULL) AS n_null, count(*) FILTER (WHERE automation_level < 1 OR automation_level > 5) AS n_out_of_range, count(DISTINCT automation_level) AS n_distinct FROM maturity_survey
UNION ALL
SELECT 'analytics_capability' AS column_name, min(analytics_capability) AS min, max(analytics_capability) AS max, count(*) FILTER (WHERE analytics_capability IS NULL) AS n_null, count(*) FILTER (WHERE analytics_capability < 1 OR analytics_capability > 5) AS n_out_of_range, count(DISTINCT analytics_capability) AS n_distinct FROM maturity_survey
UNION ALL
SELECT 'it_infra_rating' AS column_name, min(it_infra_rating) AS min, max(it_infra_rating) AS max, count(*) FILTER (WHERE it_infra_rating IS NULL) AS n_null, count(*) FILTER (WHERE it_infra_rating < 1 OR it_infra_rating > 5) AS n_out_of_range, count(DISTINCT it_infra_rating) AS n_distinct FROM maturity_survey
