WITH s AS (
    SELECT response_id, lower(trim(department)) AS department, department AS raw_department,
           CASE WHEN data_quality BETWEEN 1 AND 5 THEN data_quality END AS data_quality,
           CASE WHEN automation_level BETWEEN 1 AND 5 THEN automation_level END AS automation_level,
           CASE WHEN analytics_capability BETWEEN 1 AND 5 THEN analytics_capability END AS analytics_capability,
           CASE WHEN it_infra_rating BETWEEN 1 AND 5 THEN it_infra_rating END AS it_infra_rating
    FROM maturity_survey
)
SELECT 'data_quality' AS column_a, 'data_quality' AS column_b, regr_sxy(data_quality, data_quality) / NULLIF(sqrt(regr_sxx(data_quality, data_quality) * regr_syy(data_quality, data_quality)), 0) AS r, regr_count(data_quality, data_quality) AS n FROM s
UNION ALL
SELECT 'data_quality' AS column_a, 'automation_level' AS column_b, regr_sxy(data_quality, automation_level) / NULLIF(sqrt(regr_sxx(data_quality, automation_level) * regr_syy(data_quality, automation_level)), 0) AS r, regr_count(data_quality, automation_level) AS n FROM s
UNION ALL
SELECT 'data_quality' AS column_a, 'analytics_capability' AS column_b, regr_sxy(data_quality, analytics_capability) / NULLIF(sqrt(regr_sxx(data_quality, analytics_capability) * regr_syy(data_quality, analytics_capability)), 0) AS r, regr_count(data_quality, analytics_capability) AS n FROM s
UNION ALL
SELECT 'data_quality' AS column_a, 'it_infra_rating' AS column_b, regr_sxy(data_quality, it_infra_rating) / NULLIF(sqrt(regr_sxx(data_quality, it_infra_rating) * regr_syy(data_quality, it_infra_rating)), 0) AS r, regr_count(data_quality, it_infra_rating) AS n FROM s
UNION ALL
SELECT 'automation_level' AS column_a, 'data_quality' AS column_b, regr_sxy(automation_level, data_quality) / NULLIF(sqrt(regr_sxx(automation_level, data_quality) * regr_syy(automation_level, data_quality)), 0) AS r, regr_count(automation_level, data_quality) AS n FROM s
UNION ALL
SELECT 'automation_level' AS column_a, 'automation_level' AS column_b, regr_sxy(automation_level, automation_level) / NULLIF(sqrt(regr_sxx(automation_level, automation_level) * regr_syy(automation_level, automation_level)), 0) AS r, regr_count(automation_level, automation_level) AS n FROM s
UNION ALL
SELECT 'automation_level' AS column_a, 'analytics_capability' AS column_b, regr_sxy(automation_level, analytics_capability) / NULLIF(sqrt(regr_sxx(automation_level, analytics_capability) * regr_syy(automation_level, analytics_capability)), 0) AS r, regr_count(automation_level, analytics_capability) AS n FROM s
UNION ALL
SELECT 'automation_level' AS column_a, 'it_infra_rating' AS column_b, regr_sxy(automation_level, it_infra_rating) / NULLIF(sqrt(regr_sxx(automation_level, it_infra_rating) * regr_syy(automation_level, it_infra_rating)), 0) AS r, regr_count(automation_level, it_infra_rating) AS n FROM s
UNION ALL
SELECT 'analytics_capability' AS column_a, 'data_quality' AS column_b, regr_sxy(analytics_capability, data_quality) / NULLIF(sqrt(regr_sxx(analytics_capability, data_quality) * regr_syy(analytics_capability, data_quality)), 0) AS r, regr_count(analytics_capability, data_quality) AS n FROM s
UNION ALL
SELECT 'analytics_capability' AS column_a, 'automation_level' AS column_b, regr_sxy(analytics_capability, automation_level) / NULLIF(sqrt(regr_sxx(analytics_capability, automation_level) * regr_syy(analytics_capability, automation_level)), 0) AS r, regr_count(analytics_capability, automation_level) AS n FROM s
UNION ALL
SELECT 'analytics_capability' AS column_a, 'analytics_capability' AS column_b, regr_sxy(analytics_capability, analytics_capability) / NULLIF(sqrt(regr_sxx(analytics_capability, analytics_capability) * regr_syy(analytics_capability, analytics_capability)), 0) AS r, regr_count(analytics_capability, analytics_capability) AS n FROM s
UNION ALL
SELECT 'analytics_capability' AS column_a, 'it_infra_rating' AS column_b, regr_sxy(analytics_capability, it_infra_rating) / NULLIF(sqrt(regr_sxx(analytics_capability, it_infra_rating) * regr_syy(analytics_capability, it_infra_rating)), 0) AS r, regr_count(analytics_capability, it_infra_rating) AS n FROM s
UNION ALL
SELECT 'it_infra_rating' AS column_a, 'data_quality' AS column_b, regr_sxy(it_infra_rating, data_quality) / NULLIF(sqrt(regr_sxx(it_infra_rating, data_quality) * regr_syy(it_infra_rating, data_quality)), 0) AS r, regr_count(it_infra_rating, data_quality) AS n FROM s
UNION ALL
SELECT 'it_infra_rating' AS column_a, 'automation_level' AS column_b, regr_sxy(it_infra_rating, automation_level) / NULLIF(sqrt(regr_sxx(it_infra_rating, automation_level) * regr_syy(it_infra_rating, automation_level)), 0) AS r, regr_count(it_infra_rating, automation_level) AS n FROM s
UNION ALL
SELECT 'it_infra_rating' AS column_a, 'analytics_capability' AS column_b, regr_sxy(it_infra_rating, analytics_capability) / NULLIF(sqrt(regr_sxx(it_infra_rating, analytics_capability) * regr_syy(it_infra_rating, analytics_capability)), 0) AS r, regr_count(it_infra_rating, analytics_capability) AS n FROM s
UNION ALL
SELECT 'it_infra_rating' AS column_a, 'it_infra_rating' AS column_b, regr_sxy(it_infra_rating, it_infra_rating) / NULLIF(sqrt(regr_sxx(it_infra_rating, it_infra_rating) * regr_syy(it_infra_rating, it_infra_rating)), 0) AS r, regr_count(it_infra_rating, it_infra_rating) AS n FROM s
