WITH s AS (
    SELECT response_id, lower(trim(department)) AS department, department AS raw_department,
           CASE WHEN data_quality BETWEEN 1 AND 5 THEN data_quality END AS data_quality,
           CASE WHEN automation_level BETWEEN 1 AND 5 THEN automation_level END AS automation_level,
           CASE WHEN analytics_capability BETWEEN 1 AND 5 THEN analytics_capability END AS analytics_capability,
           CASE WHEN it_infra_rating BETWEEN 1 AND 5 THEN it_infra_rating END AS it_infra_rating
    FROM maturity_survey
)
SELECT response_id, raw_department AS department, (data_quality + automation_level + analytics_capability + it_infra_rating) / 4.0 AS composite, CASE WHEN (data_quality + automation_level + analytics_capability + it_infra_rating) / 4.0 IS NULL THEN NULL WHEN (data_quality + automation_level + analytics_capability + it_infra_rating) / 4.0 <= 2.5 THEN 'low' WHEN (data_quality + automation_level + analytics_capability + it_infra_rating) / 4.0 <= 3.8 THEN 'medium' ELSE 'high' END AS band
FROM s
