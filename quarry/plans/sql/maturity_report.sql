WITH s AS (
    SELECT response_id, lower(trim(department)) AS department, department AS raw_department,
           CASE WHEN data_quality BETWEEN 1 AND 5 THEN data_quality END AS data_quality,
           CASE WHEN automation_level BETWEEN 1 AND 5 THEN automation_level END AS automation_level,
           CASE WHEN analytics_capability BETWEEN 1 AND 5 THEN analytics_capability END AS analytics_capability,
           CASE WHEN it_infra_rating BETWEEN 1 AND 5 THEN it_infra_rating END AS it_infra_rating
    FROM maturity_survey
)
, d AS (
    SELECT department, count(*) AS n_responses, avg((data_quality + automation_level + analytics_capability + it_infra_rating) / 4.0) AS avg_maturity FROM s GROUP BY department
)
SELECT department, n_responses, avg_maturity, CASE WHEN avg_maturity IS NULL THEN NULL WHEN avg_maturity <= 2.5 THEN 'low' WHEN avg_maturity <= 3.8 THEN 'medium' ELSE 'high' END AS level,
       CAST(CASE department WHEN 'operations department' THEN 1.5 WHEN 'customer support' THEN 1.3 WHEN 'sales department' THEN 1.2 WHEN 'it department' THEN 1.0 WHEN 'finance department' THEN 1.0 WHEN 'hr department' THEN 0.8 WHEN 'marketing department' THEN 0.9 WHEN 'r&d department' THEN 0.9 ELSE 1.0 END AS DOUBLE) AS weight, (4.0 - avg_maturity) * CASE department WHEN 'operations department' THEN 1.5 WHEN 'customer support' THEN 1.3 WHEN 'sales department' THEN 1.2 WHEN 'it department' THEN 1.0 WHEN 'finance department' THEN 1.0 WHEN 'hr department' THEN 0.8 WHEN 'marketing department' THEN 0.9 WHEN 'r&d department' THEN 0.9 ELSE 1.0 END AS priority
FROM d
