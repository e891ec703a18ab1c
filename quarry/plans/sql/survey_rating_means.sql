WITH s AS (
    SELECT response_id, lower(trim(department)) AS department, department AS raw_department,
           CASE WHEN data_quality BETWEEN 1 AND 5 THEN data_quality END AS data_quality,
           CASE WHEN automation_level BETWEEN 1 AND 5 THEN automation_level END AS automation_level,
           CASE WHEN analytics_capability BETWEEN 1 AND 5 THEN analytics_capability END AS analytics_capability,
           CASE WHEN it_infra_rating BETWEEN 1 AND 5 THEN it_infra_rating END AS it_infra_rating
    FROM maturity_survey
)
SELECT department, avg(data_quality) AS data_quality, avg(automation_level) AS automation_level, avg(analytics_capability) AS analytics_capability, avg(it_infra_rating) AS it_infra_rating, count(*) AS n_responses
FROM s GROUP BY department
