WITH tagged AS (
    SELECT CASE WHEN assignment_date >= (SELECT max(assignment_date) FROM lead_train) - INTERVAL 4 DAY
                THEN 'valid' ELSE 'train' END AS split,
           assignment_date, CAST(target AS DOUBLE) AS target
    FROM lead_train
    UNION ALL
    SELECT 'test', assignment_date, NULL FROM lead_test
)
SELECT split, count(*) AS n_leads, min(assignment_date) AS first_date,
       max(assignment_date) AS last_date, avg(target) AS positive_rate
FROM tagged GROUP BY split
