WITH leads AS (
    SELECT * EXCLUDE (target) FROM lead_train
    UNION ALL BY NAME
    SELECT * FROM lead_test
)
SELECT lead_id, CAST(minute(assignment_ts) AS INTEGER) AS minute,
       sin(2 * pi() * hour(assignment_ts) / 24) AS hour_sin,
       cos(2 * pi() * hour(assignment_ts) / 24) AS hour_cos
FROM leads
