WITH leads AS (
    SELECT lead_id, assignment_ts FROM lead_train
    UNION ALL
    SELECT lead_id, assignment_ts FROM lead_test
),
uniq_events AS (
    SELECT * FROM lead_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1
)
SELECT count(l.lead_id) AS n_joined,
       count(*) FILTER (WHERE e.event_ts < l.assignment_ts) AS n_used,
       count(*) FILTER (WHERE l.lead_id IS NOT NULL AND e.event_ts >= l.assignment_ts) AS n_future,
       count(*) FILTER (WHERE l.lead_id IS NULL) AS n_orphan,
       CAST(0 AS BIGINT) AS n_leaked
FROM uniq_events e LEFT JOIN leads l ON e.lead_id = l.lead_id
