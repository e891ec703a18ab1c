WITH uniq_events AS (
    SELECT * FROM lead_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1
)
SELECT lead_id, CAST(event_ts AS DATE) AS day, count(*) AS n_events, count(DISTINCT event_type) AS n_types,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM uniq_events GROUP BY ALL
