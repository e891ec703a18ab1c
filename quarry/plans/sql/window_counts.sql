WITH leads AS (
    SELECT lead_id, user_id, assignment_ts, assignment_date, item_price_log AS lead_price,
           TRUE AS is_train
    FROM lead_train
    UNION ALL
    SELECT lead_id, user_id, assignment_ts, assignment_date, item_price_log, FALSE
    FROM lead_test
),
uniq_events AS (
    SELECT * FROM lead_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1
),
history AS (
    SELECT e.*, l.assignment_ts, l.assignment_date, l.lead_price, l.is_train,
           (epoch_us(l.assignment_ts) - epoch_us(e.event_ts)) / 86400000000.0 AS age_days,
           CAST(e.event_ts AS DATE) AS event_day
    FROM uniq_events e
    JOIN leads l ON e.lead_id = l.lead_id AND e.event_ts < l.assignment_ts
),
windows AS (SELECT CAST(unnest([0.25, 0.5, 1, 2, 3, 5, 7, 10, 14, 21, 30, 60, 90]) AS DOUBLE) AS window_days),
counts AS (
    SELECT h.lead_id, w.window_days, count(*) AS n
    FROM history h JOIN windows w ON h.age_days <= w.window_days
    GROUP BY ALL
)
SELECT l.lead_id, w.window_days, coalesce(c.n, 0) AS n_events
FROM leads l CROSS JOIN windows w
LEFT JOIN counts c ON c.lead_id = l.lead_id AND c.window_days = w.window_days
