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
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY event_ts DESC, event_id DESC) AS rn
    FROM history
)
SELECT lead_id, CAST(rn AS INTEGER) AS position, event_type, ctx_seq, src_slot,
       event_type || '__' || ctx_seq AS token
FROM ranked WHERE rn <= 3
