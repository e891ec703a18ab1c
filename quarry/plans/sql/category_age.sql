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
long_history AS (
    SELECT lead_id, is_train, age_days, 'event_type' AS dimension, event_type AS value FROM history
    UNION ALL
    SELECT lead_id, is_train, age_days, 'ctx_seq' AS dimension, ctx_seq AS value FROM history
    UNION ALL
    SELECT lead_id, is_train, age_days, 'src_slot' AS dimension, CAST(CAST(src_slot AS BIGINT) AS VARCHAR) AS value FROM history
    UNION ALL
    SELECT lead_id, is_train, age_days, 'ctx_type' AS dimension, ctx_seq || '__' || event_type AS value FROM history
),
kept AS (
    SELECT * FROM long_history
    WHERE value IS NOT NULL
      AND (dimension, value) IN (SELECT (dimension, value) FROM long_history WHERE is_train AND value IS NOT NULL)
)
SELECT lead_id, dimension, value, min(age_days) AS min_age_days, avg(age_days) AS mean_age_days
FROM kept GROUP BY ALL
