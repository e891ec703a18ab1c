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
),
kept AS (
    SELECT * FROM long_history
    WHERE value IS NOT NULL
),
ordered AS (
    SELECT *,
           lag(event_ts) OVER (PARTITION BY lead_id ORDER BY event_ts, event_id) AS prev_ts,
           row_number() OVER (PARTITION BY lead_id ORDER BY event_ts DESC, event_id DESC) AS rn
    FROM history
),
gaps AS (
    SELECT lead_id, avg(g) AS gap_mean, stddev_samp(g) AS gap_std, min(g) AS gap_min, max(g) AS gap_max
    FROM (SELECT lead_id, (epoch_us(event_ts) - epoch_us(prev_ts)) / 3600000000.0 AS g
          FROM ordered WHERE prev_ts IS NOT NULL)
    GROUP BY lead_id
),
peak AS (
    SELECT lead_id, max(c) AS peak_day_events
    FROM (SELECT lead_id, event_day, count(*) AS c FROM history GROUP BY ALL)
    GROUP BY lead_id
),
trans AS (
    SELECT lead_id,
           max(event_type) FILTER (WHERE rn = 2) || '__' || max(event_type) FILTER (WHERE rn = 1) AS type_transition,
           max(ctx_seq) FILTER (WHERE rn = 2) || '__' || max(ctx_seq) FILTER (WHERE rn = 1) AS ctx_transition
    FROM ordered WHERE rn <= 2 GROUP BY lead_id
),
ent AS (
    SELECT lead_id,
           max(h) FILTER (WHERE dimension = 'event_type') AS type_entropy,
           max(h) FILTER (WHERE dimension = 'ctx_seq') AS ctx_entropy,
           max(h) FILTER (WHERE dimension = 'src_slot') AS src_entropy
    FROM (SELECT lead_id, dimension, ln(sum(c)) - sum(c * ln(c)) / sum(c) AS h
          FROM (SELECT lead_id, dimension, value, count(*) AS c FROM kept GROUP BY ALL)
          GROUP BY ALL)
    GROUP BY lead_id
),
priced AS (
    SELECT lead_id, item_price_log AS p, lead_price,
           row_number() OVER (PARTITION BY lead_id ORDER BY event_ts DESC, event_id DESC) AS rl,
           row_number() OVER (PARTITION BY lead_id ORDER BY event_ts, event_id) AS rf
    FROM history WHERE item_price_log IS NOT NULL
),
drift AS (
    SELECT lead_id,
           max(p) FILTER (WHERE rl = 1) - max(p) FILTER (WHERE rf = 1) AS price_drift,
           max(p) FILTER (WHERE rl = 1) - max(lead_price) AS anchor_drift
    FROM priced GROUP BY lead_id
)
SELECT l.lead_id, gap_mean, gap_std, gap_min, gap_max, peak_day_events,
       type_transition, ctx_transition, type_entropy, ctx_entropy, src_entropy,
       price_drift, anchor_drift
FROM leads l
LEFT JOIN gaps USING (lead_id) LEFT JOIN peak USING (lead_id) LEFT JOIN trans USING (lead_id)
LEFT JOIN ent USING (lead_id) LEFT JOIN drift USING (lead_id)
