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
agg AS (
    SELECT lead_id, count(*) AS ev_count,
           count(DISTINCT event_type) AS ev_type_nunique,
           count(DISTINCT event_day) AS ev_active_days,
           count(DISTINCT src_slot) AS ev_src_nunique,
           count(DISTINCT ctx_seq) AS ev_ctx_nunique,
           min(age_days) AS ev_age_min_days, avg(age_days) AS ev_age_mean_days,
           max(age_days) AS ev_age_max_days,
           avg(item_price_log) AS ev_price_mean, stddev_samp(item_price_log) AS ev_price_std,
           min(item_price_log) AS ev_price_min, max(item_price_log) AS ev_price_max,
           avg(src_slot) AS ev_src_mean, stddev_samp(src_slot) AS ev_src_std,
           min(src_slot) AS ev_src_min, max(src_slot) AS ev_src_max
    FROM history GROUP BY lead_id
)
SELECT l.lead_id,
       coalesce(ev_count, 0) AS ev_count, coalesce(ev_type_nunique, 0) AS ev_type_nunique,
       coalesce(ev_active_days, 0) AS ev_active_days, coalesce(ev_src_nunique, 0) AS ev_src_nunique,
       coalesce(ev_ctx_nunique, 0) AS ev_ctx_nunique,
       ev_age_min_days, ev_age_mean_days, ev_age_max_days,
       ev_age_max_days - ev_age_min_days AS ev_span_days,
       ev_price_mean, ev_price_std, ev_price_min, ev_price_max,
       ev_src_mean, ev_src_std, ev_src_min, ev_src_max
FROM leads l LEFT JOIN agg a ON a.lead_id = l.lead_id
