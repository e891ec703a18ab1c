SELECT 'event_id' AS column_name, count(DISTINCT event_id) AS n_distinct, count(*) FILTER (WHERE event_id IS NULL) AS n_null FROM lead_events
UNION ALL
SELECT 'lead_id' AS column_name, count(DISTINCT lead_id) AS n_distinct, count(*) FILTER (WHERE lead_id IS NULL) AS n_null FROM lead_events
UNION ALL
SELECT 'event_ts' AS column_name, count(DISTINCT event_ts) AS n_distinct, count(*) FILTER (WHERE event_ts IS NULL) AS n_null FROM lead_events
UNION ALL
SELECT 'event_type' AS column_name, count(DISTINCT event_type) AS n_distinct, count(*) FILTER (WHERE event_type IS NULL) AS n_null FROM lead_events
UNION ALL
SELECT 'item_price_log' AS column_name, count(DISTINCT item_price_log) AS n_distinct, count(*) FILTER (WHERE item_price_log IS NULL) AS n_null FROM lead_events
UNION ALL
SELECT 'src_slot' AS column_name, count(DISTINCT src_slot) AS n_distinct, count(*) FILTER (WHERE src_slot IS NULL) AS n_null FROM lead_events
UNION ALL
SELECT 'ctx_seq' AS column_name, count(DISTINCT ctx_seq) AS n_distinct, count(*) FILTER (WHERE ctx_seq IS NULL) AS n_null FROM lead_events
