SELECT event_id, lead_id, event_ts, event_type, item_price_log, src_slot, ctx_seq
FROM lead_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1
