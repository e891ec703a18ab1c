WITH leads AS (
    SELECT lead_id, target, assignment_ts,
           assignment_date >= (SELECT max(assignment_date) FROM lead_train) - 4 AS late
    FROM lead_train
),
history AS (
    SELECT DISTINCT e.lead_id, ctx_seq, CAST(CAST(src_slot AS BIGINT) AS VARCHAR) AS slot, ctx_seq || '__' || event_type AS ctx_type
    FROM lead_events e JOIN leads l ON e.lead_id = l.lead_id AND e.event_ts < l.assignment_ts
),
seen AS (
    SELECT lead_id, 'ctx_seq' AS dimension, ctx_seq AS value FROM history
    UNION SELECT lead_id, 'src_slot', slot FROM history
    UNION SELECT lead_id, 'ctx_type', ctx_type FROM history
    UNION SELECT lead_id, 'all', 'all' FROM leads
)
SELECT dimension, value,
       count(*) FILTER (WHERE NOT late) AS early_leads, avg(target) FILTER (WHERE NOT late) AS early_rate,
       count(*) FILTER (WHERE late) AS late_leads, avg(target) FILTER (WHERE late) AS late_rate
FROM seen JOIN leads USING (lead_id)
WHERE value IS NOT NULL
GROUP BY ALL
