WITH leads AS (
    SELECT lead_id, assignment_ts FROM lead_train
    UNION ALL
    SELECT lead_id, assignment_ts FROM lead_test
),
uniq_events AS (
    SELECT * FROM lead_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1
),
f AS (
    SELECT e.lead_id,
           count(*) FILTER (WHERE e.event_ts < l.assignment_ts) AS n_history,
           max(e.event_ts) FILTER (WHERE e.event_ts < l.assignment_ts) AS last_event_ts,
           count(*) FILTER (WHERE e.event_ts < l.assignment_ts AND event_type = 'call_click') AS n_call_click,
           count(*) FILTER (WHERE e.event_ts < l.assignment_ts AND event_type = 'chat_open') AS n_chat_open,
           count(*) FILTER (WHERE e.event_ts >= l.assignment_ts) AS n_future
    FROM uniq_events e JOIN leads l ON l.lead_id = e.lead_id
    GROUP BY e.lead_id
)
SELECT l.lead_id, coalesce(n_history, 0) AS n_history, last_event_ts, coalesce(n_call_click, 0) AS n_call_click,
       coalesce(n_chat_open, 0) AS n_chat_open, coalesce(n_future, 0) AS n_future
FROM leads l LEFT JOIN f ON f.lead_id = l.lead_id
