WITH uniq_events AS (
    SELECT * FROM lead_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1
),
history AS (
    SELECT e.* FROM uniq_events e
    JOIN lead_test l ON e.lead_id = l.lead_id AND e.event_ts < l.assignment_ts
),
flags AS (
    SELECT lead_id,
           bool_or(coalesce(ctx_seq = 'c03' OR (ctx_seq IN ('c05', 'c07')
                   AND event_type IN ('item_view', 'search', 'favorite')), FALSE)) AS promoted,
           bool_or(coalesce(src_slot IN (24, 25), FALSE)) AS demoted,
           bool_or(coalesce(ctx_seq IN ('c05', 'c07') AND event_type = 'chat_open', FALSE)) AS pen_chat,
           bool_or(coalesce(ctx_seq IN ('c05', 'c07') AND event_type = 'call_click', FALSE)) AS pen_call
    FROM history GROUP BY lead_id
),
base AS (
    SELECT t.lead_id, t.assignment_date,
           row_number() OVER (PARTITION BY assignment_date ORDER BY item_views_7d ASC NULLS FIRST, t.lead_id)
           / count(*) OVER (PARTITION BY assignment_date) AS s,
           coalesce(f.promoted, FALSE) AS promoted, coalesce(f.demoted, FALSE) AS demoted,
           coalesce(f.pen_chat, FALSE) AS pen_chat, coalesce(f.pen_call, FALSE) AS pen_call
    FROM lead_test t LEFT JOIN flags f ON f.lead_id = t.lead_id
),
pen AS (
    SELECT *, s - CASE WHEN pen_chat THEN 0.03 ELSE 0 END - CASE WHEN pen_call THEN 0.02 ELSE 0 END AS p
    FROM base
),
promo AS (
    SELECT *, CASE WHEN promoted THEN 2 + 0.001 * p ELSE p END AS v FROM pen
),
adj AS (
    SELECT *, CASE WHEN demoted THEN -1 + 0.001 * v ELSE v END AS adjusted FROM promo
)
SELECT lead_id, assignment_date, promoted, demoted, adjusted,
       row_number() OVER (PARTITION BY assignment_date ORDER BY adjusted ASC NULLS FIRST, lead_id)
       / count(*) OVER (PARTITION BY assignment_date) AS final_score
FROM adj
