WITH leads AS (
    SELECT * EXCLUDE (target) FROM lead_train
    UNION ALL BY NAME
    SELECT * FROM lead_test
)
SELECT lead_id, 'favorites_per_view' AS funnel, 1 AS window_days, item_favorites_1d / NULLIF(item_views_1d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'favorites_per_view' AS funnel, 3 AS window_days, item_favorites_3d / NULLIF(item_views_3d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'favorites_per_view' AS funnel, 7 AS window_days, item_favorites_7d / NULLIF(item_views_7d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'favorites_per_view' AS funnel, 14 AS window_days, item_favorites_14d / NULLIF(item_views_14d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'favorites_per_view' AS funnel, 30 AS window_days, item_favorites_30d / NULLIF(item_views_30d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'favorites_per_view' AS funnel, 90 AS window_days, item_favorites_90d / NULLIF(item_views_90d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'contacts_per_view' AS funnel, 1 AS window_days, user_contacts_1d / NULLIF(item_views_1d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'contacts_per_view' AS funnel, 3 AS window_days, user_contacts_3d / NULLIF(item_views_3d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'contacts_per_view' AS funnel, 7 AS window_days, user_contacts_7d / NULLIF(item_views_7d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'contacts_per_view' AS funnel, 14 AS window_days, user_contacts_14d / NULLIF(item_views_14d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'contacts_per_view' AS funnel, 30 AS window_days, user_contacts_30d / NULLIF(item_views_30d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'contacts_per_view' AS funnel, 90 AS window_days, user_contacts_90d / NULLIF(item_views_90d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'chats_per_view' AS funnel, 1 AS window_days, chat_opens_1d / NULLIF(item_views_1d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'chats_per_view' AS funnel, 3 AS window_days, chat_opens_3d / NULLIF(item_views_3d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'chats_per_view' AS funnel, 7 AS window_days, chat_opens_7d / NULLIF(item_views_7d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'chats_per_view' AS funnel, 14 AS window_days, chat_opens_14d / NULLIF(item_views_14d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'chats_per_view' AS funnel, 30 AS window_days, chat_opens_30d / NULLIF(item_views_30d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'chats_per_view' AS funnel, 90 AS window_days, chat_opens_90d / NULLIF(item_views_90d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'calls_per_view' AS funnel, 1 AS window_days, call_clicks_1d / NULLIF(item_views_1d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'calls_per_view' AS funnel, 3 AS window_days, call_clicks_3d / NULLIF(item_views_3d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'calls_per_view' AS funnel, 7 AS window_days, call_clicks_7d / NULLIF(item_views_7d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'calls_per_view' AS funnel, 14 AS window_days, call_clicks_14d / NULLIF(item_views_14d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'calls_per_view' AS funnel, 30 AS window_days, call_clicks_30d / NULLIF(item_views_30d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'calls_per_view' AS funnel, 90 AS window_days, call_clicks_90d / NULLIF(item_views_90d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'answered_per_assigned' AS funnel, 1 AS window_days, leadgen_prev_answered_1d / NULLIF(leadgen_prev_assigned_1d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'answered_per_assigned' AS funnel, 3 AS window_days, leadgen_prev_answered_3d / NULLIF(leadgen_prev_assigned_3d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'answered_per_assigned' AS funnel, 7 AS window_days, leadgen_prev_answered_7d / NULLIF(leadgen_prev_assigned_7d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'answered_per_assigned' AS funnel, 14 AS window_days, leadgen_prev_answered_14d / NULLIF(leadgen_prev_assigned_14d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'answered_per_assigned' AS funnel, 30 AS window_days, leadgen_prev_answered_30d / NULLIF(leadgen_prev_assigned_30d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'answered_per_assigned' AS funnel, 90 AS window_days, leadgen_prev_answered_90d / NULLIF(leadgen_prev_assigned_90d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'positive_per_assigned' AS funnel, 1 AS window_days, leadgen_prev_positive_1d / NULLIF(leadgen_prev_assigned_1d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'positive_per_assigned' AS funnel, 3 AS window_days, leadgen_prev_positive_3d / NULLIF(leadgen_prev_assigned_3d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'positive_per_assigned' AS funnel, 7 AS window_days, leadgen_prev_positive_7d / NULLIF(leadgen_prev_assigned_7d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'positive_per_assigned' AS funnel, 14 AS window_days, leadgen_prev_positive_14d / NULLIF(leadgen_prev_assigned_14d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'positive_per_assigned' AS funnel, 30 AS window_days, leadgen_prev_positive_30d / NULLIF(leadgen_prev_assigned_30d + 1, 0) AS rate FROM leads
UNION ALL
SELECT lead_id, 'positive_per_assigned' AS funnel, 90 AS window_days, leadgen_prev_positive_90d / NULLIF(leadgen_prev_assigned_90d + 1, 0) AS rate FROM leads
