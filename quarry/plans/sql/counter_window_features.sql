WITH leads AS (
    SELECT * EXCLUDE (target) FROM lead_train
    UNION ALL BY NAME
    SELECT * FROM lead_test
)
SELECT lead_id, 'item_views' AS family,
       item_views_3d - item_views_1d AS inc_3, item_views_7d - item_views_3d AS inc_7, item_views_14d - item_views_7d AS inc_14,
       item_views_30d - item_views_14d AS inc_30, item_views_90d - item_views_30d AS inc_90,
       item_views_1d / NULLIF(item_views_7d + 1, 0) AS ratio_1_7, item_views_7d / NULLIF(item_views_30d + 1, 0) AS ratio_7_30
FROM leads
UNION ALL
SELECT lead_id, 'item_favorites' AS family,
       item_favorites_3d - item_favorites_1d AS inc_3, item_favorites_7d - item_favorites_3d AS inc_7, item_favorites_14d - item_favorites_7d AS inc_14,
       item_favorites_30d - item_favorites_14d AS inc_30, item_favorites_90d - item_favorites_30d AS inc_90,
       item_favorites_1d / NULLIF(item_favorites_7d + 1, 0) AS ratio_1_7, item_favorites_7d / NULLIF(item_favorites_30d + 1, 0) AS ratio_7_30
FROM leads
UNION ALL
SELECT lead_id, 'user_contacts' AS family,
       user_contacts_3d - user_contacts_1d AS inc_3, user_contacts_7d - user_contacts_3d AS inc_7, user_contacts_14d - user_contacts_7d AS inc_14,
       user_contacts_30d - user_contacts_14d AS inc_30, user_contacts_90d - user_contacts_30d AS inc_90,
       user_contacts_1d / NULLIF(user_contacts_7d + 1, 0) AS ratio_1_7, user_contacts_7d / NULLIF(user_contacts_30d + 1, 0) AS ratio_7_30
FROM leads
UNION ALL
SELECT lead_id, 'chat_opens' AS family,
       chat_opens_3d - chat_opens_1d AS inc_3, chat_opens_7d - chat_opens_3d AS inc_7, chat_opens_14d - chat_opens_7d AS inc_14,
       chat_opens_30d - chat_opens_14d AS inc_30, chat_opens_90d - chat_opens_30d AS inc_90,
       chat_opens_1d / NULLIF(chat_opens_7d + 1, 0) AS ratio_1_7, chat_opens_7d / NULLIF(chat_opens_30d + 1, 0) AS ratio_7_30
FROM leads
UNION ALL
SELECT lead_id, 'call_clicks' AS family,
       call_clicks_3d - call_clicks_1d AS inc_3, call_clicks_7d - call_clicks_3d AS inc_7, call_clicks_14d - call_clicks_7d AS inc_14,
       call_clicks_30d - call_clicks_14d AS inc_30, call_clicks_90d - call_clicks_30d AS inc_90,
       call_clicks_1d / NULLIF(call_clicks_7d + 1, 0) AS ratio_1_7, call_clicks_7d / NULLIF(call_clicks_30d + 1, 0) AS ratio_7_30
FROM leads
UNION ALL
SELECT lead_id, 'leadgen_prev_assigned' AS family,
       leadgen_prev_assigned_3d - leadgen_prev_assigned_1d AS inc_3, leadgen_prev_assigned_7d - leadgen_prev_assigned_3d AS inc_7, leadgen_prev_assigned_14d - leadgen_prev_assigned_7d AS inc_14,
       leadgen_prev_assigned_30d - leadgen_prev_assigned_14d AS inc_30, leadgen_prev_assigned_90d - leadgen_prev_assigned_30d AS inc_90,
       leadgen_prev_assigned_1d / NULLIF(leadgen_prev_assigned_7d + 1, 0) AS ratio_1_7, leadgen_prev_assigned_7d / NULLIF(leadgen_prev_assigned_30d + 1, 0) AS ratio_7_30
FROM leads
UNION ALL
SELECT lead_id, 'leadgen_prev_answered' AS family,
       leadgen_prev_answered_3d - leadgen_prev_answered_1d AS inc_3, leadgen_prev_answered_7d - leadgen_prev_answered_3d AS inc_7, leadgen_prev_answered_14d - leadgen_prev_answered_7d AS inc_14,
       leadgen_prev_answered_30d - leadgen_prev_answered_14d AS inc_30, leadgen_prev_answered_90d - leadgen_prev_answered_30d AS inc_90,
       leadgen_prev_answered_1d / NULLIF(leadgen_prev_answered_7d + 1, 0) AS ratio_1_7, leadgen_prev_answered_7d / NULLIF(leadgen_prev_answered_30d + 1, 0) AS ratio_7_30
FROM leads
UNION ALL
SELECT lead_id, 'leadgen_prev_positive' AS family,
       leadgen_prev_positive_3d - leadgen_prev_positive_1d AS inc_3, leadgen_prev_positive_7d - leadgen_prev_positive_3d AS inc_7, leadgen_prev_positive_14d - leadgen_prev_positive_7d AS inc_14,
       leadgen_prev_positive_30d - leadgen_prev_positive_14d AS inc_30, leadgen_prev_positive_90d - leadgen_prev_positive_30d AS inc_90,
       leadgen_prev_positive_1d / NULLIF(leadgen_prev_positive_7d + 1, 0) AS ratio_1_7, leadgen_prev_positive_7d / NULLIF(leadgen_prev_positive_30d + 1, 0) AS ratio_7_30
FROM leads
UNION ALL
SELECT lead_id, 'seller_page_views' AS family,
       seller_page_views_3d - seller_page_views_1d AS inc_3, seller_page_views_7d - seller_page_views_3d AS inc_7, seller_page_views_14d - seller_page_views_7d AS inc_14,
       seller_page_views_30d - seller_page_views_14d AS inc_30, seller_page_views_90d - seller_page_views_30d AS inc_90,
       seller_page_views_1d / NULLIF(seller_page_views_7d + 1, 0) AS ratio_1_7, seller_page_views_7d / NULLIF(seller_page_views_30d + 1, 0) AS ratio_7_30
FROM leads
