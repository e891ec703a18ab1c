WITH leads AS (
    SELECT * EXCLUDE (target) FROM lead_train
    UNION ALL BY NAME
    SELECT * FROM lead_test
)
SELECT lead_id, 7 AS window_days, round_even(seller_page_views_7d, 0) AS rounded,
       seller_page_views_7d - round_even(seller_page_views_7d, 0) AS remainder,
       abs(seller_page_views_7d - round_even(seller_page_views_7d, 0)) AS abs_remainder,
       CAST(NULL AS DOUBLE) AS increment
FROM leads
UNION ALL
SELECT lead_id, 14, round_even(seller_page_views_14d, 0),
       seller_page_views_14d - round_even(seller_page_views_14d, 0),
       abs(seller_page_views_14d - round_even(seller_page_views_14d, 0)),
       round_even(seller_page_views_14d, 0) - round_even(seller_page_views_7d, 0)
FROM leads
UNION ALL
SELECT lead_id, 30, round_even(seller_page_views_30d, 0),
       seller_page_views_30d - round_even(seller_page_views_30d, 0),
       abs(seller_page_views_30d - round_even(seller_page_views_30d, 0)),
       round_even(seller_page_views_30d, 0) - round_even(seller_page_views_14d, 0)
FROM leads
UNION ALL
SELECT lead_id, 90, NULL, NULL, NULL, seller_page_views_90d - round_even(seller_page_views_30d, 0)
FROM leads
