SELECT lead_id,
       0.5 * row_number() OVER (PARTITION BY assignment_date ORDER BY item_views_7d ASC NULLS FIRST, lead_id)
           / count(*) OVER (PARTITION BY assignment_date)
       + 0.3 * row_number() OVER (PARTITION BY assignment_date ORDER BY call_clicks_30d ASC NULLS FIRST, lead_id)
           / count(*) OVER (PARTITION BY assignment_date)
       + 0.2 * row_number() OVER (PARTITION BY assignment_date ORDER BY user_contacts_14d ASC NULLS FIRST, lead_id)
           / count(*) OVER (PARTITION BY assignment_date) AS blend
FROM lead_train
