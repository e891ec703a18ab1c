SELECT lead_id, assignment_date,
       row_number() OVER (PARTITION BY assignment_date ORDER BY item_views_7d ASC NULLS FIRST, lead_id)
       / count(*) OVER (PARTITION BY assignment_date) AS rank_score
FROM lead_train
