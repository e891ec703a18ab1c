WITH ids AS (
    SELECT lead_id FROM lead_train
    UNION ALL
    SELECT lead_id FROM lead_test
)
SELECT (SELECT count(*) FROM lead_train) AS n_train,
       (SELECT count(*) FROM lead_test) AS n_test,
       count(*) AS n_distinct,
       count(*) FILTER (WHERE c > 1) AS n_repeated
FROM (SELECT lead_id, count(*) AS c FROM ids GROUP BY lead_id)
