WITH b AS (
    SELECT prospect_id, approved_flag, credit_score, CASE WHEN credit_score >= 700 THEN 'P1' WHEN credit_score >= 670 THEN 'P2'
                WHEN credit_score >= 640 THEN 'P3' ELSE 'P4' END AS predicted
    FROM credit_applicants WHERE approved_flag IS NOT NULL AND credit_score IS NOT NULL
)
, labels AS (SELECT approved_flag AS label FROM b UNION SELECT predicted FROM b),
per AS (
    SELECT l.label,
           (SELECT count(*) FROM b WHERE approved_flag = l.label AND predicted = l.label) AS tp,
           (SELECT count(*) FROM b WHERE predicted = l.label) AS n_pred,
           (SELECT count(*) FROM b WHERE approved_flag = l.label) AS support
    FROM labels l
),
pr AS (
    SELECT label, support, tp,
           coalesce(tp / NULLIF(CAST(n_pred AS DOUBLE), 0), 0.0) AS precision,
           coalesce(tp / NULLIF(CAST(support AS DOUBLE), 0), 0.0) AS recall
    FROM per
),
f AS (SELECT *, coalesce(2 * precision * recall / NULLIF(precision + recall, 0), 0.0) AS f1 FROM pr)
SELECT label, precision, recall, f1, support FROM f
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support) FROM f
UNION ALL
SELECT 'accuracy', NULL, NULL, sum(tp) / CAST(sum(support) AS DOUBLE), sum(support) FROM f
