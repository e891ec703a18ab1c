WITH b AS (
    SELECT prospect_id, approved_flag, credit_score, CASE WHEN credit_score >= 700 THEN 'P1' WHEN credit_score >= 670 THEN 'P2'
                WHEN credit_score >= 640 THEN 'P3' ELSE 'P4' END AS predicted
    FROM credit_applicants WHERE approved_flag IS NOT NULL AND credit_score IS NOT NULL
)
SELECT approved_flag AS actual, predicted, count(*) AS n FROM b GROUP BY ALL
