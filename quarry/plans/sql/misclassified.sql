SELECT prospect_id, approved_flag, predicted, credit_score
FROM (SELECT *, CASE WHEN credit_score IS NULL THEN NULL ELSE CASE WHEN credit_score >= 700 THEN 'P1' WHEN credit_score >= 670 THEN 'P2'
                WHEN credit_score >= 640 THEN 'P3' ELSE 'P4' END END AS predicted
      FROM credit_applicants WHERE approved_flag IS NOT NULL)
WHERE predicted IS DISTINCT FROM approved_flag
ORDER BY prospect_id LIMIT 12
