SELECT approved_flag, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM credit_applicants WHERE approved_flag IS NOT NULL GROUP BY approved_flag
