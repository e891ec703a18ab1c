WITH parsed AS (
    SELECT series_id, CAST(try_strptime(month, '%d.%m.%Y') AS DATE) AS month, value FROM wage_series
),
good AS (SELECT DISTINCT series_id, month, value FROM parsed WHERE month IS NOT NULL),
panel AS (
    SELECT * FROM good
    WHERE (series_id, month) IN (SELECT (series_id, month) FROM good GROUP BY ALL HAVING count(*) = 1)
)
SELECT series_id, month, value FROM panel
