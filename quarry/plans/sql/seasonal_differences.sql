WITH parsed AS (
    SELECT series_id, CAST(try_strptime(month, '%d.%m.%Y') AS DATE) AS month, value FROM wage_series
),
good AS (SELECT DISTINCT series_id, month, value FROM parsed WHERE month IS NOT NULL),
panel AS (
    SELECT * FROM good
    WHERE (series_id, month) IN (SELECT (series_id, month) FROM good GROUP BY ALL HAVING count(*) = 1)
)
, d AS (
    SELECT p.series_id, p.month, p.value, p.value - a.value AS d1, p.value - b.value AS d12
    FROM panel p
    LEFT JOIN panel a ON a.series_id = p.series_id AND a.month = p.month - INTERVAL 1 MONTH
    LEFT JOIN panel b ON b.series_id = p.series_id AND b.month = p.month - INTERVAL 12 MONTH
)
SELECT d.series_id, d.month, d.value, d.d1, d.d12, d.d12 - e.d12 AS d12_1
FROM d LEFT JOIN d e ON e.series_id = d.series_id AND e.month = d.month - INTERVAL 1 MONTH
