WITH parsed AS (
    SELECT series_id, CAST(try_strptime(month, '%d.%m.%Y') AS DATE) AS month, value FROM wage_series
),
good AS (SELECT DISTINCT series_id, month, value FROM parsed WHERE month IS NOT NULL),
panel AS (
    SELECT * FROM good
    WHERE (series_id, month) IN (SELECT (series_id, month) FROM good GROUP BY ALL HAVING count(*) = 1)
)
, span AS (
    SELECT series_id FROM panel GROUP BY series_id
    HAVING count(*) = count(value) AND count(*) >= 24
       AND count(*) = date_diff('month', min(month), max(month)) + 1
),
c AS (SELECT * FROM panel WHERE series_id IN (SELECT series_id FROM span)),
t AS (
    SELECT *, CASE WHEN count(value) OVER w13 = 13 THEN
           (sum(value) OVER w13 - 0.5 * (lag(value, 6) OVER w + lead(value, 6) OVER w)) / 12.0 END AS trend
    FROM c
    WINDOW w AS (PARTITION BY series_id ORDER BY month),
           w13 AS (PARTITION BY series_id ORDER BY month ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
),
e AS (
    SELECT series_id, month(month) AS moy, avg(value - trend) AS eff FROM t WHERE trend IS NOT NULL GROUP BY ALL
),
ec AS (SELECT series_id, moy, eff - avg(eff) OVER (PARTITION BY series_id) AS seasonal FROM e)
SELECT t.series_id, t.month, t.trend, ec.seasonal, t.value - t.trend - ec.seasonal AS resid
FROM t LEFT JOIN ec ON ec.series_id = t.series_id AND ec.moy = month(t.month)
