WITH parsed AS (
    SELECT series_id, CAST(try_strptime(month, '%d.%m.%Y') AS DATE) AS month, value FROM wage_series
),
good AS (SELECT DISTINCT series_id, month, value FROM parsed WHERE month IS NOT NULL),
panel AS (
    SELECT * FROM good
    WHERE (series_id, month) IN (SELECT (series_id, month) FROM good GROUP BY ALL HAVING count(*) = 1)
)
, v AS (
    SELECT series_id, value, row_number() OVER (PARTITION BY series_id ORDER BY month) AS t,
           count(*) OVER (PARTITION BY series_id) AS n, avg(value) OVER (PARTITION BY series_id) AS m
    FROM panel WHERE value IS NOT NULL
),
lags AS (SELECT unnest(range(0, 49)) AS lag),
s AS (
    SELECT a.series_id, l.lag, a.n, sum((a.value - a.m) * (b.value - b.m)) AS s
    FROM v a JOIN lags l ON l.lag <= a.n - 1
    JOIN v b ON b.series_id = a.series_id AND b.t = a.t + l.lag
    GROUP BY ALL
),
r AS (
    SELECT s.series_id, s.lag, s.n, s.s / c0.s AS acf
    FROM s JOIN s c0 ON c0.series_id = s.series_id AND c0.lag = 0 WHERE c0.s > 0
)
SELECT series_id, CAST(lag AS INTEGER) AS lag, acf,
       CASE WHEN lag >= 1 THEN 1.96 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag > 0 THEN acf * acf END)
           OVER (PARTITION BY series_id ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END AS band
FROM r
