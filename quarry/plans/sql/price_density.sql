WITH offers AS (
    SELECT 'stores' AS source, store, _c0 AS row, name, price, CAST(NULL AS VARCHAR) AS maker
    FROM (UNPIVOT store_prices ON shop_1, shop_2, shop_3, shop_4, shop_5, shop_6, shop_7 INTO NAME store VALUE price)
    WHERE price IS NOT NULL
    UNION ALL
    SELECT chain, chain, _c0, name, TRY_CAST(NULLIF(regexp_extract(replace(regexp_replace(regexp_replace(price, '(\d)[ \x{00a0}]+(\d)', '\1\2', 'g'), '(\d)[ \x{00a0}]+(\d)', '\1\2', 'g'), ',', '.'), '\d+(?:\.\d+)?'), '') AS DOUBLE), maker
    FROM chain_prices WHERE TRY_CAST(NULLIF(regexp_extract(replace(regexp_replace(regexp_replace(price, '(\d)[ \x{00a0}]+(\d)', '\1\2', 'g'), '(\d)[ \x{00a0}]+(\d)', '\1\2', 'g'), ',', '.'), '\d+(?:\.\d+)?'), '') AS DOUBLE) IS NOT NULL
),
s AS (
    SELECT source, count(*) AS n, stddev_samp(price) AS sd, min(price) AS mn, max(price) AS mx,
           stddev_samp(price) * pow(count(*), -0.2) AS h
    FROM offers GROUP BY source HAVING count(*) >= 2 AND stddev_samp(price) > 0
),
grid AS (
    SELECT source, n, h, CAST(unnest(range(1, 201)) AS INTEGER) AS point, mn - 3 * h AS lo, mx + 3 * h AS hi FROM s
),
g AS (SELECT *, lo + (point - 1) * (hi - lo) / 199 AS x FROM grid)
SELECT g.source, g.point, g.x,
       sum(exp(-((g.x - o.price) / g.h) * ((g.x - o.price) / g.h) / 2)) / g.n / (g.h * sqrt(2 * pi())) AS density
FROM g JOIN offers o ON o.source = g.source
GROUP BY g.source, g.point, g.x, g.n, g.h
