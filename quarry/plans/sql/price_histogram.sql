WITH offers AS (
    SELECT 'stores' AS source, store, _c0 AS row, name, price, CAST(NULL AS VARCHAR) AS maker
    FROM (UNPIVOT store_prices ON shop_1, shop_2, shop_3, shop_4, shop_5, shop_6, shop_7 INTO NAME store VALUE price)
    WHERE price IS NOT NULL
    UNION ALL
    SELECT chain, chain, _c0, name, TRY_CAST(NULLIF(regexp_extract(replace(regexp_replace(regexp_replace(price, '(\d)[ \x{00a0}]+(\d)', '\1\2', 'g'), '(\d)[ \x{00a0}]+(\d)', '\1\2', 'g'), ',', '.'), '\d+(?:\.\d+)?'), '') AS DOUBLE), maker
    FROM chain_prices WHERE TRY_CAST(NULLIF(regexp_extract(replace(regexp_replace(regexp_replace(price, '(\d)[ \x{00a0}]+(\d)', '\1\2', 'g'), '(\d)[ \x{00a0}]+(\d)', '\1\2', 'g'), ',', '.'), '\d+(?:\.\d+)?'), '') AS DOUBLE) IS NOT NULL
),
r AS (SELECT min(price) AS lo, max(price) AS hi, (max(price) - min(price)) / 35 AS w FROM offers),
b AS (
    SELECT source, CASE WHEN w > 0 THEN least(CAST(floor((price - lo) / w) AS INTEGER) + 1, 35) ELSE 1 END AS bin
    FROM offers, r
),
c AS (SELECT source, bin, count(*) AS n FROM b GROUP BY ALL),
grid AS (SELECT source, CAST(unnest(range(1, 36)) AS INTEGER) AS bin FROM (SELECT DISTINCT source FROM offers))
SELECT g.source, g.bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper, coalesce(c.n, 0) AS n
FROM grid g CROSS JOIN r LEFT JOIN c ON c.source = g.source AND c.bin = g.bin
