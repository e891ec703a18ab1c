WITH offers AS (
    SELECT 'stores' AS source, store, _c0 AS row, name, price, CAST(NULL AS VARCHAR) AS maker
    FROM (UNPIVOT store_prices ON shop_1, shop_2, shop_3, shop_4, shop_5, shop_6, shop_7 INTO NAME store VALUE price)
    WHERE price IS NOT NULL
    UNION ALL
    SELECT chain, chain, _c0, name, TRY_CAST(NULLIF(regexp_extract(replace(regexp_replace(regexp_replace(price, '(\d)[ \x{00a0}]+(\d)', '\1\2', 'g'), '(\d)[ \x{00a0}]+(\d)', '\1\2', 'g'), ',', '.'), '\d+(?:\.\d+)?'), '') AS DOUBLE), maker
    FROM chain_prices WHERE TRY_CAST(NULLIF(regexp_extract(replace(regexp_replace(regexp_replace(price, '(\d)[ \x{00a0}]+(\d)', '\1\2', 'g'), '(\d)[ \x{00a0}]+(\d)', '\1\2', 'g'), ',', '.'), '\d+(?:\.\d+)?'), '') AS DOUBLE) IS NOT NULL
),
q AS (
    SELECT source, count(*) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
           quantile_cont(price, 0.75) AS q3
    FROM offers GROUP BY source
),
w AS (
    SELECT o.source, min(price) FILTER (WHERE price >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
           max(price) FILTER (WHERE price <= q3 + 1.5 * (q3 - q1)) AS whisker_high
    FROM offers o JOIN q USING (source) GROUP BY o.source
)
SELECT q.source, n, q1, median, q3, whisker_low, whisker_high,
       (SELECT count(*) FROM offers o WHERE o.source = q.source AND (o.price < w.whisker_low OR o.price > w.whisker_high)) AS n_outliers
FROM q JOIN w USING (source)
