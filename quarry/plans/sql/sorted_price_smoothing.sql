WITH offers AS (
    SELECT 'stores' AS source, store, _c0 AS row, name, price, CAST(NULL AS VARCHAR) AS maker
    FROM (UNPIVOT store_prices ON shop_1, shop_2, shop_3, shop_4, shop_5, shop_6, shop_7 INTO NAME store VALUE price)
    WHERE price IS NOT NULL
    UNION ALL
    SELECT chain, chain, _c0, name, TRY_CAST(NULLIF(regexp_extract(replace(regexp_replace(regexp_replace(price, '(\d)[ \x{00a0}]+(\d)', '\1\2', 'g'), '(\d)[ \x{00a0}]+(\d)', '\1\2', 'g'), ',', '.'), '\d+(?:\.\d+)?'), '') AS DOUBLE), maker
    FROM chain_prices WHERE TRY_CAST(NULLIF(regexp_extract(replace(regexp_replace(regexp_replace(price, '(\d)[ \x{00a0}]+(\d)', '\1\2', 'g'), '(\d)[ \x{00a0}]+(\d)', '\1\2', 'g'), ',', '.'), '\d+(?:\.\d+)?'), '') AS DOUBLE) IS NOT NULL
)
SELECT source, row_number() OVER (PARTITION BY source ORDER BY price, store, row) AS position, price,
       avg(price) OVER (PARTITION BY source ORDER BY price, store, row ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS smoothed
FROM offers
