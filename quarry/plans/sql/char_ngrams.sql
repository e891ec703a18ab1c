WITH named AS (
    SELECT 'stores' AS source, _c0 AS row, name FROM store_prices
    UNION ALL
    SELECT chain, _c0, name FROM chain_prices
),
padded AS (SELECT source, row, name, ' ' || trim(regexp_replace(replace(lower(name), 'ё', 'е'), '[^\p{Cyrillic}\p{Latin}0-9]+', ' ', 'g')) || ' ' AS p FROM named)
SELECT source, row,
       CASE WHEN name IS NULL THEN NULL
            WHEN length(p) < 3 THEN [p]
            ELSE list_sort(list_distinct(list_transform(range(1, length(p) - 1), lambda i: substr(p, i, 3)))) END AS grams
FROM padded
