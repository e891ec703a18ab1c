WITH named AS (
    SELECT 'stores' AS source, _c0 AS row, name FROM store_prices
    UNION ALL
    SELECT chain, _c0, name FROM chain_prices
)
SELECT source, row, trim(regexp_replace(replace(lower(name), 'ё', 'е'), '[^\p{Cyrillic}\p{Latin}0-9]+', ' ', 'g')) AS norm_name FROM named
