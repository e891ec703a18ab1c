SELECT chain, _c0 AS row, price AS price_text, TRY_CAST(NULLIF(regexp_extract(replace(regexp_replace(regexp_replace(price, '(\d)[ \x{00a0}]+(\d)', '\1\2', 'g'), '(\d)[ \x{00a0}]+(\d)', '\1\2', 'g'), ',', '.'), '\d+(?:\.\d+)?'), '') AS DOUBLE) AS price FROM chain_prices
