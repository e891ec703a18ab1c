SELECT CAST(row_number() OVER (ORDER BY n DESC, maker) AS INTEGER) AS rank, maker, n
FROM (SELECT maker, count(*) AS n FROM chain_prices WHERE maker IS NOT NULL GROUP BY maker)
ORDER BY n DESC, maker LIMIT 15
