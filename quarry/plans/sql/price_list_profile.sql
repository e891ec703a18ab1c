SELECT 'store_prices' AS table_name, '_c0' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "_c0" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM store_prices
UNION ALL
SELECT 'store_prices' AS table_name, 'name' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "name" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM store_prices
UNION ALL
SELECT 'store_prices' AS table_name, 'shop_1' AS column_name, 'double' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "shop_1" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM store_prices
UNION ALL
SELECT 'store_prices' AS table_name, 'shop_2' AS column_name, 'double' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "shop_2" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM store_prices
UNION ALL
SELECT 'store_prices' AS table_name, 'shop_3' AS column_name, 'double' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "shop_3" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM store_prices
UNION ALL
SELECT 'store_prices' AS table_name, 'shop_4' AS column_name, 'double' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "shop_4" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM store_prices
UNION ALL
SELECT 'store_prices' AS table_name, 'shop_5' AS column_name, 'double' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "shop_5" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM store_prices
UNION ALL
SELECT 'store_prices' AS table_name, 'shop_6' AS column_name, 'double' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "shop_6" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM store_prices
UNION ALL
SELECT 'store_prices' AS table_name, 'shop_7' AS column_name, 'double' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "shop_7" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM store_prices
UNION ALL
SELECT 'store_prices', NULL, NULL, count(*), count(*) FILTER (WHERE "_c0" IS NULL) + count(*) FILTER (WHERE "name" IS NULL) + count(*) FILTER (WHERE "shop_1" IS NULL) + count(*) FILTER (WHERE "shop_2" IS NULL) + count(*) FILTER (WHERE "shop_3" IS NULL) + count(*) FILTER (WHERE "shop_4" IS NULL) + count(*) FILTER (WHERE "shop_5" IS NULL) + count(*) FILTER (WHERE "shop_6" IS NULL) + count(*) FILTER (WHERE "shop_7" IS NULL), count(*) - (SELECT count(*) FROM (SELECT "name", "shop_1", "shop_2", "shop_3", "shop_4", "shop_5", "shop_6", "shop_7" FROM store_prices GROUP BY ALL)) FROM store_prices
UNION ALL
SELECT 'chain_prices' AS table_name, '_c0' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "_c0" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM chain_prices
UNION ALL
SELECT 'chain_prices' AS table_name, 'chain' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "chain" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM chain_prices
UNION ALL
SELECT 'chain_prices' AS table_name, 'name' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "name" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM chain_prices
UNION ALL
SELECT 'chain_prices' AS table_name, 'price' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "price" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM chain_prices
UNION ALL
SELECT 'chain_prices' AS table_name, 'maker' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE "maker" IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_duplicates FROM chain_prices
UNION ALL
SELECT 'chain_prices', NULL, NULL, count(*), count(*) FILTER (WHERE "_c0" IS NULL) + count(*) FILTER (WHERE "chain" IS NULL) + count(*) FILTER (WHERE "name" IS NULL) + count(*) FILTER (WHERE "price" IS NULL) + count(*) FILTER (WHERE "maker" IS NULL), count(*) - (SELECT count(*) FROM (SELECT "chain", "name", "price", "maker" FROM chain_prices GROUP BY ALL)) FROM chain_prices
