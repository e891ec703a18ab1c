WITH named AS (
    SELECT 'stores' AS source, _c0 AS row, name FROM store_prices
    UNION ALL
    SELECT chain, _c0, name FROM chain_prices
),
folded AS (
    SELECT *, replace(lower(name), 'ё', 'е') AS s FROM named
),
quant AS (
    SELECT *,
           regexp_replace(s, '\d+(?:[.,]\d+)?\s*(?:мкг|мг|мл|г|%)(?:[^a-zа-я]|$)', ' ', 'g') AS nodose,
           list_transform(regexp_extract_all(s, '\d+(?:[.,]\d+)?\s*(?:мкг|мг|мл|г|%)(?:[^a-zа-я]|$)'),
               lambda d: replace(regexp_extract(d, '^(\d+(?:[.,]\d+)?)', 1), ',', '.')
                    || regexp_extract(d, '^\d+(?:[.,]\d+)?\s*(мкг|мг|мл|г|%)', 1)) AS doses
    FROM folded
),
quant2 AS (
    SELECT *,
           list_transform(regexp_extract_all(nodose, '№\s*\d+|\d+(?:[.,]\d+)?\s*(?:штук|шт|таблеток|таб|капсул|капс|доз|пакетиков)(?:[^a-zа-я]|$)|\d+(?:[.,]\d+)?'),
               lambda m: replace(regexp_extract(m, '\d+(?:[.,]\d+)?'), ',', '.')) AS counts,
           list_filter(string_split(trim(regexp_replace(replace(lower(regexp_replace(nodose, '№\s*\d+|\d+(?:[.,]\d+)?\s*(?:штук|шт|таблеток|таб|капсул|капс|доз|пакетиков)(?:[^a-zа-я]|$)|\d+(?:[.,]\d+)?', ' ', 'g')), 'ё', 'е'), '[^\p{Cyrillic}\p{Latin}0-9]+', ' ', 'g')), ' '),
               lambda t: length(t) > 1 AND NOT list_contains(['таб', 'таблетки', 'таблетка', 'капс', 'капсулы', 'капсула', 'спрей', 'капли', 'мазь', 'крем', 'гель', 'раствор', 'сироп', 'суспензия', 'порошок', 'аэрозоль', 'ампулы', 'ампула', 'флакон', 'пакет', 'пакетик', 'доза', 'доз', 'штук', 'шт', 'пастилки', 'саше', 'пластырь', 'эмульсия', 'лиофилизат'], t)) AS words
    FROM quant
),
keyed AS (
    SELECT *, CASE WHEN name IS NULL THEN NULL ELSE
           array_to_string(list_sort(words), ' ') || ' | ' || array_to_string(list_sort(doses), ' ')
           || ' | ' || array_to_string(list_sort(counts), ' ') END AS product_key
    FROM quant2
)
SELECT source, row, doses, counts FROM keyed
