WITH entries AS (
    SELECT recipe_id, unnest(ingredients) AS e FROM recipes
),
terms AS (
    SELECT DISTINCT recipe_id, unnest(regexp_extract_all(regexp_replace(lower(trim(e)), '\s+', '_', 'g'),
                                                       '[\p{L}\p{N}_]{2,}')) AS term
    FROM entries WHERE e IS NOT NULL
)
SELECT (SELECT count(*) FROM recipes) AS n_docs,
       (SELECT count(DISTINCT cuisine) FROM recipes) AS n_labels,
       (SELECT count(DISTINCT term) FROM terms) AS vocab_size,
       (SELECT avg(CAST(len(ingredients) AS DOUBLE)) FROM recipes) AS mean_items,
       (SELECT count(*) FROM terms) / NULLIF(CAST((SELECT count(*) FROM recipes) * (SELECT count(DISTINCT term) FROM terms) AS DOUBLE), 0) AS density
