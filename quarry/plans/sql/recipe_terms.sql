WITH entries AS (
    SELECT recipe_id, unnest(ingredients) AS e FROM recipes
),
terms AS (
    SELECT DISTINCT recipe_id, unnest(regexp_extract_all(regexp_replace(lower(trim(e)), '\s+', '_', 'g'),
                                                       '[\p{L}\p{N}_]{2,}')) AS term
    FROM entries WHERE e IS NOT NULL
)
SELECT recipe_id, term FROM terms
