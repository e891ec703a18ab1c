WITH e AS (
    SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS v
    FROM embeddings WHERE label IS NOT NULL AND embedding IS NOT NULL
),
common AS (SELECT len(v) AS d, count(*) AS n FROM e GROUP BY 1 ORDER BY n DESC, d LIMIT 1),
kept AS (
    SELECT * FROM e
    WHERE len(v) = (SELECT d FROM common) AND NOT list_bool_or(list_transform(v, lambda x: x IS NULL))
)
, ex AS (SELECT label, unnest(v) AS x, unnest(range(0, len(v))) AS dimension FROM kept)
SELECT label, CAST(dimension AS INTEGER) AS dimension, avg(x) AS mean,
       (SELECT count(*) FROM kept k WHERE k.label = ex.label) AS n
FROM ex GROUP BY label, dimension
