WITH leads AS (
    SELECT * EXCLUDE (target), TRUE AS is_train FROM lead_train
    UNION ALL BY NAME
    SELECT *, FALSE AS is_train FROM lead_test
),
numbers AS (
    FROM (SELECT lead_id, is_train, item_price_log, COLUMNS('_[0-9]+d$') FROM leads)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (lead_id, is_train))))
),
medians AS (
    SELECT feature, coalesce(median(x), 0) AS med, avg(CAST(x IS NULL AS INT)) AS missing
    FROM numbers WHERE is_train GROUP BY feature
),
filled AS (
    SELECT lead_id, is_train, feature, missing, coalesce(x, med) AS x, CAST(x IS NULL AS INT) AS absent
    FROM numbers JOIN medians USING (feature)
),
scales AS (
    SELECT feature, avg(x) AS mean, CASE WHEN stddev_pop(x) > 0 THEN stddev_pop(x) ELSE 1 END AS deviation,
           CASE WHEN stddev_pop(absent) > 0 THEN stddev_pop(absent) ELSE 1 END AS spread
    FROM filled WHERE is_train GROUP BY feature
),
texts AS (
    FROM (SELECT lead_id, is_train, item_category, seller_type, platform FROM leads)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (item_category, seller_type, platform))
),
levels AS (
    SELECT feature, x, count(*) AS n FROM texts WHERE is_train AND x IS NOT NULL GROUP BY ALL
),
modes AS (
    SELECT feature, x AS mode FROM levels QUALIFY row_number() OVER (PARTITION BY feature ORDER BY n DESC, x) = 1
)
SELECT lead_id, 'trees' AS model, feature, x AS value FROM filled
UNION ALL
SELECT lead_id, 'linear', feature, (x - mean) / deviation FROM filled JOIN scales USING (feature)
UNION ALL
SELECT lead_id, 'linear', feature || '_missing', (absent - missing) / spread FROM filled JOIN scales USING (feature) WHERE missing > 0
UNION ALL
SELECT lead_id, 'trees', feature || '_missing', 1 FROM texts WHERE x IS NULL
UNION ALL
SELECT lead_id, 'trees', feature || '=' || x, 1 FROM texts JOIN levels USING (feature, x)
UNION ALL
SELECT t.lead_id, 'linear', t.feature || '=' || l.x, 1
FROM texts t JOIN modes m USING (feature) JOIN levels l ON l.feature = t.feature AND l.x = coalesce(t.x, m.mode)
