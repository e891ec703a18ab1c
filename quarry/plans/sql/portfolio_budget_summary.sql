WITH RECURSIVE mm AS (
    SELECT min(risk_score) AS rmin, max(risk_score) AS rmax, min(alignment_score) AS amin, max(alignment_score) AS amax
    FROM portfolio_projects
),
s AS (
    SELECT project_name, program, investment,
           100 * (expected_revenue - investment) / NULLIF(investment, 0) AS roi,
           (risk_score - rmin) / NULLIF(CAST(rmax - rmin AS DOUBLE), 0) AS risk_norm,
           (alignment_score - amin) / NULLIF(CAST(amax - amin AS DOUBLE), 0) AS alignment_norm
    FROM portfolio_projects, mm
),
scored AS (
    SELECT *, CASE WHEN risk_norm = 0 THEN 0.0 ELSE roi * alignment_norm / risk_norm END AS score FROM s
)
, o AS (
    SELECT *, program AS grp, row_number() OVER (PARTITION BY program ORDER BY score DESC, project_name) AS k
    FROM scored WHERE score IS NOT NULL
),
walk AS (
    SELECT DISTINCT grp, CAST(0 AS BIGINT) AS k, 0.0::DOUBLE AS spent, FALSE AS took FROM o
    UNION ALL
    SELECT o.grp, o.k,
           CASE WHEN w.spent + o.investment <= 5000000 THEN w.spent + o.investment ELSE w.spent END,
           w.spent + o.investment <= 5000000
    FROM walk w JOIN o ON o.grp = w.grp AND o.k = w.k + 1
),
picked AS (
    SELECT o.*, w.spent AS cumulative_spend,
           CAST(row_number() OVER (PARTITION BY o.grp ORDER BY o.k) AS INTEGER) AS pick_order
    FROM walk w JOIN o ON o.grp = w.grp AND o.k = w.k
    WHERE w.took
)
, t AS (
    SELECT program, count(*) AS n, sum(investment) AS inv, sum(score) AS sc FROM picked GROUP BY program
)
SELECT g.program, coalesce(t.n, 0) AS n_selected, coalesce(t.inv, 0.0) AS total_investment,
       coalesce(t.sc, 0.0) AS total_score, 5000000 - coalesce(t.inv, 0.0) AS remaining
FROM (SELECT DISTINCT program FROM portfolio_projects) g LEFT JOIN t ON t.program = g.program
