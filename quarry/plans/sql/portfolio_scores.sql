WITH mm AS (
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
SELECT project_name, program, roi, risk_norm, alignment_norm, score FROM scored
