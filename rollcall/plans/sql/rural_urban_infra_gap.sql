-- Reference result of the rural_urban_infra_gap job (DuckDB dialect).
WITH s AS (
    SELECT
        sum(CASE WHEN rural_urban_label = 'Rural' THEN school_count END) AS rs,
        sum(CASE WHEN rural_urban_label = 'Urban' THEN school_count END) AS us,
        sum(CASE WHEN rural_urban_label = 'Rural' THEN schools_with_library END) AS rl,
        sum(CASE WHEN rural_urban_label = 'Urban' THEN schools_with_library END) AS ul,
        sum(CASE WHEN rural_urban_label = 'Rural' THEN schools_with_playground END) AS rp,
        sum(CASE WHEN rural_urban_label = 'Urban' THEN schools_with_playground END) AS up,
        sum(CASE WHEN rural_urban_label = 'Rural' THEN schools_with_comp_lab END) AS rc,
        sum(CASE WHEN rural_urban_label = 'Urban' THEN schools_with_comp_lab END) AS uc
    FROM dpi
),
f AS (
    SELECT 'library' AS facility, CASE WHEN rs > 0 THEN CAST(rl AS DOUBLE) / rs * 100 END AS rural_pct,
           CASE WHEN us > 0 THEN CAST(ul AS DOUBLE) / us * 100 END AS urban_pct FROM s
    UNION ALL
    SELECT 'playground', CASE WHEN rs > 0 THEN CAST(rp AS DOUBLE) / rs * 100 END,
           CASE WHEN us > 0 THEN CAST(up AS DOUBLE) / us * 100 END FROM s
    UNION ALL
    SELECT 'comp_lab', CASE WHEN rs > 0 THEN CAST(rc AS DOUBLE) / rs * 100 END,
           CASE WHEN us > 0 THEN CAST(uc AS DOUBLE) / us * 100 END FROM s
)
SELECT facility, rural_pct, urban_pct, urban_pct - rural_pct AS gap_pp FROM f
