-- Reference result of the measure_slices job (DuckDB dialect).
WITH seg AS (
    SELECT 'national' AS level, CAST(NULL AS VARCHAR) AS state, CAST(NULL AS VARCHAR) AS district,
           sum(total_enr_23) AS e, sum(total_tch_23) AS t, sum(schools_with_electricity) AS el, sum(school_count) AS sc
    FROM dpi
    UNION ALL
    SELECT 'state', state, NULL, sum(total_enr_23), sum(total_tch_23), sum(schools_with_electricity), sum(school_count)
    FROM dpi GROUP BY state
    UNION ALL
    SELECT 'district', state, district, sum(total_enr_23), sum(total_tch_23), sum(schools_with_electricity), sum(school_count)
    FROM dpi GROUP BY state, district
),
coh AS (
    SELECT 'national' AS level, CAST(NULL AS VARCHAR) AS state, CAST(NULL AS VARCHAR) AS district,
           sum(enr_c9_girls_24) AS g9, sum(enr_c8_girls_23) AS g8 FROM cohort
    UNION ALL
    SELECT 'state', state, NULL, sum(enr_c9_girls_24), sum(enr_c8_girls_23) FROM cohort GROUP BY state
    UNION ALL
    SELECT 'district', state, district, sum(enr_c9_girls_24), sum(enr_c8_girls_23) FROM cohort GROUP BY state, district
)
SELECT coalesce(s.level, c.level) AS level,
       coalesce(s.state, c.state) AS state,
       coalesce(s.district, c.district) AS district,
       CASE WHEN s.level IS NULL THEN NULL WHEN coalesce(s.t, 0) = 0 THEN 0.0 ELSE CAST(s.e AS DOUBLE) / s.t END AS ptr,
       CASE WHEN s.level IS NULL THEN NULL WHEN coalesce(s.sc, 0) = 0 THEN 0.0 ELSE CAST(s.el AS DOUBLE) / s.sc * 100 END AS pct_electricity,
       CASE WHEN c.level IS NULL THEN NULL WHEN coalesce(c.g8, 0) = 0 THEN 0.0 ELSE CAST(c.g9 AS DOUBLE) / c.g8 * 100 END AS girls_transition_8_9
FROM seg s FULL OUTER JOIN coh c
  ON s.level = c.level AND s.state IS NOT DISTINCT FROM c.state AND s.district IS NOT DISTINCT FROM c.district
