-- Reference result of the district_driver_correlations job (DuckDB dialect).
WITH a AS (SELECT pct_schools_girls_toilet AS x, girls_transition_rate AS y FROM drivers
           WHERE pct_schools_girls_toilet IS NOT NULL AND girls_transition_rate IS NOT NULL),
b AS (SELECT female_tch_pct AS x, girls_transition_rate AS y FROM drivers
      WHERE female_tch_pct IS NOT NULL AND girls_transition_rate IS NOT NULL)
SELECT 'pct_schools_girls_toilet' AS driver,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(y, x) END AS r, CAST(count(*) AS BIGINT) AS n FROM a
UNION ALL
SELECT 'female_tch_pct', CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(y, x) END, CAST(count(*) AS BIGINT) FROM b
