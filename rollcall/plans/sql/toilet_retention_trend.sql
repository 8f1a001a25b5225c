-- Reference result of the toilet_retention_trend job (DuckDB dialect).
WITH p AS (
    SELECT pct_schools_girls_toilet AS x, girls_transition_rate AS y FROM drivers
    WHERE pct_schools_girls_toilet IS NOT NULL AND girls_transition_rate IS NOT NULL
)
SELECT CAST(count(*) AS BIGINT) AS n,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(y, x) * corr(y, x) END AS r2
FROM p
