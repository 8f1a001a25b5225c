-- Reference result of the anemia_correlation job (DuckDB dialect).
WITH p AS (
    SELECT a.child_anemia_rate_pct AS x, s.tr_8_9_girls AS y
    FROM states s JOIN state_anemia a ON upper(s.state) = upper(a.state)
    WHERE a.child_anemia_rate_pct IS NOT NULL AND s.tr_8_9_girls IS NOT NULL
)
SELECT CAST(count(*) AS BIGINT) AS n,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(y, x) END AS r
FROM p
