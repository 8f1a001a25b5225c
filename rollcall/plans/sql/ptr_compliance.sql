-- Reference result of the ptr_compliance job (DuckDB dialect).
WITH x AS (
    SELECT p.state, CAST(e.total_enr AS DOUBLE) / t.total_tch AS ptr,
           CASE WHEN p.school_category = 1 THEN 30 WHEN p.school_category IN (2, 4) THEN 35 END AS lim
    FROM enr e
    JOIN tch t ON t.pseudocode = e.pseudocode AND t.ac_year = e.ac_year
    JOIN prof p ON p.pseudocode = e.pseudocode AND p.ac_year = e.ac_year
    WHERE e.ac_year = '2023-24' AND t.total_tch > 0
)
SELECT state, CAST(count(*) AS BIGINT) AS schools_assessed,
       CAST(count(*) FILTER (WHERE ptr > lim) AS BIGINT) AS schools_above,
       CAST(count(*) FILTER (WHERE ptr > lim) AS DOUBLE) / count(*) * 100 AS pct_above
FROM x WHERE lim IS NOT NULL GROUP BY state
