-- Reference result of the school_driver_correlations job (DuckDB dialect).
WITH b AS (SELECT pseudocode, sum(coalesce(c8_g, 0)) AS g8 FROM soc WHERE ac_year = '2023-24' GROUP BY pseudocode),
n AS (SELECT pseudocode, sum(coalesce(c9_g, 0)) AS g9 FROM soc WHERE ac_year = '2024-25' GROUP BY pseudocode),
s AS (
    SELECT least(CAST(n.g9 AS DOUBLE) / b.g8 * 100, 100.0) AS y,
           CAST(coalesce(f.total_girls_func_toilet, 0) AS DOUBLE) AS x1,
           CAST(coalesce(t.female, 0) AS DOUBLE) AS x2
    FROM b JOIN n ON n.pseudocode = b.pseudocode
    JOIN fac f ON f.pseudocode = b.pseudocode AND f.ac_year = '2023-24'
    JOIN tch t ON t.pseudocode = b.pseudocode AND t.ac_year = '2023-24'
    WHERE b.g8 > 0
)
SELECT 'girls_toilets' AS driver, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN var_pop(x1) > 0 AND var_pop(y) > 0 THEN corr(y, x1) END AS r FROM s
UNION ALL
SELECT 'female_teachers', CAST(count(*) AS BIGINT),
       CASE WHEN var_pop(x2) > 0 AND var_pop(y) > 0 THEN corr(y, x2) END FROM s
