-- Reference result of the girls_toilet_plan job (DuckDB dialect).
WITH listed AS (
    SELECT p.state, p.district, p.pseudocode, p.block, e.total_girls
    FROM prof p
    JOIN fac f ON f.pseudocode = p.pseudocode AND f.ac_year = p.ac_year
    JOIN enr e ON e.pseudocode = p.pseudocode AND e.ac_year = p.ac_year
    WHERE p.ac_year = '2024-25' AND e.total_girls > 0 AND NOT f.total_girls_func_toilet > 0
)
SELECT a.state, a.district, count(*) FILTER (b.total_girls > a.total_girls OR (b.total_girls = a.total_girls AND b.pseudocode <= a.pseudocode)) AS priority,
       a.pseudocode, a.block, a.total_girls,
       CAST(sum(b.total_girls) FILTER (b.total_girls > a.total_girls OR (b.total_girls = a.total_girls AND b.pseudocode <= a.pseudocode)) AS BIGINT) AS girls_reached,
       CAST(girls_reached AS DOUBLE) / CAST(sum(b.total_girls) AS DOUBLE) * 100 AS pct_reached
FROM listed a JOIN listed b ON a.state = b.state AND a.district = b.district
GROUP BY a.state, a.district, a.pseudocode, a.block, a.total_girls
