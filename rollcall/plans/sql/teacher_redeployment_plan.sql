-- Reference result of the teacher_redeployment_plan job (DuckDB dialect).
-- Every spare teacher and every vacancy is a row; equal numbers in the two lines are paired.
WITH staff AS (
    SELECT p.pseudocode, p.state, p.district,
           t.total_tch - CAST(ceil(e.total_enr / CASE WHEN p.school_category = 1 THEN 30.0 ELSE 35.0 END) AS BIGINT) AS surplus
    FROM prof p
    JOIN enr e ON e.pseudocode = p.pseudocode AND e.ac_year = p.ac_year
    JOIN tch t ON t.pseudocode = p.pseudocode AND t.ac_year = p.ac_year
    WHERE p.ac_year = '2023-24' AND p.managment = 1 AND p.school_category IN (1, 2, 4) AND t.total_tch IS NOT NULL
),
people AS (
    SELECT state, district, pseudocode, surplus > 0 AS spare, abs(surplus) AS size, unnest(range(abs(surplus))) AS nth
    FROM staff WHERE surplus <> 0
),
lines AS (
    SELECT *, row_number() OVER (PARTITION BY state, district, spare ORDER BY size DESC, pseudocode, nth) AS place FROM people
)
SELECT a.state, a.district, a.pseudocode AS from_school, b.pseudocode AS to_school, CAST(count(*) AS BIGINT) AS teachers
FROM lines a JOIN lines b ON a.state IS NOT DISTINCT FROM b.state AND a.district IS NOT DISTINCT FROM b.district AND a.place = b.place
WHERE a.spare AND NOT b.spare
GROUP BY ALL
