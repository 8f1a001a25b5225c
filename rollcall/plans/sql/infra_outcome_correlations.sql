-- Reference result of the infra_outcome_correlations job (DuckDB dialect).
WITH s AS (
    SELECT state, district, sum(school_count) AS sc, sum(total_enr_23) AS e,
           CASE WHEN coalesce(sum(school_count), 0) = 0 THEN 0.0
                ELSE coalesce(sum(avg_infra_score_23 * school_count), 0.0) / sum(school_count) END AS wi
    FROM dpi GROUP BY state, district HAVING sum(school_count) > 0
),
c AS (
    SELECT state, district,
           coalesce(sum(enr_c9_boys_24), 0) + coalesce(sum(enr_c9_girls_24), 0) AS num,
           coalesce(sum(enr_c8_boys_23), 0) + coalesce(sum(enr_c8_girls_23), 0) AS den
    FROM cohort GROUP BY state, district
),
j AS (
    SELECT s.wi AS x, CAST(s.e AS DOUBLE) / s.sc AS eps,
           CASE WHEN c.den > 0 THEN least(CAST(c.num AS DOUBLE) / c.den * 100, 100.0)
                WHEN c.num > 0 THEN 100.0 END AS tr
    FROM s JOIN c ON s.state = c.state AND s.district = c.district
),
a AS (SELECT x, eps AS y FROM j WHERE x IS NOT NULL AND eps IS NOT NULL),
b AS (SELECT x, tr AS y FROM j WHERE x IS NOT NULL AND tr IS NOT NULL)
SELECT 'enrolment_per_school' AS outcome, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(y, x) END AS r FROM a
UNION ALL
SELECT 'transition_8_9', CAST(count(*) AS BIGINT),
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(y, x) END FROM b
