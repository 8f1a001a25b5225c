-- Reference result of the cohort_transitions_zero_missing job (DuckDB dialect).
WITH z AS (
    SELECT state, district, social_category, rural_urban_label,
        coalesce(enr_c8_boys_23, 0) AS enr_c8_boys_23, coalesce(enr_c8_girls_23, 0) AS enr_c8_girls_23,
        coalesce(enr_c9_boys_24, 0) AS enr_c9_boys_24, coalesce(enr_c9_girls_24, 0) AS enr_c9_girls_24,
        coalesce(enr_c10_boys_23, 0) AS enr_c10_boys_23, coalesce(enr_c10_girls_23, 0) AS enr_c10_girls_23,
        coalesce(enr_c11_boys_24, 0) AS enr_c11_boys_24, coalesce(enr_c11_girls_24, 0) AS enr_c11_girls_24
    FROM cohort
)
SELECT *,
    CASE WHEN enr_c8_boys_23 > 0 THEN least(CAST(enr_c9_boys_24 AS DOUBLE) / enr_c8_boys_23 * 100, 100.0) END AS transition_rate_8_9_boys,
    CASE WHEN enr_c8_girls_23 > 0 THEN least(CAST(enr_c9_girls_24 AS DOUBLE) / enr_c8_girls_23 * 100, 100.0) END AS transition_rate_8_9_girls,
    CASE WHEN enr_c10_boys_23 > 0 THEN least(CAST(enr_c11_boys_24 AS DOUBLE) / enr_c10_boys_23 * 100, 100.0) END AS transition_rate_10_11_boys,
    CASE WHEN enr_c10_girls_23 > 0 THEN least(CAST(enr_c11_girls_24 AS DOUBLE) / enr_c10_girls_23 * 100, 100.0) END AS transition_rate_10_11_girls
FROM z
