-- Reference result of the measure_girls_transition_8_9 job (DuckDB dialect).
SELECT state, district,
       CASE WHEN coalesce(sum(enr_c8_girls_23), 0) = 0 THEN 0.0
            ELSE CAST(sum(enr_c9_girls_24) AS DOUBLE) / sum(enr_c8_girls_23) * 100 END AS girls_transition_8_9
FROM cohort GROUP BY state, district
