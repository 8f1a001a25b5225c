-- Reference result of the measure_girls_transition_10_11 job (DuckDB dialect).
SELECT state,
       CASE WHEN coalesce(sum(enr_c10_girls_23), 0) = 0 THEN 0.0
            ELSE CAST(sum(enr_c11_girls_24) AS DOUBLE) / sum(enr_c10_girls_23) * 100 END AS girls_transition_10_11
FROM cohort GROUP BY state
