-- Reference result of the measure_enrolment_growth job (DuckDB dialect).
SELECT state, school_category,
       CASE WHEN coalesce(sum(total_enr_23), 0) = 0 THEN 0.0
            ELSE CAST(sum(total_enr_24) - sum(total_enr_23) AS DOUBLE) / sum(total_enr_23) * 100 END AS enrolment_growth
FROM dpi GROUP BY state, school_category
