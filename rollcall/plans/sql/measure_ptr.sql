-- Reference result of the measure_ptr job (DuckDB dialect).
SELECT state, CASE WHEN coalesce(sum(total_tch_23), 0) = 0 THEN 0.0
                   ELSE CAST(sum(total_enr_23) AS DOUBLE) / sum(total_tch_23) END AS ptr
FROM dpi GROUP BY state
