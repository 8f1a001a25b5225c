-- Reference result of the segment_ptr job (DuckDB dialect).
SELECT state, district, rural_urban_label, school_category, school_type, managment,
       school_count, school_count_24, total_enr_23, total_tch_23,
       CASE WHEN total_tch_23 <> 0 THEN CAST(total_enr_23 AS DOUBLE) / total_tch_23
            WHEN total_enr_23 = 0 THEN 0.0 END AS ptr_calculated
FROM dpi
