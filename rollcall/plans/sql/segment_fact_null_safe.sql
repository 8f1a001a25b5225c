-- Reference result of the segment_fact_null_safe job (DuckDB dialect).
WITH j AS (
    SELECT coalesce(b.state, n.state) AS state,
           coalesce(b.district, n.district) AS district,
           coalesce(b.rural_urban_label, n.rural_urban_label) AS rural_urban_label,
           coalesce(b.school_category, n.school_category) AS school_category,
           coalesce(b.school_type, n.school_type) AS school_type,
           coalesce(b.managment, n.managment) AS managment,
           b.* EXCLUDE (state, district, rural_urban_label, school_category, school_type, managment),
           n.* EXCLUDE (state, district, rural_urban_label, school_category, school_type, managment)
    FROM seg_b b FULL OUTER JOIN seg_n n
      ON b.state IS NOT DISTINCT FROM n.state AND b.district IS NOT DISTINCT FROM n.district
     AND b.rural_urban_label IS NOT DISTINCT FROM n.rural_urban_label
     AND b.school_category IS NOT DISTINCT FROM n.school_category
     AND b.school_type IS NOT DISTINCT FROM n.school_type AND b.managment IS NOT DISTINCT FROM n.managment
)
SELECT state, district, rural_urban_label, school_category, school_type, managment,
    coalesce(school_count, 0) AS school_count, coalesce(total_enr_23, 0) AS total_enr_23,
    coalesce(total_boys_23, 0) AS total_boys_23, coalesce(total_girls_23, 0) AS total_girls_23,
    coalesce(total_tch_23, 0) AS total_tch_23, total_female_tch_23, total_classrooms, total_classrooms_good,
    schools_with_electricity, schools_with_library, schools_with_playground, schools_with_internet,
    schools_with_comp_lab, schools_with_smart_tv, total_girls_toilet_func, total_boys_toilet_func,
    schools_with_girls_toilet, avg_infra_score_23,
    coalesce(total_enr_24, 0) AS total_enr_24, coalesce(total_boys_24, 0) AS total_boys_24,
    coalesce(total_girls_24, 0) AS total_girls_24, coalesce(school_count_24, 0) AS school_count_24,
    CASE WHEN total_enr_23 > 0 AND total_enr_24 IS NOT NULL
         THEN CAST(total_enr_24 - total_enr_23 AS DOUBLE) / total_enr_23 * 100 END AS enr_growth_pct
FROM j
