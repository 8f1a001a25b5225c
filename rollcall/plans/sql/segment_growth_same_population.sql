-- Reference result of the segment_growth_same_population job (DuckDB dialect).
SELECT b.state, b.district, b.loc AS rural_urban_label, b.school_category, b.school_type, b.managment,
       CAST(count(*) AS BIGINT) AS school_count_both,
       CAST(sum(b.total_enr) AS BIGINT) AS total_enr_23,
       CAST(sum(n.total_enr) AS BIGINT) AS total_enr_24,
       CASE WHEN sum(b.total_enr) > 0 THEN CAST(sum(n.total_enr) - sum(b.total_enr) AS DOUBLE) / sum(b.total_enr) * 100 END AS enr_growth_pct
FROM base_sch b JOIN next_sch n ON n.pseudocode = b.pseudocode
GROUP BY b.state, b.district, b.loc, b.school_category, b.school_type, b.managment
