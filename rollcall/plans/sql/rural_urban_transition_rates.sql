-- Reference result of the rural_urban_transition_rates job (DuckDB dialect).
SELECT rural_urban_label,
    CASE WHEN coalesce(sum(enr_c8_boys_23), 0) <> 0 THEN CAST(coalesce(sum(enr_c9_boys_24), 0) AS DOUBLE) / coalesce(sum(enr_c8_boys_23), 0) * 100 END AS tr_8_9_boys,
    CASE WHEN coalesce(sum(enr_c8_girls_23), 0) <> 0 THEN CAST(coalesce(sum(enr_c9_girls_24), 0) AS DOUBLE) / coalesce(sum(enr_c8_girls_23), 0) * 100 END AS tr_8_9_girls,
    CASE WHEN coalesce(sum(enr_c10_boys_23), 0) <> 0 THEN CAST(coalesce(sum(enr_c11_boys_24), 0) AS DOUBLE) / coalesce(sum(enr_c10_boys_23), 0) * 100 END AS tr_10_11_boys,
    CASE WHEN coalesce(sum(enr_c10_girls_23), 0) <> 0 THEN CAST(coalesce(sum(enr_c11_girls_24), 0) AS DOUBLE) / coalesce(sum(enr_c10_girls_23), 0) * 100 END AS tr_10_11_girls
FROM cohort GROUP BY rural_urban_label
