-- Reference result of the pupil_classroom_ratio job (DuckDB dialect).
SELECT state, district,
       CAST(sum(school_count) AS BIGINT) AS school_count,
       CAST(sum(total_enr_23) AS BIGINT) AS total_enr_23,
       CAST(sum(total_classrooms) AS BIGINT) AS total_classrooms,
       CASE WHEN sum(total_classrooms) > 0 THEN CAST(sum(total_enr_23) AS DOUBLE) / sum(total_classrooms) END AS pupils_per_classroom
FROM dpi GROUP BY state, district
