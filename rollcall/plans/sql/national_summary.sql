-- Reference result of the national_summary job (DuckDB dialect).
SELECT CAST(sum(school_count) AS BIGINT) AS total_schools,
       CAST(sum(total_enr_23) AS BIGINT) AS total_enr_23,
       CAST(sum(total_enr_24) AS BIGINT) AS total_enr_24,
       CAST(sum(total_tch_23) AS BIGINT) AS total_tch_23,
       CASE WHEN sum(total_tch_23) <> 0 THEN CAST(sum(total_enr_23) AS DOUBLE) / sum(total_tch_23) END AS ptr
FROM dpi
