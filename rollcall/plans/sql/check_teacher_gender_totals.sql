-- Reference result of the check_teacher_gender_totals job (DuckDB dialect).
WITH t AS (SELECT * FROM tch)
SELECT 'gender_sum_mismatch' AS check_name,
       CAST(count(*) FILTER (WHERE total_tch IS NOT NULL AND female IS NOT NULL AND male IS NOT NULL) AS BIGINT) AS rows_checked,
       CAST(count(*) FILTER (WHERE total_tch IS NOT NULL AND female IS NOT NULL AND male IS NOT NULL
                              AND female + male <> total_tch) AS BIGINT) AS violations FROM t
UNION ALL
SELECT 'negative_derived_female', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE coalesce(total_tch, 0) - coalesce(male, 0) < 0) AS BIGINT) FROM t
