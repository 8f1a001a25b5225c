-- Reference result of the check_zero_denominator job (DuckDB dialect).
WITH si AS (
    SELECT t.total_tch, CASE WHEN t.total_tch > 0 THEN CAST(e.total_enr AS DOUBLE) / t.total_tch END AS ptr
    FROM (SELECT DISTINCT pseudocode, ac_year FROM prof) p
    LEFT JOIN enr e ON e.pseudocode = p.pseudocode AND e.ac_year = p.ac_year
    LEFT JOIN tch_s t ON t.pseudocode = p.pseudocode AND t.ac_year = p.ac_year
),
sp AS (
    SELECT total_tch_23, total_enr_23,
           CASE WHEN total_tch_23 <> 0 THEN CAST(total_enr_23 AS DOUBLE) / total_tch_23
                WHEN total_enr_23 = 0 THEN 0.0 END AS ptr_calculated
    FROM dpi
)
SELECT 'school_ptr_without_teachers' AS check_name,
       CAST(count(*) FILTER (WHERE coalesce(total_tch, 0) = 0) AS BIGINT) AS rows_checked,
       CAST(count(*) FILTER (WHERE coalesce(total_tch, 0) = 0 AND ptr IS NOT NULL) AS BIGINT) AS violations FROM si
UNION ALL
SELECT 'segment_ptr_without_teachers',
       CAST(count(*) FILTER (WHERE total_tch_23 = 0 AND total_enr_23 > 0) AS BIGINT),
       CAST(count(*) FILTER (WHERE total_tch_23 = 0 AND total_enr_23 > 0 AND ptr_calculated IS NOT NULL) AS BIGINT) FROM sp
