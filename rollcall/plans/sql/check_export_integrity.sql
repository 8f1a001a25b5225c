-- Reference result of the check_export_integrity job (DuckDB dialect).
SELECT 'district_policy_indicators' AS check_name, CAST(count(*) AS BIGINT) AS rows_checked,
       CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations FROM dpi
UNION ALL
SELECT 'cohort_transitions_state_district', CAST(count(*) AS BIGINT), CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) FROM cohort
UNION ALL
SELECT 'state_anemia_rates', CAST(count(*) AS BIGINT), CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) FROM state_anemia
