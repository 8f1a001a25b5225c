-- Reference result of the census_export_run job (DuckDB dialect).
SELECT 'district_policy_indicators' AS export_name, CAST(count(*) AS BIGINT) AS row_count FROM dpi
UNION ALL SELECT 'cohort_transitions_state_district', CAST(count(*) AS BIGINT) FROM cohort
UNION ALL SELECT 'state_anemia_rates', CAST(count(*) AS BIGINT) FROM state_anemia
