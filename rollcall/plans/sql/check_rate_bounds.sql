-- Reference result of the check_rate_bounds job (DuckDB dialect).
SELECT 'transition_rate_8_9_boys' AS check_name, CAST(count(transition_rate_8_9_boys) AS BIGINT) AS rows_checked,
       CAST(count(*) FILTER (WHERE transition_rate_8_9_boys < 0 OR transition_rate_8_9_boys > 100) AS BIGINT) AS violations FROM cohort
UNION ALL
SELECT 'transition_rate_8_9_girls', CAST(count(transition_rate_8_9_girls) AS BIGINT),
       CAST(count(*) FILTER (WHERE transition_rate_8_9_girls < 0 OR transition_rate_8_9_girls > 100) AS BIGINT) FROM cohort
UNION ALL
SELECT 'transition_rate_10_11_boys', CAST(count(transition_rate_10_11_boys) AS BIGINT),
       CAST(count(*) FILTER (WHERE transition_rate_10_11_boys < 0 OR transition_rate_10_11_boys > 100) AS BIGINT) FROM cohort
UNION ALL
SELECT 'transition_rate_10_11_girls', CAST(count(transition_rate_10_11_girls) AS BIGINT),
       CAST(count(*) FILTER (WHERE transition_rate_10_11_girls < 0 OR transition_rate_10_11_girls > 100) AS BIGINT) FROM cohort
