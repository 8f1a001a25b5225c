-- Reference result of the check_code_domains job (DuckDB dialect).
WITH e AS (SELECT DISTINCT * FROM enroll1 WHERE ac_year IN ('2023-24', '2024-25'))
SELECT 'profile1.rural_urban' AS check_name, CAST(count(*) AS BIGINT) AS rows_checked,
       CAST(count(*) FILTER (WHERE rural_urban IS NULL OR rural_urban NOT IN (1, 2)) AS BIGINT) AS violations FROM prof
UNION ALL SELECT 'facility.electricity_availability', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE electricity_availability IS NULL OR electricity_availability NOT IN (1, 2, 3)) AS BIGINT) FROM fac
UNION ALL SELECT 'facility.library_availability', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE library_availability IS NULL OR library_availability NOT IN (1, 2)) AS BIGINT) FROM fac
UNION ALL SELECT 'facility.playground_available', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE playground_available IS NULL OR playground_available NOT IN (1, 2)) AS BIGINT) FROM fac
UNION ALL SELECT 'facility.internet', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE internet IS NULL OR internet NOT IN (1, 2)) AS BIGINT) FROM fac
UNION ALL SELECT 'facility.comp_ict_lab_yn', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE comp_ict_lab_yn IS NULL OR comp_ict_lab_yn NOT IN (1, 2)) AS BIGINT) FROM fac
UNION ALL SELECT 'enroll1.item_group', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE item_group IS NULL OR item_group NOT IN (1, 2, 3)) AS BIGINT) FROM e
UNION ALL SELECT 'enroll1.item_id', CAST(count(*) FILTER (WHERE item_group = 1) AS BIGINT),
       CAST(count(*) FILTER (WHERE item_group = 1 AND (item_id IS NULL OR item_id NOT IN (1, 2, 3, 4))) AS BIGINT) FROM e
