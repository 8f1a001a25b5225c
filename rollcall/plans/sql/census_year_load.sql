-- Reference result of the census_year_load job (DuckDB dialect).
WITH schools AS (SELECT DISTINCT pseudocode FROM prof),
kept AS (
    SELECT 'profile1' AS table_name, ac_year, pseudocode, count(*) AS copies FROM profile1 t GROUP BY t, ac_year, pseudocode
    UNION ALL SELECT 'facility', ac_year, pseudocode, count(*) FROM facility t GROUP BY t, ac_year, pseudocode
    UNION ALL SELECT 'teacher', ac_year, pseudocode, count(*) FROM teacher t GROUP BY t, ac_year, pseudocode
    UNION ALL SELECT 'enroll1', ac_year, pseudocode, count(*) FROM enroll1 t GROUP BY t, ac_year, pseudocode
),
placed AS (
    SELECT *, ac_year IN ('2023-24', '2024-25') AND pseudocode IN (SELECT pseudocode FROM schools) AS loaded FROM kept
)
SELECT table_name, ac_year, CAST(sum(copies) AS BIGINT) AS rows_in, CAST(sum(copies - 1) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (NOT loaded) AS BIGINT) AS quarantined_rows, CAST(count(*) FILTER (loaded) AS BIGINT) AS loaded_rows
FROM placed GROUP BY table_name, ac_year
