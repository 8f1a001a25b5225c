-- Reference result of the key_uniqueness_check job (DuckDB dialect).
SELECT 'profile1' AS table_name, ac_year,
           CAST(sum(rws) AS BIGINT) AS row_count, CAST(sum(versions) AS BIGINT) AS distinct_rows,
           CAST(sum(rws) - sum(versions) AS BIGINT) AS repeated_rows,
           CAST(count(*) AS BIGINT) AS distinct_keys,
           CAST(count(*) FILTER (WHERE versions >= 2) AS BIGINT) AS conflicting_keys
    FROM (
        SELECT ac_year, pseudocode, count(*) AS versions, sum(copies) AS rws
        FROM (SELECT COLUMNS(*), count(*) AS copies FROM profile1 GROUP BY ALL)
        GROUP BY ac_year, pseudocode
    ) GROUP BY ac_year
UNION ALL
    SELECT 'facility' AS table_name, ac_year,
           CAST(sum(rws) AS BIGINT) AS row_count, CAST(sum(versions) AS BIGINT) AS distinct_rows,
           CAST(sum(rws) - sum(versions) AS BIGINT) AS repeated_rows,
           CAST(count(*) AS BIGINT) AS distinct_keys,
           CAST(count(*) FILTER (WHERE versions >= 2) AS BIGINT) AS conflicting_keys
    FROM (
        SELECT ac_year, pseudocode, count(*) AS versions, sum(copies) AS rws
        FROM (SELECT COLUMNS(*), count(*) AS copies FROM facility GROUP BY ALL)
        GROUP BY ac_year, pseudocode
    ) GROUP BY ac_year
UNION ALL
    SELECT 'teacher' AS table_name, ac_year,
           CAST(sum(rws) AS BIGINT) AS row_count, CAST(sum(versions) AS BIGINT) AS distinct_rows,
           CAST(sum(rws) - sum(versions) AS BIGINT) AS repeated_rows,
           CAST(count(*) AS BIGINT) AS distinct_keys,
           CAST(count(*) FILTER (WHERE versions >= 2) AS BIGINT) AS conflicting_keys
    FROM (
        SELECT ac_year, pseudocode, count(*) AS versions, sum(copies) AS rws
        FROM (SELECT COLUMNS(*), count(*) AS copies FROM teacher GROUP BY ALL)
        GROUP BY ac_year, pseudocode
    ) GROUP BY ac_year
UNION ALL
    SELECT 'enroll1' AS table_name, ac_year,
           CAST(sum(rws) AS BIGINT) AS row_count, CAST(sum(versions) AS BIGINT) AS distinct_rows,
           CAST(sum(rws) - sum(versions) AS BIGINT) AS repeated_rows,
           CAST(count(*) AS BIGINT) AS distinct_keys,
           CAST(count(*) FILTER (WHERE versions >= 2) AS BIGINT) AS conflicting_keys
    FROM (
        SELECT ac_year, pseudocode, item_group, item_id, count(*) AS versions, sum(copies) AS rws
        FROM (SELECT COLUMNS(*), count(*) AS copies FROM enroll1 GROUP BY ALL)
        GROUP BY ac_year, pseudocode, item_group, item_id
    ) GROUP BY ac_year
