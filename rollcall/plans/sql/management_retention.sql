-- Reference result of the management_retention job (DuckDB dialect).
WITH b AS (SELECT pseudocode, sum(coalesce(c8_b, 0) + coalesce(c8_g, 0)) AS c8 FROM soc WHERE ac_year = '2023-24' GROUP BY pseudocode),
n AS (SELECT pseudocode, sum(coalesce(c9_b, 0) + coalesce(c9_g, 0)) AS c9 FROM soc WHERE ac_year = '2024-25' GROUP BY pseudocode),
x AS (
    SELECT CASE WHEN p.managment IN (1, 2, 3) THEN 'Government' WHEN p.managment = 4 THEN 'Private Aided'
                WHEN p.managment = 5 THEN 'Private Unaided' ELSE 'Other' END AS management_group,
           CASE WHEN f.library_availability = 1 THEN 1 ELSE 0 END AS has_library,
           CASE WHEN f.smart_class_tv_tot > 0 THEN 1 ELSE 0 END AS has_smart_tv,
           b.c8, coalesce(n.c9, 0) AS c9
    FROM prof p
    JOIN fac f ON f.pseudocode = p.pseudocode AND f.ac_year = p.ac_year
    JOIN b ON b.pseudocode = p.pseudocode
    LEFT JOIN n ON n.pseudocode = p.pseudocode
    WHERE p.ac_year = '2023-24'
)
SELECT management_group, has_library, has_smart_tv, CAST(count(*) AS BIGINT) AS schools,
       CAST(sum(c8) AS BIGINT) AS c8_23, CAST(sum(c9) AS BIGINT) AS c9_24,
       CASE WHEN sum(c8) > 0 THEN CAST(sum(c9) AS DOUBLE) / sum(c8) * 100 END AS retention_8_9
FROM x GROUP BY management_group, has_library, has_smart_tv
