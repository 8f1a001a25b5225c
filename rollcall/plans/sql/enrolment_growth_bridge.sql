-- Reference result of the enrolment_growth_bridge job (DuckDB dialect).
WITH sides AS (
    SELECT b.pseudocode AS b_code, n.pseudocode AS n_code, b.state AS b_state, b.district AS b_district, n.state AS n_state, n.district AS n_district,
           b.total_enr AS enr_b, n.total_enr AS enr_n,
           CASE WHEN b.pseudocode IS NOT NULL AND n.pseudocode IS NOT NULL
                    THEN CASE WHEN b.state = n.state AND b.district = n.district THEN 'stayed' ELSE 'moved' END
                WHEN n.pseudocode IS NULL AND b.pseudocode NOT IN (SELECT pseudocode FROM prof WHERE ac_year = '2024-25') THEN 'closed'
                WHEN b.pseudocode IS NULL AND n.pseudocode NOT IN (SELECT pseudocode FROM prof WHERE ac_year = '2023-24') THEN 'opened'
                ELSE 'missing return' END AS cause
    FROM base_sch b FULL OUTER JOIN next_sch n ON b.pseudocode = n.pseudocode
),
places AS (
    SELECT b_state AS state, b_district AS district, cause, b_code AS pseudocode, enr_b AS enr_23, 0 AS enr_24 FROM sides WHERE b_code IS NOT NULL
    UNION ALL
    SELECT n_state, n_district, cause, n_code, 0, enr_n FROM sides WHERE n_code IS NOT NULL
)
SELECT state, district, cause, count(DISTINCT pseudocode) AS schools, CAST(sum(enr_23) AS BIGINT) AS enr_23, CAST(sum(enr_24) AS BIGINT) AS enr_24,
       CAST(sum(enr_24) - sum(enr_23) AS BIGINT) AS change,
       CASE WHEN sum(sum(enr_23)) OVER (PARTITION BY state, district) > 0
            THEN CAST(sum(enr_24) - sum(enr_23) AS DOUBLE) / CAST(sum(sum(enr_23)) OVER (PARTITION BY state, district) AS DOUBLE) * 100 END AS growth_points
FROM places GROUP BY state, district, cause
