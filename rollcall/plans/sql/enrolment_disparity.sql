-- Reference result of the enrolment_disparity job (DuckDB dialect).
WITH x AS (
    SELECT s.ac_year, s.item_id, p.loc, s.boys, s.girls
    FROM soc_t s JOIN prof_l p ON p.pseudocode = s.pseudocode AND p.ac_year = s.ac_year
),
g AS (
    SELECT loc AS rural_urban_label,
        CASE item_id WHEN 1 THEN 'General' WHEN 2 THEN 'SC' WHEN 3 THEN 'ST' WHEN 4 THEN 'OBC' END AS social_category,
        CAST(coalesce(sum(CASE WHEN ac_year = '2023-24' THEN boys END), 0) AS BIGINT) AS b23,
        CAST(coalesce(sum(CASE WHEN ac_year = '2024-25' THEN boys END), 0) AS BIGINT) AS b24,
        CAST(coalesce(sum(CASE WHEN ac_year = '2023-24' THEN girls END), 0) AS BIGINT) AS g23,
        CAST(coalesce(sum(CASE WHEN ac_year = '2024-25' THEN girls END), 0) AS BIGINT) AS g24
    FROM x GROUP BY 1, 2
)
SELECT rural_urban_label, social_category, 'Boys' AS gender, b23 AS enr_23, b24 AS enr_24,
       CASE WHEN b23 > 0 THEN CAST(b24 - b23 AS DOUBLE) / b23 * 100 END AS change_pct FROM g
UNION ALL
SELECT rural_urban_label, social_category, 'Girls', g23, g24,
       CASE WHEN g23 > 0 THEN CAST(g24 - g23 AS DOUBLE) / g23 * 100 END FROM g
