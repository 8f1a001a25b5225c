-- Reference result of the school_churn job (DuckDB dialect).
WITH p AS (SELECT DISTINCT pseudocode, ac_year, state, district FROM prof),
b AS (SELECT * FROM p WHERE ac_year = '2023-24'),
n AS (SELECT * FROM p WHERE ac_year = '2024-25'),
j AS (
    SELECT coalesce(b.state, n.state) AS state, coalesce(b.district, n.district) AS district,
           b.pseudocode IS NOT NULL AS in_b, n.pseudocode IS NOT NULL AS in_n
    FROM b FULL OUTER JOIN n ON b.pseudocode = n.pseudocode
)
SELECT state, district,
       CAST(count(*) FILTER (WHERE in_b AND in_n) AS BIGINT) AS schools_both,
       CAST(count(*) FILTER (WHERE in_b AND NOT in_n) AS BIGINT) AS schools_closed,
       CAST(count(*) FILTER (WHERE in_n AND NOT in_b) AS BIGINT) AS schools_opened
FROM j GROUP BY state, district
