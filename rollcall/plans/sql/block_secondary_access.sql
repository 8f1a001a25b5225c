-- Reference result of the block_secondary_access job (DuckDB dialect).
WITH pupils AS (
    SELECT p.state, p.district, p.block, p.ac_year, s.pseudocode,
           sum(coalesce(s.c8_b, 0)) AS b8, sum(coalesce(s.c8_g, 0)) AS g8, sum(coalesce(s.c9_b, 0)) AS b9, sum(coalesce(s.c9_g, 0)) AS g9
    FROM soc s JOIN prof p ON p.pseudocode = s.pseudocode AND p.ac_year = s.ac_year
    GROUP BY ALL
),
blocks AS (
    SELECT state, district, block,
        CAST(coalesce(sum(b8) FILTER (ac_year = '2023-24'), 0) AS BIGINT) AS c8_boys_23,
        CAST(coalesce(sum(g8) FILTER (ac_year = '2023-24'), 0) AS BIGINT) AS c8_girls_23,
        CAST(coalesce(sum(b9) FILTER (ac_year = '2024-25'), 0) AS BIGINT) AS c9_boys_24,
        CAST(coalesce(sum(g9) FILTER (ac_year = '2024-25'), 0) AS BIGINT) AS c9_girls_24,
        CAST(count(*) FILTER (ac_year = '2024-25' AND b9 + g9 > 0) AS BIGINT) AS grade_9_schools_24
    FROM pupils GROUP BY state, district, block
)
SELECT *, CASE WHEN c8_boys_23 > 0 THEN CAST(c9_boys_24 AS DOUBLE) / c8_boys_23 * 100 END AS entry_rate_boys,
       CASE WHEN c8_girls_23 > 0 THEN CAST(c9_girls_24 AS DOUBLE) / c8_girls_23 * 100 END AS entry_rate_girls
FROM blocks WHERE c8_boys_23 + c8_girls_23 > 0
