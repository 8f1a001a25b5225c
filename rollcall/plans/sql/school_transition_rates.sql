-- Reference result of the school_transition_rates job (DuckDB dialect).
WITH b AS (
    SELECT pseudocode, CAST(sum(coalesce(c8_b, 0) + coalesce(c8_g, 0)) AS BIGINT) AS c8_23,
           CAST(sum(coalesce(c10_b, 0) + coalesce(c10_g, 0)) AS BIGINT) AS c10_23
    FROM soc WHERE ac_year = '2023-24' GROUP BY pseudocode
),
n AS (
    SELECT pseudocode, CAST(sum(coalesce(c9_b, 0) + coalesce(c9_g, 0)) AS BIGINT) AS c9_24,
           CAST(sum(coalesce(c11_b, 0) + coalesce(c11_g, 0)) AS BIGINT) AS c11_24
    FROM soc WHERE ac_year = '2024-25' GROUP BY pseudocode
)
SELECT b.pseudocode, c8_23, c9_24, c10_23, c11_24,
       CASE WHEN c8_23 > 0 THEN least(CAST(c9_24 AS DOUBLE) / c8_23 * 100, 100.0) END AS transition_rate_8_9,
       CASE WHEN c10_23 > 0 THEN least(CAST(c11_24 AS DOUBLE) / c10_23 * 100, 100.0) END AS transition_rate_10_11
FROM b JOIN n ON b.pseudocode = n.pseudocode
