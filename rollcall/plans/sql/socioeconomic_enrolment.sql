-- Reference result of the socioeconomic_enrolment job (DuckDB dialect).
WITH e AS (
    SELECT DISTINCT * FROM enroll1
    WHERE ac_year IN ('2023-24', '2024-25')
      AND ((item_group = 1 AND item_id IN (1, 2, 3, 4)) OR item_id IN (13, 32))
),
t AS (
    SELECT pseudocode, ac_year, item_group, item_id,
        coalesce(cpp_b, 0) + coalesce(c1_b, 0) + coalesce(c2_b, 0) + coalesce(c3_b, 0) + coalesce(c4_b, 0) + coalesce(c5_b, 0) + coalesce(c6_b, 0) + coalesce(c7_b, 0) + coalesce(c8_b, 0) + coalesce(c9_b, 0) + coalesce(c10_b, 0) + coalesce(c11_b, 0) + coalesce(c12_b, 0)
      + coalesce(cpp_g, 0) + coalesce(c1_g, 0) + coalesce(c2_g, 0) + coalesce(c3_g, 0) + coalesce(c4_g, 0) + coalesce(c5_g, 0) + coalesce(c6_g, 0) + coalesce(c7_g, 0) + coalesce(c8_g, 0) + coalesce(c9_g, 0) + coalesce(c10_g, 0) + coalesce(c11_g, 0) + coalesce(c12_g, 0) AS tot
    FROM e
),
per AS (
    SELECT pseudocode, ac_year,
        sum(CASE WHEN item_id = 13 THEN tot END) AS bpl,
        sum(CASE WHEN item_id = 32 THEN tot END) AS ews,
        sum(CASE WHEN item_group = 1 AND item_id IN (1, 2, 3, 4) THEN tot END) AS social
    FROM t GROUP BY pseudocode, ac_year
),
g AS (
    SELECT p.state, p.ac_year,
        CAST(coalesce(sum(bpl), 0) AS BIGINT) AS bpl_enr,
        CAST(coalesce(sum(ews), 0) AS BIGINT) AS ews_enr,
        CAST(coalesce(sum(social), 0) AS BIGINT) AS social_enr
    FROM prof p LEFT JOIN per ON per.pseudocode = p.pseudocode AND per.ac_year = p.ac_year
    GROUP BY p.state, p.ac_year
)
SELECT state, ac_year, bpl_enr, ews_enr, social_enr,
       CASE WHEN social_enr <> 0 THEN CAST(bpl_enr AS DOUBLE) / social_enr * 100 END AS bpl_pct,
       CASE WHEN social_enr <> 0 THEN CAST(ews_enr AS DOUBLE) / social_enr * 100 END AS ews_pct
FROM g
