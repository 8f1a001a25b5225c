-- Reference result of the gender_parity_index job (DuckDB dialect).
WITH x AS (
    SELECT p.state, s.ac_year,
        coalesce(c1_b, 0) + coalesce(c2_b, 0) + coalesce(c3_b, 0) + coalesce(c4_b, 0) + coalesce(c5_b, 0) AS pb,
        coalesce(c1_g, 0) + coalesce(c2_g, 0) + coalesce(c3_g, 0) + coalesce(c4_g, 0) + coalesce(c5_g, 0) AS pg,
        coalesce(c6_b, 0) + coalesce(c7_b, 0) + coalesce(c8_b, 0) AS ub,
        coalesce(c6_g, 0) + coalesce(c7_g, 0) + coalesce(c8_g, 0) AS ug,
        coalesce(c9_b, 0) + coalesce(c10_b, 0) AS sb,
        coalesce(c9_g, 0) + coalesce(c10_g, 0) AS sg,
        coalesce(c11_b, 0) + coalesce(c12_b, 0) AS hb,
        coalesce(c11_g, 0) + coalesce(c12_g, 0) AS hg
    FROM soc s JOIN prof p ON p.pseudocode = s.pseudocode AND p.ac_year = s.ac_year
),
g AS (
    SELECT state, ac_year, sum(pb) AS pb, sum(pg) AS pg, sum(ub) AS ub, sum(ug) AS ug,
           sum(sb) AS sb, sum(sg) AS sg, sum(hb) AS hb, sum(hg) AS hg
    FROM x GROUP BY state, ac_year
),
l AS (
    SELECT state, ac_year, 'primary' AS level, pb AS boys, pg AS girls FROM g
    UNION ALL SELECT state, ac_year, 'upper_primary', ub, ug FROM g
    UNION ALL SELECT state, ac_year, 'secondary', sb, sg FROM g
    UNION ALL SELECT state, ac_year, 'higher_secondary', hb, hg FROM g
)
SELECT state, ac_year, level, CAST(boys AS BIGINT) AS boys, CAST(girls AS BIGINT) AS girls,
       CASE WHEN boys > 0 THEN CAST(girls AS DOUBLE) / boys END AS gpi
FROM l
