-- Reference result of the district_report_card job (DuckDB dialect).
WITH s AS (
    SELECT state, district, sum(school_count) AS school_count, sum(total_enr_23) AS enr_23, sum(total_enr_24) AS enr_24,
           sum(total_tch_23) AS tch, sum(schools_with_electricity) AS elec, sum(schools_with_girls_toilet) AS toilet,
           coalesce(sum(avg_infra_score_23 * school_count), 0.0) AS infra
    FROM dpi GROUP BY state, district
),
c AS (
    SELECT state, district, sum(enr_c8_girls_23) AS g8, sum(enr_c9_girls_24) AS g9, sum(enr_c10_girls_23) AS g10, sum(enr_c11_girls_24) AS g11
    FROM cohort GROUP BY state, district
),
names AS (SELECT state, district FROM s UNION SELECT state, district FROM c)
SELECT n.state, n.district, CAST(coalesce(s.school_count, 0) AS BIGINT) AS school_count,
    CAST(coalesce(enr_23, 0) AS BIGINT) AS total_enr_23, CAST(coalesce(enr_24, 0) AS BIGINT) AS total_enr_24,
    CASE WHEN s.state IS NULL THEN NULL WHEN coalesce(enr_23, 0) = 0 THEN 0.0 ELSE CAST(enr_24 - enr_23 AS DOUBLE) / enr_23 * 100 END AS enrolment_growth,
    CASE WHEN s.state IS NULL THEN NULL WHEN coalesce(tch, 0) = 0 THEN 0.0 ELSE CAST(enr_23 AS DOUBLE) / tch END AS ptr,
    CASE WHEN s.state IS NULL THEN NULL WHEN coalesce(s.school_count, 0) = 0 THEN 0.0 ELSE CAST(elec AS DOUBLE) / s.school_count * 100 END AS pct_electricity,
    CASE WHEN s.state IS NULL THEN NULL WHEN coalesce(s.school_count, 0) = 0 THEN 0.0 ELSE CAST(toilet AS DOUBLE) / s.school_count * 100 END AS pct_girls_toilet,
    CASE WHEN s.state IS NULL THEN NULL WHEN coalesce(s.school_count, 0) = 0 THEN 0.0 ELSE infra / s.school_count END AS weighted_infra,
    CASE WHEN c.state IS NULL THEN NULL WHEN coalesce(g8, 0) = 0 THEN 0.0 ELSE CAST(g9 AS DOUBLE) / g8 * 100 END AS girls_transition_8_9,
    CASE WHEN c.state IS NULL THEN NULL WHEN coalesce(g10, 0) = 0 THEN 0.0 ELSE CAST(g11 AS DOUBLE) / g10 * 100 END AS girls_transition_10_11,
    EXISTS (SELECT 1 FROM infra_zones z WHERE z.state = n.state AND z.district = n.district) AS infra_zone,
    EXISTS (SELECT 1 FROM transition_zones z WHERE z.state = n.state AND z.district = n.district) AS transition_zone,
    (SELECT max(child_anemia_rate_pct) FROM state_anemia a WHERE upper(a.state) = upper(n.state)) AS child_anemia_rate_pct
FROM names n LEFT JOIN s ON s.state = n.state AND s.district = n.district LEFT JOIN c ON c.state = n.state AND c.district = n.district
