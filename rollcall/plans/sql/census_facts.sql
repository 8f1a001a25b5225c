-- Shared definitions for the reference SQL of the census jobs (DuckDB dialect).
-- Tables are the views profile1, facility, teacher, enroll1 and state_anemia.
-- Base period '2023-24', next period '2024-25'; exact copies count once.
prof AS (
    SELECT DISTINCT * FROM profile1 WHERE ac_year IN ('2023-24', '2024-25')
),
prof_l AS (
    SELECT pseudocode, ac_year, state, district, school_category, school_type, managment,
           CASE rural_urban WHEN 1 THEN 'Rural' WHEN 2 THEN 'Urban' ELSE 'Unknown' END AS loc
    FROM prof
),
fac AS (
    SELECT DISTINCT * FROM facility WHERE ac_year IN ('2023-24', '2024-25')
),
tch AS (
    SELECT DISTINCT * FROM teacher WHERE ac_year IN ('2023-24', '2024-25')
),
soc AS (
    SELECT DISTINCT * FROM enroll1
    WHERE ac_year IN ('2023-24', '2024-25') AND item_group = 1 AND item_id IN (1, 2, 3, 4)
),
soc_t AS (
    SELECT *,
        coalesce(cpp_b, 0) + coalesce(c1_b, 0) + coalesce(c2_b, 0) + coalesce(c3_b, 0) + coalesce(c4_b, 0) + coalesce(c5_b, 0) + coalesce(c6_b, 0) + coalesce(c7_b, 0) + coalesce(c8_b, 0) + coalesce(c9_b, 0) + coalesce(c10_b, 0) + coalesce(c11_b, 0) + coalesce(c12_b, 0) AS boys,
        coalesce(cpp_g, 0) + coalesce(c1_g, 0) + coalesce(c2_g, 0) + coalesce(c3_g, 0) + coalesce(c4_g, 0) + coalesce(c5_g, 0) + coalesce(c6_g, 0) + coalesce(c7_g, 0) + coalesce(c8_g, 0) + coalesce(c9_g, 0) + coalesce(c10_g, 0) + coalesce(c11_g, 0) + coalesce(c12_g, 0) AS girls
    FROM soc
),
enr AS (
    SELECT pseudocode, ac_year,
           CAST(sum(boys + girls) AS BIGINT) AS total_enr,
           CAST(sum(boys) AS BIGINT) AS total_boys,
           CAST(sum(girls) AS BIGINT) AS total_girls
    FROM soc_t GROUP BY pseudocode, ac_year
),
fac_s AS (
    SELECT pseudocode, ac_year,
        coalesce(total_class_rooms, 0) AS rooms,
        coalesce(classrooms_in_good_condition, 0) AS rooms_good,
        CASE WHEN electricity_availability = 1 THEN 1 ELSE 0 END AS f_elec,
        CASE WHEN library_availability = 1 THEN 1 ELSE 0 END AS f_lib,
        CASE WHEN playground_available = 1 THEN 1 ELSE 0 END AS f_play,
        CASE WHEN internet = 1 THEN 1 ELSE 0 END AS f_net,
        CASE WHEN comp_ict_lab_yn = 1 THEN 1 ELSE 0 END AS f_lab,
        CASE WHEN smart_class_tv_tot > 0 THEN 1 ELSE 0 END AS f_tv,
        CASE WHEN total_girls_func_toilet > 0 THEN 1 ELSE 0 END AS f_gt,
        CASE WHEN total_boys_func_toilet > 0 THEN 1 ELSE 0 END AS f_bt,
        coalesce(total_girls_func_toilet, 0) AS girls_toilets,
        coalesce(total_boys_func_toilet, 0) AS boys_toilets
    FROM fac
),
fac_sc AS (
    SELECT *, CAST(f_elec + f_lib + f_play + f_net + f_gt + f_bt + f_lab AS INTEGER) AS infra_score
    FROM fac_s
),
tch_s AS (
    SELECT pseudocode, ac_year, coalesce(total_tch, 0) AS total_tch, coalesce(female, 0) AS female_tch
    FROM tch
),
base_sch AS (
    SELECT p.pseudocode, p.state, p.district, p.loc, p.school_category, p.school_type, p.managment,
           f.*, t.total_tch, t.female_tch, e.total_enr, e.total_boys, e.total_girls
    FROM prof_l p
    JOIN fac_sc f ON f.pseudocode = p.pseudocode AND f.ac_year = p.ac_year
    JOIN tch_s t ON t.pseudocode = p.pseudocode AND t.ac_year = p.ac_year
    JOIN enr e ON e.pseudocode = p.pseudocode AND e.ac_year = p.ac_year
    WHERE p.ac_year = '2023-24'
),
next_sch AS (
    SELECT p.pseudocode, p.state, p.district, p.loc, p.school_category, p.school_type, p.managment,
           e.total_enr, e.total_boys, e.total_girls
    FROM prof_l p
    JOIN enr e ON e.pseudocode = p.pseudocode AND e.ac_year = p.ac_year
    WHERE p.ac_year = '2024-25'
),
seg_b AS (
    SELECT state, district, loc AS rural_urban_label, school_category, school_type, managment,
        CAST(count(*) AS BIGINT) AS school_count,
        CAST(sum(total_enr) AS BIGINT) AS total_enr_23,
        CAST(sum(total_boys) AS BIGINT) AS total_boys_23,
        CAST(sum(total_girls) AS BIGINT) AS total_girls_23,
        CAST(sum(total_tch) AS BIGINT) AS total_tch_23,
        CAST(sum(female_tch) AS BIGINT) AS total_female_tch_23,
        CAST(sum(rooms) AS BIGINT) AS total_classrooms,
        CAST(sum(rooms_good) AS BIGINT) AS total_classrooms_good,
        CAST(sum(f_elec) AS BIGINT) AS schools_with_electricity,
        CAST(sum(f_lib) AS BIGINT) AS schools_with_library,
        CAST(sum(f_play) AS BIGINT) AS schools_with_playground,
        CAST(sum(f_net) AS BIGINT) AS schools_with_internet,
        CAST(sum(f_lab) AS BIGINT) AS schools_with_comp_lab,
        CAST(sum(f_tv) AS BIGINT) AS schools_with_smart_tv,
        CAST(sum(girls_toilets) AS BIGINT) AS total_girls_toilet_func,
        CAST(sum(boys_toilets) AS BIGINT) AS total_boys_toilet_func,
        CAST(sum(f_gt) AS BIGINT) AS schools_with_girls_toilet,
        avg(infra_score) AS avg_infra_score_23
    FROM base_sch
    GROUP BY state, district, loc, school_category, school_type, managment
),
seg_n AS (
    SELECT state, district, loc AS rural_urban_label, school_category, school_type, managment,
        CAST(sum(total_enr) AS BIGINT) AS total_enr_24,
        CAST(sum(total_boys) AS BIGINT) AS total_boys_24,
        CAST(sum(total_girls) AS BIGINT) AS total_girls_24,
        CAST(count(*) AS BIGINT) AS school_count_24
    FROM next_sch
    GROUP BY state, district, loc, school_category, school_type, managment
),
seg_j AS (
    SELECT coalesce(b.state, n.state) AS state,
           coalesce(b.district, n.district) AS district,
           coalesce(b.rural_urban_label, n.rural_urban_label) AS rural_urban_label,
           coalesce(b.school_category, n.school_category) AS school_category,
           coalesce(b.school_type, n.school_type) AS school_type,
           coalesce(b.managment, n.managment) AS managment,
           b.* EXCLUDE (state, district, rural_urban_label, school_category, school_type, managment),
           n.* EXCLUDE (state, district, rural_urban_label, school_category, school_type, managment)
    FROM seg_b b FULL OUTER JOIN seg_n n
      ON b.state = n.state AND b.district = n.district AND b.rural_urban_label = n.rural_urban_label
     AND b.school_category = n.school_category AND b.school_type = n.school_type
     AND b.managment = n.managment
),
dpi AS (
    SELECT state, district, rural_urban_label, school_category, school_type, managment,
        coalesce(school_count, 0) AS school_count,
        coalesce(total_enr_23, 0) AS total_enr_23,
        coalesce(total_boys_23, 0) AS total_boys_23,
        coalesce(total_girls_23, 0) AS total_girls_23,
        coalesce(total_tch_23, 0) AS total_tch_23,
        total_female_tch_23, total_classrooms, total_classrooms_good,
        schools_with_electricity, schools_with_library, schools_with_playground,
        schools_with_internet, schools_with_comp_lab, schools_with_smart_tv,
        total_girls_toilet_func, total_boys_toilet_func, schools_with_girls_toilet,
        avg_infra_score_23,
        coalesce(total_enr_24, 0) AS total_enr_24,
        coalesce(total_boys_24, 0) AS total_boys_24,
        coalesce(total_girls_24, 0) AS total_girls_24,
        coalesce(school_count_24, 0) AS school_count_24,
        CASE WHEN total_enr_23 > 0 AND total_enr_24 IS NOT NULL
             THEN CAST(total_enr_24 - total_enr_23 AS DOUBLE) / total_enr_23 * 100 END AS enr_growth_pct
    FROM seg_j
),
coh_b AS (
    SELECT pseudocode, item_id,
        sum(coalesce(c8_b, 0)) AS c8b, sum(coalesce(c8_g, 0)) AS c8g,
        sum(coalesce(c10_b, 0)) AS c10b, sum(coalesce(c10_g, 0)) AS c10g
    FROM soc WHERE ac_year = '2023-24' GROUP BY pseudocode, item_id
),
coh_n AS (
    SELECT pseudocode, item_id,
        sum(coalesce(c9_b, 0)) AS c9b, sum(coalesce(c9_g, 0)) AS c9g,
        sum(coalesce(c11_b, 0)) AS c11b, sum(coalesce(c11_g, 0)) AS c11g
    FROM soc WHERE ac_year = '2024-25' GROUP BY pseudocode, item_id
),
coh_j AS (
    SELECT coalesce(b.pseudocode, n.pseudocode) AS pseudocode,
           coalesce(b.item_id, n.item_id) AS item_id,
           b.c8b, b.c8g, b.c10b, b.c10g, n.c9b, n.c9g, n.c11b, n.c11g
    FROM coh_b b FULL OUTER JOIN coh_n n ON b.pseudocode = n.pseudocode AND b.item_id = n.item_id
),
coh_c AS (
    SELECT p.state, p.district,
        CASE j.item_id WHEN 1 THEN 'General' WHEN 2 THEN 'SC' WHEN 3 THEN 'ST' WHEN 4 THEN 'OBC' END AS social_category,
        p.loc AS rural_urban_label,
        CAST(sum(c8b) AS BIGINT) AS enr_c8_boys_23, CAST(sum(c8g) AS BIGINT) AS enr_c8_girls_23,
        CAST(sum(c9b) AS BIGINT) AS enr_c9_boys_24, CAST(sum(c9g) AS BIGINT) AS enr_c9_girls_24,
        CAST(sum(c10b) AS BIGINT) AS enr_c10_boys_23, CAST(sum(c10g) AS BIGINT) AS enr_c10_girls_23,
        CAST(sum(c11b) AS BIGINT) AS enr_c11_boys_24, CAST(sum(c11g) AS BIGINT) AS enr_c11_girls_24
    FROM coh_j j JOIN prof_l p ON p.pseudocode = j.pseudocode AND p.ac_year = '2023-24'
    GROUP BY 1, 2, 3, 4
),
cohort AS (
    SELECT *,
        CASE WHEN enr_c8_boys_23 > 0 THEN CASE WHEN enr_c9_boys_24 IS NULL THEN 100.0
             ELSE least(CAST(enr_c9_boys_24 AS DOUBLE) / enr_c8_boys_23 * 100, 100.0) END END AS transition_rate_8_9_boys,
        CASE WHEN enr_c8_girls_23 > 0 THEN CASE WHEN enr_c9_girls_24 IS NULL THEN 100.0
             ELSE least(CAST(enr_c9_girls_24 AS DOUBLE) / enr_c8_girls_23 * 100, 100.0) END END AS transition_rate_8_9_girls,
        CASE WHEN enr_c10_boys_23 > 0 THEN CASE WHEN enr_c11_boys_24 IS NULL THEN 100.0
             ELSE least(CAST(enr_c11_boys_24 AS DOUBLE) / enr_c10_boys_23 * 100, 100.0) END END AS transition_rate_10_11_boys,
        CASE WHEN enr_c10_girls_23 > 0 THEN CASE WHEN enr_c11_girls_24 IS NULL THEN 100.0
             ELSE least(CAST(enr_c11_girls_24 AS DOUBLE) / enr_c10_girls_23 * 100, 100.0) END END AS transition_rate_10_11_girls
    FROM coh_c
),
states_c AS (
    SELECT state,
        CAST(coalesce(sum(enr_c8_boys_23), 0) AS BIGINT) AS enr_c8_boys_23,
        CAST(coalesce(sum(enr_c8_girls_23), 0) AS BIGINT) AS enr_c8_girls_23,
        CAST(coalesce(sum(enr_c9_boys_24), 0) AS BIGINT) AS enr_c9_boys_24,
        CAST(coalesce(sum(enr_c9_girls_24), 0) AS BIGINT) AS enr_c9_girls_24,
        CAST(coalesce(sum(enr_c10_boys_23), 0) AS BIGINT) AS enr_c10_boys_23,
        CAST(coalesce(sum(enr_c10_girls_23), 0) AS BIGINT) AS enr_c10_girls_23,
        CAST(coalesce(sum(enr_c11_boys_24), 0) AS BIGINT) AS enr_c11_boys_24,
        CAST(coalesce(sum(enr_c11_girls_24), 0) AS BIGINT) AS enr_c11_girls_24
    FROM cohort GROUP BY state
),
states AS (
    SELECT *,
        CASE WHEN enr_c8_boys_23 > 0 THEN least(CAST(enr_c9_boys_24 AS DOUBLE) / enr_c8_boys_23 * 100, 100.0)
             WHEN enr_c9_boys_24 > 0 THEN 100.0 END AS tr_8_9_boys,
        CASE WHEN enr_c8_girls_23 > 0 THEN least(CAST(enr_c9_girls_24 AS DOUBLE) / enr_c8_girls_23 * 100, 100.0)
             WHEN enr_c9_girls_24 > 0 THEN 100.0 END AS tr_8_9_girls,
        CASE WHEN enr_c10_boys_23 > 0 THEN least(CAST(enr_c11_boys_24 AS DOUBLE) / enr_c10_boys_23 * 100, 100.0)
             WHEN enr_c11_boys_24 > 0 THEN 100.0 END AS tr_10_11_boys,
        CASE WHEN enr_c10_girls_23 > 0 THEN least(CAST(enr_c11_girls_24 AS DOUBLE) / enr_c10_girls_23 * 100, 100.0)
             WHEN enr_c11_girls_24 > 0 THEN 100.0 END AS tr_10_11_girls
    FROM states_c
),
soc_rates AS (
    SELECT social_category,
        CAST(coalesce(sum(enr_c8_boys_23), 0) AS BIGINT) AS enr_c8_boys_23,
        CAST(coalesce(sum(enr_c8_girls_23), 0) AS BIGINT) AS enr_c8_girls_23,
        CAST(coalesce(sum(enr_c9_boys_24), 0) AS BIGINT) AS enr_c9_boys_24,
        CAST(coalesce(sum(enr_c9_girls_24), 0) AS BIGINT) AS enr_c9_girls_24,
        CASE WHEN coalesce(sum(enr_c8_boys_23), 0) <> 0
             THEN CAST(coalesce(sum(enr_c9_boys_24), 0) AS DOUBLE) / coalesce(sum(enr_c8_boys_23), 0) * 100 END AS tr_8_9_boys,
        CASE WHEN coalesce(sum(enr_c8_girls_23), 0) <> 0
             THEN CAST(coalesce(sum(enr_c9_girls_24), 0) AS DOUBLE) / coalesce(sum(enr_c8_girls_23), 0) * 100 END AS tr_8_9_girls
    FROM cohort GROUP BY social_category
),
national AS (
    SELECT
        CASE WHEN coalesce(sum(enr_c8_boys_23), 0) <> 0 THEN CAST(coalesce(sum(enr_c9_boys_24), 0) AS DOUBLE) / coalesce(sum(enr_c8_boys_23), 0) * 100 END AS tr_8_9_boys,
        CASE WHEN coalesce(sum(enr_c8_girls_23), 0) <> 0 THEN CAST(coalesce(sum(enr_c9_girls_24), 0) AS DOUBLE) / coalesce(sum(enr_c8_girls_23), 0) * 100 END AS tr_8_9_girls,
        CASE WHEN coalesce(sum(enr_c10_boys_23), 0) <> 0 THEN CAST(coalesce(sum(enr_c11_boys_24), 0) AS DOUBLE) / coalesce(sum(enr_c10_boys_23), 0) * 100 END AS tr_10_11_boys,
        CASE WHEN coalesce(sum(enr_c10_girls_23), 0) <> 0 THEN CAST(coalesce(sum(enr_c11_girls_24), 0) AS DOUBLE) / coalesce(sum(enr_c10_girls_23), 0) * 100 END AS tr_10_11_girls
    FROM cohort
),
drv_s AS (
    SELECT state, district,
        CAST(coalesce(sum(school_count), 0) AS BIGINT) AS school_count,
        CAST(coalesce(sum(schools_with_girls_toilet), 0) AS BIGINT) AS schools_with_girls_toilet,
        CAST(coalesce(sum(total_tch_23), 0) AS BIGINT) AS total_tch_23,
        CAST(coalesce(sum(total_female_tch_23), 0) AS BIGINT) AS total_female_tch_23
    FROM dpi GROUP BY state, district
),
drv_c AS (
    SELECT state, district,
        CAST(coalesce(sum(enr_c8_girls_23), 0) AS BIGINT) AS enr_c8_girls_23,
        CAST(coalesce(sum(enr_c9_girls_24), 0) AS BIGINT) AS enr_c9_girls_24
    FROM cohort GROUP BY state, district
),
drivers AS (
    SELECT s.state, s.district, s.school_count, s.schools_with_girls_toilet, s.total_tch_23,
        s.total_female_tch_23, c.enr_c8_girls_23, c.enr_c9_girls_24,
        CASE WHEN s.school_count > 0 THEN least(CAST(s.schools_with_girls_toilet AS DOUBLE) / s.school_count * 100, 100.0)
             WHEN s.schools_with_girls_toilet > 0 THEN 100.0 END AS pct_schools_girls_toilet,
        CASE WHEN c.enr_c8_girls_23 > 0 THEN least(CAST(c.enr_c9_girls_24 AS DOUBLE) / c.enr_c8_girls_23 * 100, 100.0)
             WHEN c.enr_c9_girls_24 > 0 THEN 100.0 END AS girls_transition_rate,
        CASE WHEN s.total_tch_23 <> 0 THEN CAST(s.total_female_tch_23 AS DOUBLE) / s.total_tch_23 * 100
             WHEN s.total_female_tch_23 = 0 THEN 0.0 END AS female_tch_pct
    FROM drv_s s JOIN drv_c c ON s.state = c.state AND s.district = c.district
    WHERE c.enr_c8_girls_23 > 50
),
dinfra AS (
    SELECT state, district,
        CAST(sum(school_count) AS BIGINT) AS school_count,
        CAST(sum(total_enr_23) AS BIGINT) AS total_enr_23,
        CAST(sum(CAST(avg_infra_score_23 AS DECIMAL(26,12))) AS DOUBLE) / nullif(count(avg_infra_score_23), 0) AS avg_infra_score_23
    FROM dpi GROUP BY state, district
),
infra_zones AS (
    SELECT * FROM (
        SELECT CAST(row_number() OVER (ORDER BY avg_infra_score_23, state, district) AS INTEGER) AS rank,
               state, district, avg_infra_score_23
        FROM dinfra WHERE avg_infra_score_23 IS NOT NULL
    ) WHERE rank <= (SELECT ceil(count(*) * 0.1) FROM dinfra WHERE avg_infra_score_23 IS NOT NULL)
),
district_girls AS (
    SELECT state, district,
        CASE WHEN enr_c8_girls_23 > 0 THEN least(CAST(enr_c9_girls_24 AS DOUBLE) / enr_c8_girls_23 * 100, 100.0)
             WHEN enr_c9_girls_24 > 0 THEN 100.0 END AS girls_transition_rate
    FROM drv_c
),
transition_zones AS (
    SELECT * FROM (
        SELECT CAST(row_number() OVER (ORDER BY girls_transition_rate, state, district) AS INTEGER) AS rank,
               state, district, girls_transition_rate
        FROM district_girls WHERE girls_transition_rate IS NOT NULL
    ) WHERE rank <= (SELECT ceil(count(*) * 0.1) FROM district_girls WHERE girls_transition_rate IS NOT NULL)
)
