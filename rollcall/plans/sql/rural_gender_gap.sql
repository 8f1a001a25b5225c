-- Reference result of the rural_gender_gap job (DuckDB dialect).
WITH r AS (
    SELECT c.state, c.district,
        coalesce(sum(enr_c8_boys_23), 0) AS b8, coalesce(sum(enr_c9_boys_24), 0) AS b9,
        coalesce(sum(enr_c8_girls_23), 0) AS g8, coalesce(sum(enr_c9_girls_24), 0) AS g9
    FROM cohort c JOIN transition_zones z ON z.state = c.state AND z.district = c.district
    WHERE c.rural_urban_label = 'Rural'
    GROUP BY c.state, c.district
),
t AS (
    SELECT state, district,
        CASE WHEN b8 > 0 THEN least(CAST(b9 AS DOUBLE) / b8 * 100, 100.0) WHEN b9 > 0 THEN 100.0 END AS boys_rate,
        CASE WHEN g8 > 0 THEN least(CAST(g9 AS DOUBLE) / g8 * 100, 100.0) WHEN g9 > 0 THEN 100.0 END AS girls_rate
    FROM r
)
SELECT state, district, boys_rate, girls_rate, girls_rate - boys_rate AS gap_pp FROM t
