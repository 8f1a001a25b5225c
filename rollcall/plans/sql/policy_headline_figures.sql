-- Reference result of the policy_headline_figures job (DuckDB dialect).
SELECT 'schools_base' AS metric, CAST(sum(school_count) AS DOUBLE) AS value FROM dpi
UNION ALL SELECT 'enrolment_base', CAST(sum(total_enr_23) AS DOUBLE) FROM dpi
UNION ALL SELECT 'enrolment_next', CAST(sum(total_enr_24) AS DOUBLE) FROM dpi
UNION ALL SELECT 'enrolment_growth_pct', CASE WHEN coalesce(sum(total_enr_23), 0) = 0 THEN 0.0
       ELSE CAST(sum(total_enr_24) - sum(total_enr_23) AS DOUBLE) / sum(total_enr_23) * 100 END FROM dpi
UNION ALL SELECT 'ptr', CASE WHEN coalesce(sum(total_tch_23), 0) = 0 THEN 0.0
       ELSE CAST(sum(total_enr_23) AS DOUBLE) / sum(total_tch_23) END FROM dpi
UNION ALL SELECT 'transition_8_9_boys', tr_8_9_boys FROM national
UNION ALL SELECT 'transition_8_9_girls', tr_8_9_girls FROM national
UNION ALL SELECT 'transition_8_9_girls_st', (SELECT max(tr_8_9_girls) FROM soc_rates WHERE social_category = 'ST')
UNION ALL SELECT 'r_girls_toilet', (
    SELECT CASE WHEN var_pop(pct_schools_girls_toilet) > 0 AND var_pop(girls_transition_rate) > 0
                THEN corr(girls_transition_rate, pct_schools_girls_toilet) END
    FROM drivers WHERE pct_schools_girls_toilet IS NOT NULL AND girls_transition_rate IS NOT NULL)
UNION ALL SELECT 'bottom_decile_infra_max', (SELECT max(avg_infra_score_23) FROM infra_zones)
