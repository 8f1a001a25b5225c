-- Reference result of the social_transition_gap job (DuckDB dialect).
SELECT s.social_category, s.tr_8_9_boys, s.tr_8_9_girls,
       n.tr_8_9_boys - s.tr_8_9_boys AS deficit_boys_pp,
       n.tr_8_9_girls - s.tr_8_9_girls AS deficit_girls_pp
FROM soc_rates s, national n
