-- Reference result of the social_transition_long job (DuckDB dialect).
SELECT social_category, 'Boys' AS gender, tr_8_9_boys AS transition_rate FROM soc_rates
UNION ALL
SELECT social_category, 'Girls', tr_8_9_girls FROM soc_rates
