-- Reference result of the social_transition_rates job (DuckDB dialect).
SELECT * FROM soc_rates
